import random
import re
import string

import pytest

from homeworth.llm import jaccard_join as module
from homeworth.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_join
from homeworth.llm.queries import jaccard_components
from homeworth.operators import joins
from tests.helpers import read_parquet_rows
from tests.llm.helpers import (
    documents,
    many_partitions,
    generate_text,
    brute_force_connected_components,
    with_conflicting_columns,
    replace_random_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    texts: dict[int, str | None], similarity: Similarity
) -> list[tuple[int, int, int]]:
    def build_shingle_set(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        width = similarity.shingle_words
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    def is_similar(left_id: int, right_id: int) -> bool:
        min_size, max_size = sorted(
            [len(shingle_sets[left_id]), len(shingle_sets[right_id])]
        )
        overlap = (
            len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * min_size >= similarity.percent * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            min_size + max_size - overlap
        )

    shingle_sets = {doc_id: build_shingle_set(text) for doc_id, text in texts.items()}
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in brute_force_connected_components(
            list(shingle_sets), is_similar
        ).items()
    )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate copies of varying similarity, sliding-window chains, small-vocabulary texts and texts with a shared prefix."""
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\tTWO",
        "É",
        "é",
        "one\xa0two",
    ]
    for seed in range(12):
        original = generate_text(seed, rng.choice([8, 40, 150]))
        texts += [
            replace_random_words(original, rng.randrange(5), rng) for _ in range(10)
        ]
    words = generate_text(50, 400).split()
    texts += [
        " ".join(words[start : start + rng.randint(70, 90)])
        for start in range(0, 200, 3)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    texts += [
        f"{generate_text(60, 60)} {generate_text(100 + length, length // 3)}"
        for length in range(45)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)], ids=str
)
def test_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(module, "BLOCK_TOKENS", 200)
    components_df = jaccard_join(
        documents(spark, generate_near_duplicate_texts()), similarity
    ).components()
    assert sorted(components_df.collect()) == brute_force_clusters(
        dict(enumerate(generate_near_duplicate_texts())), similarity
    )


def test_matrix_join_finds_all_edges_without_grouping_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        module,
        "_form_groups",
        lambda shingle_sets_df, _: shingle_sets_df.selectExpr(
            "doc_id", "doc_id AS group"
        ),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with many_partitions(spark):
        actual = (
            jaccard_join(documents(spark, generate_near_duplicate_texts()))
            .components()
            .collect()
        )
    assert sorted(actual) == brute_force_clusters(
        dict(enumerate(generate_near_duplicate_texts())), Similarity()
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(num_words))
        for prefix, num_words in zip("aabb", [10, 9, 100, 89])
    ]
    components_df = jaccard_join(
        documents(spark, texts), Similarity(1, 90)
    ).components()
    assert sorted(components_df.collect()) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 100, 2),
        (3, 89, 3),
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    rng = random.Random(1)
    original = generate_text(1, 150)
    join_result = jaccard_join(
        documents(
            spark, [replace_random_words(original, i % 2, rng) for i in range(1500)]
        )
    )
    assert (
        join_result.membership.select("group").distinct().count()
        + join_result.group_links.count()
        < 10
    )
    assert {row.component_id for row in join_result.components().collect()} == {0}


def test_drop_near_duplicates_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (None, "c"),
        (5, long_text),
        (6, f"{long_text} end"),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (7, long_text[: len(long_text) // 2])])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 5, 7]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).components().count() == 0


def test_dirty_dataset_matches_brute_force(spark, dirty_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(dirty_dir, "documents")
    }
    assert sorted(
        jaccard_components(spark, dirty_dir).collect()
    ) == brute_force_clusters(texts, Similarity(3, 90))
