from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeworth.llm.mixing import (
    MixOptions,
    mix_sources,
    named_weights,
    permute_index,
    repeating_weights,
)
from homeworth.llm.queries import source_mix
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import get_physical_plan, read_parquet_rows
from tests.llm.helpers import many_partitions, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"large": 2, "middle": 3, None: 4}
OPTIONS = MixOptions(block_words=16, blocks_per_shard=50)

# Each word encodes its document ID and position as "<doc_id>:<position>".
ROWS = [
    (
        doc_id,
        source,
        " ".join(f"{doc_id}:{position}" for position in range(doc_id % 41)),
    )
    for doc_id, source in enumerate(
        ["large"] * 1200 + ["middle"] * 500 + [None] * 60 + ["unwanted"] * 40
    )
]


def compute_expected_targets(source_sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in weights.keys() - capped.keys()
        )
        next_capped = {
            source: 3 * source_sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        }
        if next_capped == capped:
            return {
                source: capped.get(source, words_per_weight * weights.get(source, 0))
                for source in source_sizes
            }
        capped = next_capped


def assert_meets_targets(usage: list, rows: list[tuple], weights: dict) -> None:
    source_sizes = Counter()
    sampled_by_source = Counter()
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, _, text in rows
    }
    for doc_id, source, _ in rows:
        source_sizes[source] += word_counts[doc_id]
    targets = compute_expected_targets(source_sizes, weights)
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        word_counts.items()
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        sampled_by_source[row.source] += row.taken
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        create_small_dataframe(spark, ROWS, SCHEMA), named_weights(WEIGHTS), OPTIONS
    )


def test_sources_meet_targets_and_excess_is_redistributed(mix):
    assert "Python" not in get_physical_plan(mix.usage())
    assert_meets_targets(mix.usage().collect(), ROWS, WEIGHTS)


def test_blocks_have_fixed_length_and_match_usage_counts(mix):
    blocks = sorted(mix.blocks().collect())
    assert [block.shard * 50 + block.slot for block in blocks] == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(WEIGHTS)
    sampled_by_doc = Counter(
        int(word.split(":")[0]) for block in blocks for word in block.words
    )
    assert sampled_by_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }

    middle_words = [
        word for block in blocks if block.source == "middle" for word in block.words
    ]
    first_epoch = middle_words[: len(set(middle_words))]
    assert (
        set(first_epoch) == set(middle_words)
        and middle_words[len(first_epoch) :][:64] != first_epoch[:64]
    )
    shard_counts = np.bincount(
        [block.shard for block in blocks if block.source == "middle"]
    )[:-1]
    assert shard_counts.var() == pytest.approx(
        shard_counts.mean() * (1 - shard_counts.mean() / 50), rel=0.6
    )


def test_whole_document_sampling_approximates_targets(mix):
    sampled_rows = mix.whole_documents().collect()
    word_counts = Counter()
    for row in sampled_rows:
        word_counts[row.source] += len(row.text.split())
    assert set(sampled_rows) <= set(ROWS) and max(Counter(sampled_rows).values()) == 3
    assert dict(word_counts) == pytest.approx(
        {row.source: row.target for row in mix.usage().collect() if row.target},
        rel=0.05,
    )


def test_mix_is_deterministic_regardless_of_input_partitioning(spark, mix):
    with many_partitions(spark):
        repartitioned_mix = mix_sources(
            create_small_dataframe(spark, ROWS[::-1], SCHEMA).repartition(5),
            named_weights(WEIGHTS),
            OPTIONS,
        )
        assert sorted(repartitioned_mix.pieces.collect()) == sorted(
            mix.pieces.collect()
        )


@pytest.mark.parametrize("count", [1, 2, 97, 256])
def test_permute_index_returns_pseudorandom_permutation(spark, count):
    permuted = [
        index
        for (index,) in spark.range(count)
        .select(permute_index(F.col("id"), F.lit(count), F.lit(1)))
        .collect()
    ]
    assert sorted(permuted) == list(range(count))
    assert count < 3 or abs(np.corrcoef(permuted, range(count))[0, 1]) < 0.3


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (3, "B", "x\xa0y z"),
        (4, None, "w " * 300_000),
        (5, "", "v"),
        (6, "😀", "u"),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, [*rows, rows[2], (None, "a", "t")], SCHEMA),
        "taken",
        "target",
    )
    mixed = mix_sources(df, repeating_weights([5, 2, 1]))
    assert_meets_targets(
        mixed.usage().collect(), rows, {"": 5, "B": 2, "a": 1, "😀": 5, None: 2}
    )
    assert mixed.whole_documents().columns == df.columns
    assert Counter(row.doc_id for row in mixed.whole_documents().collect()) == {
        3: 3,
        4: 1,
        5: 3,
        6: 3,
    }


@pytest.mark.parametrize("rows", [[], [(1, "a", "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mixed = mix_sources(
        create_small_dataframe(spark, rows, SCHEMA), repeating_weights([1])
    )
    assert [row.taken for row in mixed.usage().collect()] == [0] * len(
        rows
    ) and mixed.whole_documents().count() == 0


def test_dirty_dataset_meets_targets(spark, dirty_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_parquet_rows(dirty_dir, "documents")
    ]
    sources = sorted(
        {source for _, source, _ in rows}, key=lambda source: (source is None, source)
    )
    assert_meets_targets(
        source_mix(spark, dirty_dir).collect(),
        rows,
        dict(zip(sources, cycle([5, 2, 1]))),
    )
