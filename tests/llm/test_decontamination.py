"""Tests for benchmark decontamination, using synthetic benchmark items and deliberately edited copies."""

import random

import numpy as np
import pyarrow as pa
import pytest

from homeworth.llm.decontamination import (
    QuotationFinder,
    SearchOptions,
    drop_contaminated,
    find_quotations,
    mark_contaminated,
)
from homeworth.llm.edit_distance import edit_distance
from homeworth.llm.edit_embedding import RandomWalkEmbedding
from homeworth.llm.queries import benchmark_contamination
from homeworth.llm.text_arrays import normalised
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import read_parquet_rows
from tests.llm.helpers import (
    documents,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)

BENCHMARK_ITEMS = [generate_text(seed, 6 + 2 * seed) for seed in range(40)]
STRICT_OPTIONS = SearchOptions(edit_percent=8)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def normal(texts) -> list[bytes]:
    return [text.encode() for text in normalised(pa.array(texts)).to_pylist()]


@pytest.fixture(scope="module")
def finder():
    return QuotationFinder(list(enumerate(normal(BENCHMARK_ITEMS))), SearchOptions())


@pytest.fixture(scope="module")
def strict_finder():
    return QuotationFinder(list(enumerate(normal(BENCHMARK_ITEMS))), STRICT_OPTIONS)


def test_embedding_keys_match_reference_implementation():
    walk = RandomWalkEmbedding(width=32, coordinates=6, seed=1)
    windows = np.random.default_rng(0).integers(97, 104, (50, 32), np.uint8)

    def compute_expected_keys(window: np.ndarray) -> list[int]:
        embedding, pointer = {}, 0
        for step in range(64):
            if pointer < len(window):
                embedding[step] = window[pointer]
                pointer += walk.moves[step, window[pointer]]
        return [
            sum(
                int(code[embedding[step]])
                for step, code in zip(steps, codes)
                if step in embedding
            )
            % 2**32
            for steps, codes in zip(walk.sampled, walk.codes)
        ]

    assert walk.keys(windows.T).tolist() == list(map(compute_expected_keys, windows))


def test_finds_unedited_item_at_every_offset(finder):
    cases = [(item_id, offset) for item_id in range(0, 40, 3) for offset in range(70)]
    matches = finder.find(
        pa.array(
            [
                f"{'x' * offset}\n{BENCHMARK_ITEMS[item_id].upper().replace(' ', ',  ')}"
                for item_id, offset in cases
            ]
        )
    )
    assert matches.to_pylist() == [
        [{"item_id": item_id, "edits": 0}] for item_id, _ in cases
    ]


@pytest.mark.parametrize(
    ("options", "damage"),
    [(STRICT_OPTIONS, (0.02, 0.1)), (SearchOptions(), (0.1, 0.3))],
)
def test_fuzzy_matches_meet_target_recall_with_exact_edit_distance(options, damage):
    finder = QuotationFinder(list(enumerate(normal(BENCHMARK_ITEMS))), options)
    rng = random.Random(4)
    texts = []
    for i in range(800):
        chars = list(
            replace_random_words(BENCHMARK_ITEMS[i % 40], rng.randrange(2), rng)
        )
        for _ in range(int(len(chars) * rng.uniform(*damage))):
            position = rng.randrange(len(chars))
            chars[position] = rng.choice(["", "q", chars[position] + "q"])
        texts.append(
            f"{generate_text(1000 + i, 12)} {''.join(chars)} {generate_text(2000 + i, 12)}"
        )
    items = normal(BENCHMARK_ITEMS)
    num_expected = 0
    num_matched = 0
    for i, (text, matches) in enumerate(
        zip(normal(texts), finder.find(pa.array(texts)).to_pylist())
    ):
        edits = edit_distance(items[i % 40], text, anywhere=True)
        is_within_threshold = edits <= options.max_edits(items[i % 40])
        assert matches in (
            [],
            [{"item_id": i % 40, "edits": edits}] * is_within_threshold,
        )
        num_expected = num_expected + is_within_threshold
        num_matched = num_matched + len(matches)
    assert 300 < num_expected < 700 and num_matched >= 0.95 * num_expected


def test_finds_copies_with_replaced_words_or_truncation(finder):
    rng = random.Random(7)
    item_ids = list(range(9, 19)) * 10
    replaced = [
        replace_random_words(BENCHMARK_ITEMS[item_id], 3, rng) for item_id in item_ids
    ]
    truncated = [
        BENCHMARK_ITEMS[item_id][: len(BENCHMARK_ITEMS[item_id]) * 85 // 100]
        for item_id in item_ids
    ]
    for copies in (replaced, truncated):
        texts = [
            f"{generate_text(1000 + seed, 12)} {copy} {generate_text(2000 + seed, 12)}"
            for seed, copy in enumerate(copies)
        ]
        matched_ids = [
            [match["item_id"] for match in matches]
            for matches in finder.find(pa.array(texts)).to_pylist()
        ]
        assert (
            sum(ids == [item_id] for ids, item_id in zip(matched_ids, item_ids)) >= 95
        )


def test_warns_about_items_below_minimum_length(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, BENCHMARK_ITEMS[9]), (2, "yes"), (2, "yes"), (3, "no")]
    )
    with pytest.warns(UserWarning, match="under 24 bytes are not sought: 2"):
        assert (
            find_quotations(
                documents(spark, [BENCHMARK_ITEMS[9]]), benchmark_df
            ).count()
            == 1
        )


def test_minimum_length_items_meet_target_recall():
    short_item_finder = QuotationFinder(
        [(item_id, item[:24]) for item_id, item in enumerate(normal(BENCHMARK_ITEMS))],
        SearchOptions(),
    )
    assert [size_class.recall >= 0.95 for size_class in short_item_finder.classes] == [
        True
    ]


def test_window_width_scales_with_item_size_and_walk_count_with_target_recall(
    finder, strict_finder
):
    low_recall_finder = QuotationFinder(
        list(enumerate(normal(BENCHMARK_ITEMS))),
        SearchOptions(edit_percent=8, target_recall=0.5),
    )
    assert [size_class.width for size_class in strict_finder.classes] == [
        16,
        32,
        64,
        128,
    ]
    assert [size_class.width for size_class in finder.classes] == [16, 32]
    assert all(
        size_class.recall >= 0.95
        for size_class in finder.classes + strict_finder.classes
    )
    assert low_recall_finder.classes[-1].walks < strict_finder.classes[-1].walks


def test_handles_edge_case_rows_and_multipart_benchmark(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEMS[9]),
            (1, BENCHMARK_ITEMS[9]),
            (2, BENCHMARK_ITEMS[9]),
            (None, BENCHMARK_ITEMS[20]),
            (3, None),
            (4, ""),
            (5, "yes"),
        ],
    )
    long_text = f"{generate_text(99, 300_000)} {BENCHMARK_ITEMS[20]}"
    rows = [
        (0, None),
        (1, ""),
        (2, "yes"),
        (3, BENCHMARK_ITEMS[9]),
        (3, BENCHMARK_ITEMS[9]),
        (4, long_text),
        (None, "a"),
    ]
    rows += [(5, BENCHMARK_ITEMS[9][:90]), (6, BENCHMARK_ITEMS[9][90:])]
    df = with_conflicting_columns(documents(spark, rows), "item_id")
    marked_rows = mark_contaminated(
        df,
        with_conflicting_columns(benchmark_df, "doc_id"),
        SearchOptions(part_bytes=250),
    ).collect()
    assert len(marked_rows) == 7
    assert sorted(row for row in marked_rows if row.contaminated) == [
        (3, True, 2, 1, 0),
        (4, True, 1, None, 0),
    ]
    decontaminated_df = drop_contaminated(df, benchmark_df)
    assert decontaminated_df.columns == df.columns and sorted(
        row.doc_id for row in decontaminated_df.collect()
    ) == [0, 1, 2, 5, 6]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, BENCHMARK_ITEMS[9])]), (BENCHMARK_ITEMS, [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_quotations(
            documents(spark, texts), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_dirty_dataset_matches_brute_force_substring_search(spark, dirty_dir):
    rows = read_parquet_rows(dirty_dir, "documents")
    items = normal([row["text"] for row in read_parquet_rows(dirty_dir, "benchmark")])
    match_counts = (
        sum(item in text for item in items)
        for text in normal([row["text"] or "" for row in rows])
    )
    expected = {row["doc_id"]: count for row, count in zip(rows, match_counts)}
    assert any(expected.values())
    assert {
        row.doc_id: row.n_items
        for row in benchmark_contamination(spark, dirty_dir).collect()
    } == expected
