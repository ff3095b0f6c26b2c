import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from homeworth.llm import exact_dedup
from homeworth.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from homeworth.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, many_partitions, with_conflicting_columns


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_merges_duplicate_group_spanning_range_partitions_and_batches(
    spark, monkeypatch, keep, best
):
    rng = random.Random(2)
    long_text = "x" * 200_000
    captured_dfs = []
    texts = (
        ["hot"] * 400
        + [str(rng.randrange(300)) for _ in range(500)]
        + [None, "", " ", long_text, long_text, f"{long_text}y"]
    )
    rng.shuffle(texts)
    original_join_runs = exact_dedup._join_runs_across_ranges
    monkeypatch.setattr(
        exact_dedup,
        "_join_runs_across_ranges",
        lambda runs_df: captured_dfs.append(runs_df) or original_join_runs(runs_df),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    with many_partitions(spark):
        actual = sorted(
            mark_exact_duplicates(documents(spark, texts), keep=keep).collect()
        )
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def build_expected_row(doc_id: int) -> tuple:
        group_ids = [
            other_id
            for other_id, text in enumerate(texts)
            if (text or "") == (texts[doc_id] or "")
        ]
        return (
            doc_id,
            best(group_ids),
            len(group_ids),
            doc_id == best(group_ids),
            sha256((texts[doc_id] or "").encode()).hexdigest(),
        )

    assert actual == list(map(build_expected_row, range(len(texts))))
    assert (
        len(
            {
                row.run
                for row in captured_dfs[0].collect()
                if row.text_sha256 == sha256(b"hot").hexdigest()
            }
        )
        >= 3
    )


def test_keeps_one_duplicate_row_and_prefers_non_null_ids(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    )
    actual = Counter(row[:4] for row in mark_exact_duplicates(df).collect())
    assert actual == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)]
    )


def test_deduplicating_on_normalized_text_preserves_original_rows(spark):
    df = with_conflicting_columns(documents(spark, [" Ä  b", "ä\xa0B\n", "äb"]))
    deduplicated_df = drop_exact_duplicates(df, fold_case_and_space)
    assert deduplicated_df.columns == df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (0, " Ä  b"),
        (2, "äb"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0


def test_dirty_dataset_matches_reference_sql(spark, dirty_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{dirty_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            exact_copies(spark, dirty_dir),
            connection.sql(EXACT_COPIES_SQL).to_arrow_table(),
        )
