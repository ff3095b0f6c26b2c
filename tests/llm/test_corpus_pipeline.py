from collections import Counter

import pytest

import corpus_pipeline
from homeworth.llm.tables import TABLE_SCHEMAS, read_corpus_table
from homeworth.runtime.frames import create_small_dataframe
from homeworth.runtime.scratch import materialise
from tests.helpers import read_parquet_rows
from tests.llm.helpers import generate_text, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, dirty_dir, monkeypatch):
    stage_dfs = [read_corpus_table(spark, dirty_dir, "documents")]
    monkeypatch.setattr(
        corpus_pipeline,
        "materialise",
        lambda df: stage_dfs.append(materialise(df)) or stage_dfs[-1],
    )
    assert corpus_pipeline.run(spark, dirty_dir) is stage_dfs[-1]
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        df.collect() for df in stage_dfs
    )
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(dirty_dir, "labels")
    }
    assert {
        row.doc_id
        for row in filtered
        if row.text and quality_by_id.get(row.doc_id) is not None
    } == {row.doc_id for row in raw if row.text and quality_by_id.get(row.doc_id) == 1}
    assert max(Counter(row.text for row in deduplicated if row.text).values()) == 1
    benchmark_items = [row["text"] for row in read_parquet_rows(dirty_dir, "benchmark")]
    assert set(decontaminated) == {
        row
        for row in deduplicated
        if not any(item in (row.text or "") for item in benchmark_items)
    }
    assert max(Counter(mixed).values()) in (2, 3)

    assert Counter(row[:5] for row in sharded) == Counter(mixed)
    shard_sizes = Counter()
    for row in sharded:
        shard_sizes[row.shard] += len(row.text.encode()) + 8
    assert len(shard_sizes) == 24 and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, stage):
    rows = [
        (None,) * 5,
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (-3, generate_text(1, 100_000), "en", None, None),
    ]
    rows += [(-4, generate_text(2, 50), "en", "a", 1)] * 2
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, TABLE_SCHEMAS["documents"])
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result_df = run_stage(spark, df, small_dir)
    assert result_df.columns[: len(df.columns)] == df.columns
    assert {-3, -4} <= {row.doc_id for row in result_df.collect()}
    assert run_stage(spark, df.limit(0), small_dir).count() == 0


def test_main_partitions_output_by_shard_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_dir = tmp_path / "shards"
    corpus_pipeline.main([small_dir, str(output_dir)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([small_dir, str(output_dir)])
    assert len(list(output_dir.glob("shard=*"))) == 24
    assert spark.read.parquet(str(output_dir)).count() == len(
        read_parquet_rows(small_dir, "documents")
    )
