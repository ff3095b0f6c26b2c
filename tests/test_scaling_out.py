"""Tests for physical plans and for code paths that only run on large or skewed data."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from homeworth.operators import joins, ranking
from homeworth.operators.cleaning import clean_listings
from homeworth.operators.extraction import extract_cards
from homeworth.operators.features import prepare_features
from homeworth.operators.feed_records import accepted_records, parse_feed_records
from homeworth.operators.joins import lookup_join
from homeworth.operators.ranking import (
    add_row_numbers,
    add_row_numbers_by_group,
    top_per_group,
)
from homeworth.queries.features import cap_outliers
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import (
    SHARED_DIR_CONFIG_KEY,
    checkpoint_dataframe,
    materialise,
    get_shared_dir,
)
from homeworth.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some have a null key."""
    return spark.range(3_000).withColumn(
        "key", F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id > 20 THEN id % 50 END")
    )


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(30).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert joined_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_salting_distributes_hot_key_across_partitions(spark, skewed, no_broadcast):
    joined_df = lookup_join(skewed, spark.range(30).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 4


def test_streaming_join_matches_batch_and_salt_count_scales_with_partitions(
    spark, skewed, no_broadcast, tmp_path
):
    assert [
        joins.stream_salt_count(num_partitions) for num_partitions in (8, 200, 10_000)
    ] == [16, 16, 100]
    lookup_df = spark.range(30).selectExpr("id AS key", "string(id) AS name")
    source, sink = tmp_path / "in", tmp_path / "out"
    skewed.write.parquet(str(source))
    joined_df = lookup_join(
        spark.readStream.schema(skewed.schema).parquet(str(source)), lookup_df, ["key"]
    )
    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(sink)).awaitTermination()
    expected_df = skewed.join(lookup_df, "key", "left")
    assert (
        spark.read.parquet(str(sink)).orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )


def test_row_numbers_are_consecutive_across_partitions(skewed, no_broadcast):
    numbered_df = add_row_numbers(skewed, [F.desc("id")], "number", start=5)
    assert {row.id + row.number for row in numbered_df.collect()} == {3_004}


def test_sort_based_row_numbers_match_window_row_numbers(
    skewed, monkeypatch, no_broadcast
):
    df = skewed.dropna()
    window_based_df = add_row_numbers_by_group(df, ["key"], [F.desc("id")], "number")
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 500)
    sort_based_df = add_row_numbers_by_group(df, ["key"], [F.desc("id")], "number")
    assert "Window" not in get_physical_plan(sort_based_df)
    assert sorted(sort_based_df.collect()) == sorted(window_based_df.collect())


def test_top_per_group_applies_limit_before_shuffle(skewed):
    post_shuffle, _, pre_shuffle = get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 10)
    ).partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )


def test_cleaning_has_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_physical_plan(
        clean_listings(read_table(spark, small_dir, "raw_listings"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_feed_parsing_and_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, small_dir
):
    clean_df = clean_listings(
        accepted_records(parse_feed_records(read_table(spark, small_dir, "feed_files")))
    )
    with redirect_stdout(StringIO()) as explain_output:
        clean_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())))
        < 8_000
    )


def test_card_extraction_parses_pages_once_without_shuffle(spark):
    pages_df = spark.range(100).selectExpr(
        "id AS page_id", "200 AS http_status", "string(id) AS html"
    )
    plan = get_physical_plan(extract_cards(pages_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_feature_preparation_uses_only_broadcast_exchanges(spark, small_dir):
    labelled_df, preprocessor = prepare_features(
        read_table(spark, small_dir, "typed_listings")
    )
    plan = get_physical_plan(preprocessor.transform(labelled_df))
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(cap_outliers(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price)]" in plan and "location#" not in plan


def test_materialise_and_checkpoint_truncate_lineage_using_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY)
    assert all(shared_dir in path for path in materialise(spark.range(3)).inputFiles())
    assert "Range" not in get_physical_plan(checkpoint_dataframe(spark.range(3)))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock(**{"sparkContext.master": "yarn", "conf.get.return_value": None})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(mock_spark)
