from collections import Counter

import pytest
from pyspark.sql import functions as F

from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.splitting import deal_folds, split_at_random, split_by_time
from homeworth.queries.features import split_train_test
from tests.helpers import read_parquet_rows


def held_out(split_df) -> set[int]:
    return {row.id for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("rows", "share", "size"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (15, 0.2, 3),
        (10_007, 0.2, 2_002),
        (100, 0.07, 7),
        (9, 0, 0),
    ],
)
def test_split_sizes_are_exact(spark, rows, share, size):
    split_counts = Counter(
        row.split for row in split_at_random(spark.range(rows), ["id"], share).collect()
    )
    assert split_counts == Counter(test=size, train=rows - size)


def test_random_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = spark.range(3_000)
    test_ids = held_out(split_at_random(df, ["id"]))
    for rearranged_df in (df.coalesce(1), df.repartition(7), df.orderBy(F.desc("id"))):
        assert held_out(split_at_random(rearranged_df, ["id"])) == test_ids
    assert len(test_ids & held_out(split_at_random(df, ["id"], seed=7))) < 0.3 * len(
        test_ids
    )


def test_groups_are_split_independently(spark):
    df = spark.range(500).withColumn(
        GROUP_COLUMN, F.expr("CASE WHEN id < 3 THEN 0 WHEN id < 100 THEN 1 ELSE 3 END")
    )
    per_group_test_ids = [
        held_out(split_at_random(df.where(F.col(GROUP_COLUMN) == group), ["id"]))
        for group in (0, 1, 3)
    ]
    assert held_out(split_at_random(df, ["id"], groups=4)) == set().union(
        *per_group_test_ids
    )


def test_time_split_breaks_ties_at_cutoff_by_key(spark):
    df = spark.range(1_000).withColumn(
        "time", F.expr("timestamp_seconds(if(id < 50, 1800000000, 1700000000))")
    )
    assert held_out(split_by_time(df, "time", ["id"])) == {
        *range(50),
        *range(850, 1_000),
    }


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        split_at_random(spark.range(10).withColumn("key", F.lit(1)), ["key"])


@pytest.mark.parametrize(
    ("rows", "sizes"), [(1_003, [201, 201, 201, 200, 200]), (2, [1, 1, 0, 0, 0])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, rows, sizes):
    fold_counts = Counter(
        row.fold for row in deal_folds(spark.range(rows), ["id"]).collect()
    )
    assert [fold_counts[fold] for fold in range(1, 6)] == sizes


def test_stored_listings_split_is_unbiased(spark, medium_dir):
    split_rows = split_train_test(spark, medium_dir).collect()
    prices = {
        row["listing_id"]: row["price"]
        for row in read_parquet_rows(medium_dir, "typed_listings")
    }
    assert {row.listing_id: row.price for row in split_rows} == {
        listing_id: price for listing_id, price in prices.items() if price is not None
    }
    for column in ("listing_id", "price"):
        is_test = [
            row.split == "test"
            for row in sorted(split_rows, key=lambda row: row[column])
        ]
        assert all(
            140 <= sum(is_test[start : start + 1_000]) <= 260
            for start in range(0, len(is_test) - 999, 1_000)
        )
