"""Exact order statistics of integer columns, computed without sorting or shuffling the rows.

The first scan builds a histogram. Each further scan refines only the buckets that contain a target rank,
at 4,096 times the resolution, until each of them holds a single distinct value. Sizes, floors and years need
one scan, prices two, and any 64-bit column at most six. Only the bucket counts leave the executors.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import magnitude_bucket
from homeworth.operators.groups import GROUP_COLUMN, group_id_column
from homeworth.runtime.frames import create_small_dataframe

_REFINEMENT_BITS = 12
_RANGE_SCHEMA = f"{GROUP_COLUMN} int, name string, start bigint, end bigint, shift int"


@dataclass(frozen=True)
class Bucket:
    """A histogram bucket of ``rows`` values in [``low``, ``high``]; ``below`` counts the column's smaller values."""

    low: int
    high: int
    below: int
    rows: int


@dataclass(frozen=True)
class RankSelection:
    """A column's non-null count and the single-value bucket at each target rank."""

    count: int
    at_rank: dict[int, Bucket]


def select_ranks(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int, int], Iterable[int]],
    num_groups: int = 1,
) -> list[dict[str, RankSelection]]:
    """For each group and column, find the values at the 1-based ranks ``get_ranks(group, non_null_count)``."""

    def unpivot_values(names: Iterable[str]) -> DataFrame:
        value_cols = [F.expr(f"bigint(`{name}`) AS `{name}`") for name in names]
        return df.unpivot(
            [group_id_column(num_groups)], value_cols, "name", "value"
        ).where("value IS NOT NULL")

    selections = {
        (group, name): RankSelection(0, {})
        for group in range(num_groups)
        for name in columns
    }
    for (group, name), buckets in _count_buckets(
        unpivot_values(columns),
        [GROUP_COLUMN, "name"],
        magnitude_bucket(F.col("value")),
    ):
        count = int(buckets["rows"].sum())
        ranks = [rank for rank in get_ranks(group, count) if 0 < rank <= count]
        selections[group, name] = RankSelection(
            count, {rank: _find_bucket_for_rank(buckets, rank) for rank in ranks}
        )

    while unresolved := _get_unresolved_buckets(selections):
        # Safe to broadcast: at most one row per target rank, regardless of the table size.
        ranges = [
            (*bucket_key, bucket.high, _shift(bucket))
            for bucket_key, bucket in unresolved.items()
        ]
        in_range_df = (
            unpivot_values(sorted({name for _, name, _ in unresolved}))
            .join(
                F.broadcast(
                    create_small_dataframe(df.sparkSession, ranges, _RANGE_SCHEMA)
                ),
                [GROUP_COLUMN, "name"],
            )
            .where("value BETWEEN start AND end")
        )
        for bucket_key, buckets in _count_buckets(
            in_range_df,
            [GROUP_COLUMN, "name", "start"],
            F.expr("shiftright(value, shift)"),
        ):
            at_rank, parent = selections[bucket_key[:2]].at_rank, unresolved[bucket_key]
            at_rank.update(
                {
                    rank: _find_bucket_for_rank(buckets, rank, parent.below)
                    for rank in at_rank
                    if at_rank[rank] == parent
                }
            )
    return [
        {name: selections[group, name] for name in columns}
        for group in range(num_groups)
    ]


def _get_unresolved_buckets(
    selections: dict[tuple[int, str], RankSelection],
) -> dict[tuple[int, str, int], Bucket]:
    """Return the target buckets that still span multiple values, keyed by group, column and lower bound."""
    return {
        (*column_key, bucket.low): bucket
        for column_key, selection in selections.items()
        for bucket in selection.at_rank.values()
        if bucket.low < bucket.high
    }


def _shift(bucket: Bucket) -> int:
    return max((bucket.high - bucket.low).bit_length() - _REFINEMENT_BITS, 0)


def _find_bucket_for_rank(
    buckets: pd.DataFrame, rank: int, rank_offset: int = 0
) -> Bucket:
    cumulative_counts = rank_offset + np.cumsum(buckets["rows"].to_numpy())
    index = np.searchsorted(cumulative_counts, rank)
    low, high, row_count = (
        int(buckets[name].iat[index]) for name in ("low", "high", "rows")
    )
    return Bucket(low, high, int(cumulative_counts[index]) - row_count, row_count)


def _count_buckets(
    values_df: DataFrame, keys: list[str], bucket: Column
) -> Iterable[tuple[tuple, pd.DataFrame]]:
    """Return each key's sorted histogram, with the ``low`` and ``high`` value and ``rows`` count of each bucket."""
    histogram_df = values_df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS rows"),
    )
    return histogram_df.toArrow().to_pandas().sort_values("low").groupby(keys)
