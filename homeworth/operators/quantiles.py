"""Exact, linearly interpolated quantiles.

Unlike Spark's built-in ``percentile``, these functions do not load all distinct values of a group into one task's memory.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from homeworth.functions.numbers import magnitude_bucket
from homeworth.operators.selection import RankSelection, select_ranks

# Sentinel bucket for nulls; no numeric value maps to it.
_NULL_BUCKET = -(2**62)


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    num_groups: int = 1,
) -> list[dict[str, list[float | None]]]:
    """Compute the quantiles at ``probabilities`` for each model group and integer column.

    Nulls are ignored. The quantiles of a column with no values are None.
    """
    for name in columns:
        if not isinstance(df.schema[name].dataType, IntegralType):
            raise TypeError(
                f"{name} must hold whole numbers, not {df.schema[name].dataType.simpleString()}"
            )

    def get_bounding_ranks(_: int, count: int) -> list[int]:
        return [
            round_fn(probability * (count - 1)) + 1
            for probability in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(selection: RankSelection, probability: float) -> float | None:
        if selection.count == 0:
            return None
        position = probability * (selection.count - 1)
        low, high = (
            selection.at_rank[round_fn(position) + 1].low
            for round_fn in (math.floor, math.ceil)
        )
        return low + (high - low) * (position % 1.0)

    return [
        {
            name: [interpolate(selection, probability) for probability in probabilities]
            for name, selection in group_selections.items()
        }
        for group_selections in select_ranks(
            df, columns, get_bounding_ranks, num_groups
        )
    ]


def count_values(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Count the rows per key and ``value``, producing the input for :func:`quantiles_by_key`."""
    value = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("rows"))


def quantiles_by_key(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per key the row count ``rows``, non-null count ``values``, ``min``, ``max`` and each named quantile.

    ``counts_df`` holds the keys, which must not be null, a ``value`` and its frequency in ``rows``; a value may
    appear more than once. Key cardinality is unbounded. Each key's values are partitioned into narrow buckets.
    Cumulative counts identify the buckets that contain the target ranks, and only those are sorted.
    """
    bucket_keys = [*keys, "bucket"]
    partition_clause = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)}"
    positions = {
        name: f"(`values` - 1) * {probability}D"
        for name, probability in probabilities.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    bucket = F.coalesce(magnitude_bucket(F.col("value")), F.lit(_NULL_BUCKET))
    bucketed_df = counts_df.select(
        *keys, bucket.alias("bucket"), "value", "rows"
    ).repartition(*bucket_keys)
    target_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(if(value IS NULL, 0, rows)) AS held"),
            F.expr("min(value) AS min"),
            F.expr("max(value) AS max"),
        )
        .select(
            *bucket_keys,
            "held",
            F.expr(
                f"sum(held) OVER ({partition_clause} ORDER BY bucket ROWS UNBOUNDED PRECEDING) - held AS below"
            ),
            F.expr(f"sum(held) OVER ({partition_clause}) AS `values`"),
            F.expr(f"sum(rows) OVER ({partition_clause}) AS key_rows"),
            F.expr(f"min(min) OVER ({partition_clause}) AS min"),
            F.expr(f"max(max) OVER ({partition_clause}) AS max"),
        )
        .where(
            " OR ".join(
                [
                    "`values` = 0",
                    *(f"{rank} BETWEEN below AND below + held - 1" for rank in ranks),
                ]
            )
        )
    )
    ranked_df = bucketed_df.join(target_buckets_df, bucket_keys).withColumn(
        "up_to",
        F.expr(
            f"below + sum(rows) OVER ({partition_clause}, bucket ORDER BY value ROWS UNBOUNDED PRECEDING)"
        ),
    )

    def interpolate(name: str, position: str) -> Column:
        low, high = (
            f"double(max(value) FILTER (WHERE {round_fn}({position}) BETWEEN up_to - rows AND up_to - 1))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{low} + ({high} - {low}) * ({position} % 1) AS `{name}`")

    return (
        ranked_df.groupBy(*keys, "key_rows", "values", "min", "max")
        .agg(*[interpolate(name, position) for name, position in positions.items()])
        .withColumnRenamed("key_rows", "rows")
    )
