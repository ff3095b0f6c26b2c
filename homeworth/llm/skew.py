"""Helpers for joining rows to per-key aggregates when the key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner. Use between a join and another operation on the same key.

    Spark applies skew join optimisation only if the join does not share its shuffle. Without this barrier, the join
    and the adjacent aggregate or join would process each key in a single task.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but without moving a whole group to one task."""
    return df.join(hide_partitioning(df.groupBy(key).agg(*aggregates)), key)
