"""Row numbering and top-N queries that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import checkpoint_dataframe, materialise

# Maximum group size to sort in a single task with a window function.
WINDOW_ROWS = 100_000

# monotonically_increasing_id stores the row position in this many low bits, and the partition ID above them.
_POSITION_BITS = 33


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, sorted by ``order``.

    The rows are globally sorted and materialised so that their partition assignment is stable. Each row
    number is then the row's position within its partition plus the total size of the preceding partitions.
    """
    sorted_df = materialise(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [start]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    )


def add_row_numbers_by_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order``. The keys must not be null.

    Uses a window function unless a group is too large for one task. In that case, the whole table is numbered
    and each group's starting offset is subtracted.
    """
    materialised_df = materialise(rows)
    if (
        materialised_df.groupBy(*keys)
        .count()
        .where(F.col("count") > WINDOW_ROWS)
        .isEmpty()
    ):
        return materialised_df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint"),
        )
    numbered_df = add_row_numbers(materialised_df, [*keys, *order], name)
    offsets_df = checkpoint_dataframe(
        numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    )
    return lookup_join(numbered_df, offsets_df, keys).select(
        *rows.columns, (F.col(name) - F.col("_first") + 1).alias(name)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)
