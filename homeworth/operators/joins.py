"""A skew-resistant many-to-one join against a lookup table with one row per join key."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from homeworth.runtime.scratch import checkpoint_dataframe

BROADCAST_BYTES = 64 * 1024 * 1024

# A hot key gets one salt per this many rows. Only the most frequent keys can cause skew, so only those are salted.
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 10_000

# A stream's hot keys are not known in advance, so every key gets at least this many salts.
MIN_STREAM_SALTS = 16

_BYTES_PER_CELL = 16


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``table``, in bytes."""
    size = F.lit(_BYTES_PER_CELL * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, StructType, ArrayType)):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def fits_broadcast(table: DataFrame) -> bool:
    return (
        table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    ) <= BROADCAST_BYTES


def stream_salt_count(num_partitions: int) -> int:
    """Return the number of salts for a streaming join.

    More salts reduce skew but replicate the lookup table more times; the two costs balance near the square root of
    the partition count.
    """
    return max(MIN_STREAM_SALTS, isqrt(num_partitions))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    A small table is broadcast. Its size is estimated unless the caller has already done so and passes the result
    as ``small``. A large table uses a shuffle join, with hot keys salted across several tasks by a hash of
    the ``spread_by`` columns (all columns by default).
    """
    if fits_broadcast(table) if small is None else small:
        return rows.join(F.broadcast(table), list(on), how)
    return _salted_join(rows, table, list(on), how, spread_by or rows.columns)


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, spread_by: Sequence[str]
) -> DataFrame:
    if rows.isStreaming:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sides = [
            side.withColumn("_salts", F.lit(stream_salt_count(num_partitions)))
            for side in (rows, table)
        ]
    else:
        key_hash = F.xxhash64(
            *[F.col(name).cast(rows.schema[name].dataType) for name in on]
        ).alias("_key")
        salt_counts = rows.groupBy(key_hash).agg(
            F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
        )
        hot_keys = checkpoint_dataframe(
            salt_counts.where(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
        sides = [
            side.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
            for side in (rows, table)
        ]
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = sides[0].select(
        *rows.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("_salt")
    )
    replicated_df = sides[1].select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
