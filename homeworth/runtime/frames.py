"""Helpers for creating small DataFrames and tuning the execution of larger ones."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows. Using Arrow avoids the Python tasks a plain list would need."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the scan would leave at least half of them idle. Large inputs are not shuffled.

    A streaming DataFrame has no partition count, so pass the same data read in batch mode as ``like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    reference_df = df if like is None else like
    if reference_df.isStreaming or 2 * reference_df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that the optimiser cannot inline their expressions into downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
