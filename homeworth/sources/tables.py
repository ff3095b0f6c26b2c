"""Read and write Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homeworth.schema import TABLE_SCHEMAS
from homeworth.sources.files import Location

SCHEMA_FILE = "_schema.json"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema declared for ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_stream_with_schema(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema declared for ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, path)
    if location.is_file():
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the written data."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_schema(df: DataFrame, path: str) -> None:
    """Write the schema of ``df`` as JSON next to the data files. Call this after the data is fully written."""
    (Location(df.sparkSession, path) / SCHEMA_FILE).write_json(df.schema.jsonValue())


def load_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson((Location(spark, path) / SCHEMA_FILE).read_json())
