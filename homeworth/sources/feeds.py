"""Read CSV feed files and split them into records.

Spark's CSV source applies one header to all files and cannot distinguish a short record from one with empty fields.
Feeds have different headers and must be validated per record, so they are split with built-in string functions
instead. :mod:`homeworth.operators.feed_records` then parses and validates the records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.functions.csv_text import parse_header, records_of
from homeworth.functions.text import to_bigint_or_null
from homeworth.runtime.frames import add_columns_without_inlining
from homeworth.sources.files import Location, get_scan_paths
from homeworth.sources.large_feeds import split_large_files

FILE_COLUMNS = ("file_id", "file_name")

# Files up to this size are read as a single value. Larger files are read line by line across multiple tasks.
WHOLE_FILE_BYTES = 64 * 1024 * 1024

# The file ID is the numeric prefix of the file name, or the value of an enclosing "file_id=..." partition directory.
_FILE_ID_PATTERN = "/(?:file_id=|(?=[^/]*$))(-?[0-9]+)"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into one row per file with ``file_id``, ``file_name``, ``path`` and ``content``.

    ``content`` is null when ``is_large`` is true. Spark skips zero-byte files; see :func:`empty_feed_files`.
    """
    return _to_feed_files(_scan_binary_files(spark, folder), folder)


def empty_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files under ``folder``, with the same schema as :func:`read_feed_files`."""
    files = _scan_binary_files(spark, folder)
    empty_df = get_scan_paths(files).join(files, "path", "left_anti")
    return empty_df.select(
        *_source_file_columns(spark, folder),
        F.lit(False).alias("is_large"),
        F.lit("").alias("content"),
    )


def stream_feed_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_feed_files`. Files must be fully written, then moved into the folder."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_feed_files(reader.load(folder), folder)


def split_records(files: DataFrame) -> DataFrame:
    """Split each file into one row per record with ``record_number``, ``record`` and the header's column ``names``.

    The header is also returned as record 0; a file with no records gets a null record 0. Empty lines are skipped.
    ``files`` is the output of :func:`read_feed_files` or any DataFrame with :data:`FILE_COLUMNS` and ``content``.
    """
    is_large = F.col("is_large") if "is_large" in files.columns else F.lit(False)
    small_files_df = add_columns_without_inlining(
        files.where(~is_large), records=records_of(F.col("content"))
    )
    records_df = (
        add_columns_without_inlining(
            small_files_df, names=parse_header(F.get("records", 0))
        )
        .select(
            *FILE_COLUMNS,
            "names",
            F.posexplode_outer("records").alias("record_number", "record"),
        )
        .withColumn("record_number", F.expr("bigint(coalesce(record_number, 0))"))
    )
    large_files_df = files.where(is_large)
    return (
        records_df
        if large_files_df.isEmpty()
        else records_df.unionByName(
            split_large_files(large_files_df.select(*FILE_COLUMNS, "path"))
        )
    )


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _source_file_columns(spark: SparkSession, folder: str) -> list[Column | str]:
    return [
        to_bigint_or_null(F.regexp_extract("path", _FILE_ID_PATTERN, 1)).alias(
            "file_id"
        ),
        F.replace("path", F.lit(Location(spark, folder).uri + "/")).alias("file_name"),
        "path",
    ]


def _to_feed_files(files: DataFrame, folder: str) -> DataFrame:
    source_columns = _source_file_columns(files.sparkSession, folder)
    small_files_df = files.where(f"_metadata.file_size <= {WHOLE_FILE_BYTES}")
    large_files_df = files.where(f"_metadata.file_size > {WHOLE_FILE_BYTES}").select(
        *source_columns, F.expr("true AS is_large")
    )
    content = F.expr("make_valid_utf8(string(content)) AS content")
    return small_files_df.select(
        *source_columns, F.expr("false AS is_large"), content
    ).unionByName(large_files_df, allowMissingColumns=True)
