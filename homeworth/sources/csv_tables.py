"""UTF-8 CSV tables with headers that round-trip losslessly."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.runtime.scratch import materialise
from homeworth.sources.files import Location
from homeworth.sources.tables import save_schema, load_schema

# RFC 4180 quoting. Spark's defaults would escape with a backslash, trim the values and drop microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
RECORDS_PER_FILE = 500_000

_PART_FILE_NAME = "part-00000.csv"


def write_csv(rows: DataFrame, path: str, one_folder_per: str | None = None) -> None:
    """Overwrite the CSV table at ``path``, or only the partitions present in ``rows`` if ``one_folder_per`` is set."""
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    if one_folder_per:
        writer = writer.partitionBy(one_folder_per).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)
    save_schema(rows, path)


def write_header_only(values: DataFrame, names: Sequence[str], path: str) -> None:
    """Overwrite the partition for each value in the single-column ``values`` with a header-only CSV file."""
    # Spark writes no file for an empty partition, so use the header as the name of one null column, which emits no record.
    header = ",".join(f'"{name}"' for name in names)
    writer = values.withColumn(header, F.lit(None).cast("string")).write.partitionBy(
        *values.columns
    )
    writer.options(
        **_CSV_OPTIONS, sep="\t", quote="", partitionOverwriteMode="dynamic"
    ).csv(path, mode="overwrite")


def write_csv_partitions(
    rows: DataFrame, ids: DataFrame, position: str, path: str
) -> None:
    """Overwrite the partition for each integer in the single-column ``ids`` with its rows, or a header if it has none.

    ``position`` names the column with the 1-based row number within each id. Other partitions are left unchanged.
    """
    spark, (key,), ids = rows.sparkSession, ids.columns, ids.distinct()
    # Set the task count explicitly so that AQE does not coalesce by size: write time depends on the number of files.
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    if root := Location(spark, path).mounted_path:
        single_file_ids = ids.dropna().join(
            rows.where(F.col(position) == RECORDS_PER_FILE + 1), key, "left_anti"
        )
        written_ids = materialise(
            _write_single_files(rows, single_file_ids, position, root, num_tasks)
        )
        ids = materialise(ids.join(written_ids, key, "left_anti"))
        rows = rows.join(ids, key, "left_semi").select(*rows.columns)
    # Split very large partitions across several tasks, each writing a chunk of consecutive rows.
    chunk_index = F.floor((F.col(position) - 1) / RECORDS_PER_FILE)
    write_csv(
        rows.repartition(num_tasks, key, chunk_index).sortWithinPartitions(
            key, position
        ),
        path,
        one_folder_per=key,
    )
    ids_without_rows = ids.join(rows.select(key).distinct(), key, "left_anti")
    write_header_only(
        ids_without_rows.repartition(num_tasks, key), rows.drop(key).columns, path
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_csv` using its saved schema. Empty cells are read as null.

    Use :mod:`homeworth.sources.feeds` for external CSV files, whose headers may differ from file to file.
    """
    schema = load_schema(spark, path)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names)


def _write_single_files(
    rows: DataFrame, ids: DataFrame, position: str, root: str, num_tasks: int
) -> DataFrame:
    """Write one file per id under a directory mounted on all executors, and return the ids that were written.

    Spark's writer commits partitions serially on the driver and, without Hadoop's native library, spawns three processes
    for each. Here, tasks commit each file with an atomic rename. Directories containing other file names are skipped.
    """
    (key,), names = ids.columns, rows.drop(*ids.columns).columns
    header = ",".join(f'"{name}"' for name in names).encode()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        written_ids = []
        for partition_value, partition_records in groupby(records, itemgetter(0)):
            partition_dir = Path(root, f"{key}={partition_value}")
            partition_dir.mkdir(parents=True, exist_ok=True)
            if all(file.name == _PART_FILE_NAME for file in partition_dir.iterdir()):
                temp_path = partition_dir / f".{uuid.uuid4().hex}"
                with temp_path.open("xb") as stream:
                    stream.write(header + b"\n")
                    stream.writelines(
                        line + b"\n"
                        for _, line in partition_records
                        if line is not None
                    )
                temp_path.replace(partition_dir / _PART_FILE_NAME)
                written_ids.append(partition_value)
        yield pa.record_batch({key: pa.array(written_ids, pa.int64())})

    csv_line = (
        F.to_csv(F.struct(*names), {**_CSV_OPTIONS, "quoteAll": True})
        .cast("binary")
        .alias("line")
    )
    partitioned_df = ids.join(
        rows.select(key, position, csv_line), key, "left"
    ).repartition(num_tasks, key)
    return (
        partitioned_df.sortWithinPartitions(key, position)
        .select(key, "line")
        .mapInArrow(write_files, f"{key} bigint")
    )
