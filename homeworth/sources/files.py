"""Read and write marker, metadata and model files on any Hadoop-compatible file system."""

import json
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A path resolved with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._handle).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the location is only accessible through Hadoop."""
        qualified_uri = self._system.makeQualified(self._handle).toUri()
        return qualified_uri.getPath() if qualified_uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match ``pattern``."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus((self / pattern)._handle) or ()
        ]

    def first_file(self) -> "Location | None":
        """Return the first data file found at or under this path, skipping marker and hidden files as Spark does."""
        if not self.exists():
            return None
        if self.is_file():
            return self
        entries = self._system.listStatusIterator(self._handle)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")) and (
                data_file := (self / name).first_file()
            ):
                return data_file
        return None

    def fingerprint(self) -> str | None:
        """Return a string that changes when files are added or removed, or when the table is overwritten."""
        # Object stores do not track directory modification times, so use that of a single file.
        if (first_file := self.first_file()) is None:
            return None
        summary = self._system.getContentSummary(self._handle)
        modification_time = self._system.getFileStatus(
            first_file._handle
        ).getModificationTime()
        return f"{summary.getFileCount()} {summary.getLength()} {first_file.uri} {modification_time}"

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def write_json(self, value: Any) -> None:
        self._write(json.dumps(value, ensure_ascii=False, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self._read())

    def write_parquet(self, table: pa.Table) -> None:
        """Write an in-memory table, such as model data, as a single Parquet file that Spark can read."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, compression="zstd")
        self._write(buffer.getvalue().to_pybytes())

    def read_parquet(self) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self._read())).read()

    def _write(self, content: bytes) -> None:
        with closing(self._system.create(self._handle, True)) as stream:
            stream.write(content)

    def _read(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self.path)
        with closing(self._system.open(self._handle)) as stream:
            return stream.readAllBytes()


def get_scan_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file listed for a scan, including the empty files that Spark skips."""
    # Keep the file listing in the JVM, where Spark already holds it for the scan.
    spark = scan_df.sparkSession
    file_uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        file_uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    decode_expr = (
        "url_decode(replace(regexp_replace(value, '^([^/]*):///', '$1:/'), '+', '%2B'))"
    )
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(f"{decode_expr} AS path")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise ``ValueError`` if an output path overlaps the input path, since writing it would modify the input."""
    input_uri = Location(spark, input_path).uri + "/"
    for path in output_paths:
        output_uri = Location(spark, path).uri + "/"
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise ValueError(f"The output {path} overlaps the input {input_path}")
