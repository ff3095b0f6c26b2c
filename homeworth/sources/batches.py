"""An append-only Parquet table with atomic, idempotent batch commits."""

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeworth.runtime.frames import create_small_dataframe
from homeworth.sources.files import Location

MergeFunction = Callable[[DataFrame], DataFrame]

_COMPACTED = "compacted"
_PART = "part"


class BatchTable:
    """A table that stores each batch in its own directory, visible only once its commit marker is written.

    Writes are therefore atomic, and replayed batches are detected by name and skipped. Write cost scales with the
    batch rather than the table: ``merge`` combines the batches' rows on read (for example, keeping the latest row
    per key), and once there are more than ``compact_after`` batches they are compacted into the merged result.
    Concurrent readers are supported, but only one writer at a time.

    ``part`` partitions the table, for example by day or by a hash of the key. Rows that merge must share a partition.
    Partitions can be read separately, and each is merged and compacted only when it has received enough batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        compact_after: int = 16,
        part: Column | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._markers = self._root / "_finished"
        self._schema = schema
        self._merge = merge
        self._compact_after = compact_after
        self._part = part
        self._known: list[str] = []
        self._parts_of: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the whole table, or only of the given partitions (see :meth:`parts`)."""
        path_groups = [
            paths
            for part, paths in self._live().items()
            if partitions is None or part in partitions
        ]
        merged_paths = [
            path
            for paths in path_groups
            if len(paths) == 1 or not self._merge
            for path in paths
        ]
        unmerged_paths = [
            path
            for paths in path_groups
            if len(paths) > 1 and self._merge
            for path in paths
        ]
        df = self._read(merged_paths)
        return (
            df.unionByName(self._merge(self._read(unmerged_paths)))
            if unmerged_paths
            else df
        )

    def batch(self, name: str | int) -> DataFrame | None:
        """Return the rows of one batch, or None if it has not been committed."""
        batch_dir = self._folder_of(name)
        return batch_dir and self._read(
            [self._path(batch_dir, part) for part in self._parts_in(batch_dir)]
        )

    def parts(self, name: str | int) -> set[str]:
        """Return the partitions that a committed batch wrote to."""
        return set(self._parts_in(self._folder_of(name)))

    def __contains__(self, name: str | int) -> bool:
        return self._folder_of(name) is not None

    def add(self, df: DataFrame, name: str | int | None = None) -> None:
        """Commit ``df`` as a batch unless one with this name exists. The rows of ``df`` must already be merged."""
        name = uuid.uuid4().hex if name is None else name
        if not re.fullmatch(r"[\w.-]+", str(name)):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-' only: {name!r}"
            )
        if name in self:
            return
        self._store(df, f"batch-{name}")
        if self._merge:
            self.compact(self._compact_after)

    def compact(self, max_dirs: int = 1) -> None:
        """Rewrite partitions that span more than ``max_dirs`` directories into one that supersedes the earlier ones."""
        if fragmented_parts := {
            part for part, paths in self._live().items() if len(paths) > max_dirs
        }:
            self._store(self.read(fragmented_parts), _COMPACTED)

    def superseded(self) -> list[str]:
        """List superseded directories. Deletion is left to a retention policy, as readers may still be using them."""
        committed_paths = [
            self._path(batch_dir, part)
            for batch_dir in self._finished()
            for part in self._parts_in(batch_dir)
        ]
        return sorted(set(committed_paths).difference(*self._live().values()))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _store(self, df: DataFrame, label: str) -> None:
        batch_dir = f"{len(self._finished()):010d}-{label}"
        df = df.to(StructType.fromDDL(self._schema))
        if self._part is None:
            writer = df.write
        else:
            writer = (
                df.withColumn(_PART, self._part)
                .hint("rebalance", _PART)
                .write.partitionBy(_PART)
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            (self._root / batch_dir).path
        )
        (self._markers / batch_dir).write_json({})

    def _finished(self) -> list[str]:
        """List committed directories in order. They are numbered without gaps, so only new markers are looked up."""
        with self._lock:
            while new_markers := self._markers.glob(
                f"{len(self._known):010d}-*" if self._known else "[0-9]*"
            ):
                self._known.extend(sorted(_get_basenames(new_markers)))
            return list(self._known)

    def _folder_of(self, name: str | int) -> str | None:
        return next(
            (
                batch_dir
                for batch_dir in self._finished()
                if batch_dir.partition("-")[2] == f"batch-{name}"
            ),
            None,
        )

    def _parts_in(self, batch_dir: str) -> list[str]:
        if batch_dir not in self._parts_of:
            self._parts_of[batch_dir] = (
                [""]
                if self._part is None
                else _get_basenames((self._root / batch_dir).glob(f"{_PART}=*"))
            )
        return self._parts_of[batch_dir]

    def _path(self, batch_dir: str, part: str) -> str:
        return f"{(self._root / batch_dir).path}/{part}".rstrip("/")

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to the paths that hold its current rows."""
        live_paths = defaultdict(list)
        for batch_dir in self._finished():
            for part in self._parts_in(batch_dir):
                if batch_dir.partition("-")[2] == _COMPACTED:
                    live_paths[part].clear()
                live_paths[part].append(self._path(batch_dir, part))
        return live_paths


def _get_basenames(paths: Iterable[str]) -> list[str]:
    return [path.rpartition("/")[2] for path in paths]


def keep_latest_by_key(keys: Sequence[str], version_column: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``version_column`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, version_column).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*latest_values).select(*df.columns)

    return merge


def summed(count_column: str) -> MergeFunction:
    """Return a merge function that sums ``count_column``, grouping by all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name != count_column]
        return (
            df.groupBy(*keys)
            .agg(F.sum(count_column).alias(count_column))
            .select(*df.columns)
        )

    return merge
