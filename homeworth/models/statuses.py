"""Track the status, start time and end time of training runs."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.joins import lookup_join
from homeworth.runtime.frames import create_small_dataframe
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.sources.batches import BatchTable

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

_SCHEMA = "run_id bigint, comparison_id bigint, model_name string, status string, started_at timestamp, ended_at timestamp"
_DETAIL_COLUMNS = ("comparison_id", "model_name", "status", "started_at", "ended_at")


def generate_id() -> int:
    """Generate a random run or comparison ID, which requires no coordination with other jobs."""
    return randbits(62)


class StatusLog:
    """Log of run statuses. Duplicate and out-of-order records are deduplicated to each run's most advanced state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._states = BatchTable(spark, path, _SCHEMA, self._furthest_per_run)
        self._lock = threading.Lock()

    def record(self, runs_df: DataFrame) -> None:
        with self._lock:
            self._states.add(self._furthest_per_run(runs_df))

    def read(self) -> DataFrame:
        """Return one record per run, plus one aggregate record per comparison.

        ``is_latest`` flags the most recently started record for each run level, model and status.
        """
        runs_df = checkpoint_dataframe(self._states.read())
        is_failed, is_finished = (
            F.col("status").eqNullSafe(status) for status in (FAILED, FINISHED)
        )
        status = (
            F.when(F.bool_or(is_failed), FAILED)
            .when(F.bool_and(is_finished), FINISHED)
            .otherwise(RUNNING)
        )
        comparisons_df = runs_df.groupBy("comparison_id").agg(
            F.lit(None).cast("string").alias("model_name"),
            status.alias("status"),
            F.min("started_at").alias("started_at"),
            F.when(status != RUNNING, F.max("ended_at")).alias("ended_at"),
        )
        records_df = runs_df.selectExpr(
            "'model' AS run_level", "run_id AS record_id", *_DETAIL_COLUMNS
        ).union(
            comparisons_df.selectExpr("'comparison'", "comparison_id", *_DETAIL_COLUMNS)
        )
        group_key = F.struct("run_level", "model_name", "status").alias("kind")
        sort_key = F.struct("started_at", "record_id")
        latest_df = checkpoint_dataframe(
            records_df.groupBy(group_key).agg(
                F.max(sort_key)["record_id"].alias("latest")
            )
        )
        joined_df = lookup_join(records_df.select("*", group_key), latest_df, ["kind"])
        return joined_df.select(
            *records_df.columns,
            (F.col("record_id") == F.col("latest")).alias("is_latest")
        )

    @staticmethod
    def _furthest_per_run(runs_df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            F.col("status") != RUNNING, "ended_at", "status", "started_at"
        )
        latest_state = F.max_by(F.struct(*_DETAIL_COLUMNS), sort_key).alias("run")
        return runs_df.groupBy("run_id").agg(latest_state).select("run_id", "run.*")


class LiveRuns:
    """Context manager that tracks one run per model and comparison. All runs are logged as RUNNING on creation."""

    def __init__(
        self,
        status_log: StatusLog,
        model_names: Iterable[str],
        num_comparisons: int = 1,
    ):
        self._log = status_log
        self._started_at = datetime.now(UTC)
        self.comparison_ids = [generate_id() for _ in range(num_comparisons)]
        self.run_ids = {
            name: [generate_id() for _ in self.comparison_ids] for name in model_names
        }
        self._open = set(self.run_ids)
        self._record(self.run_ids, RUNNING)

    def __enter__(self) -> "LiveRuns":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        """End any runs that are still active, such as those whose fit never started."""
        if self._open:
            self._end(set(self._open), FAILED if exc_type else FINISHED)

    @contextmanager
    def fitting(self, model_name: str) -> Iterator[None]:
        """Mark a model's runs FINISHED when the block exits, or FAILED if it raises. Exceptions propagate."""
        status = FAILED
        try:
            yield
            status = FINISHED
        finally:
            self._end({model_name}, status)

    def _end(self, model_names: set[str], status: str) -> None:
        self._open -= model_names
        self._record(model_names, status, datetime.now(UTC))

    def _record(
        self, model_names: Iterable[str], status: str, ended_at: datetime | None = None
    ) -> None:
        rows = [
            (run_id, comparison_id, name, status, self._started_at, ended_at)
            for name in model_names
            for run_id, comparison_id in zip(self.run_ids[name], self.comparison_ids)
        ]
        self._log.record(
            create_small_dataframe(self._log.spark, rows, _SCHEMA).coalesce(1)
        )
