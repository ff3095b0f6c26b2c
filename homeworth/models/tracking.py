"""Experiment tracking: one parent record per model comparison and one child record per run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.models.statuses import FINISHED, StatusLog
from homeworth.operators.joins import lookup_join
from homeworth.operators.metrics import compute_error_metrics, filter_valid_predictions
from homeworth.runtime.frames import create_small_dataframe
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import PARAMS_TYPE
from homeworth.sources.batches import BatchTable

METRICS = ("mae", "rmse", "r2")
RECORD_SCHEMA = (
    "run_level string, record_id bigint, comparison_id bigint, model_name string, total_models bigint, "
    f"mae double, rmse double, r2 double, params {PARAMS_TYPE}, model_path string"
)

# Sort key that ranks the runs of a comparison from best to worst.
RUN_ORDER = ("mae", "model_order", "run_id")


def add_run_metrics(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add metrics computed from the logged predictions to finished runs; other runs get nulls."""
    metrics = compute_error_metrics(
        filter_valid_predictions(predictions), ["run_id"]
    ).select("run_id", *METRICS)
    is_finished = F.col("status") == FINISHED
    return runs.join(metrics, "run_id", "left").withColumns(
        {name: F.when(is_finished, F.col(name)) for name in METRICS}
    )


def summarise_comparisons(scored_runs: DataFrame) -> DataFrame:
    """Return each comparison's run count, first and last start time, and ``winner`` if all runs have finished."""
    candidate = F.when(
        F.col("mae").isNotNull(),
        F.struct(*RUN_ORDER, "model_name", "rmse", "r2", "params"),
    )
    return scored_runs.groupBy("comparison_id").agg(
        F.count("*").alias("total_models"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.when(F.bool_and(F.col("status") == FINISHED), F.min(candidate)).alias(
            "winner"
        ),
    )


def rounded_metric_columns() -> list[Column]:
    return [F.round("mae").alias("mae"), F.round("r2", 3).alias("r2")]


def to_param_records(params: Mapping[str, object]) -> list[dict[str, str]]:
    return [{"name": name, "value": str(value)} for name, value in params.items()]


@dataclass(frozen=True)
class Run:
    """A model that was trained and evaluated in this application."""

    run_id: int
    model_name: str
    params: Mapping[str, object]
    mae: float
    rmse: float
    r2: float | None = None
    model_path: str | None = None


class RunLog:
    """An append-only table of run records. Each comparison is written atomically and only once.

    ``statuses`` separately tracks every run from its start, including failed runs, which never get a record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._records = BatchTable(spark, f"{path}/records", RECORD_SCHEMA)
        self.statuses = StatusLog(spark, f"{path}/statuses")

    def records(self) -> DataFrame:
        return self._records.read()

    def summary(self) -> DataFrame:
        """Return one row per run, with MAE rounded to a whole number and R2 to three decimals."""
        runs = self.records().where(F.col("run_level") == "model")
        return runs.select("comparison_id", "model_name", *rounded_metric_columns())

    def model_path(self, comparison_id: int, model_name: str) -> str:
        """Return the storage path of a run's model."""
        return f"{self._path}/models/{comparison_id}/{model_name}"

    def log_comparisons(self, comparisons: Mapping[int, Sequence[Run]]) -> None:
        """Append comparisons keyed by id. The parent record copies the best run; ties go to the earliest."""
        records = []
        for comparison_id, runs in comparisons.items():
            best_run = min(runs, key=lambda run: run.mae)
            for level, record_id, run in [
                ("comparison", comparison_id, best_run),
                *(("model", r.run_id, r) for r in runs),
            ]:
                metadata = (level, record_id, comparison_id, run.model_name, len(runs))
                records.append(
                    (
                        *metadata,
                        run.mae,
                        run.rmse,
                        run.r2,
                        to_param_records(run.params),
                        run.model_path,
                    )
                )
        self._records.add(
            create_small_dataframe(self._spark, records, RECORD_SCHEMA).coalesce(1)
        )

    def log_scored_runs(self, scored_runs: DataFrame) -> None:
        """Append the comparisons in the output of :func:`add_run_metrics` that are not already logged."""
        logged_ids = (
            self.records()
            .where(F.col("run_level") == "comparison")
            .select("comparison_id")
        )
        new_runs = checkpoint_dataframe(
            lookup_join(scored_runs, logged_ids, ["comparison_id"], "left_anti")
        )
        comparisons = summarise_comparisons(new_runs)
        parents = comparisons.select(
            F.lit("comparison").alias("run_level"),
            F.col("comparison_id").alias("record_id"),
            "*",
            "winner.*",
        )
        children = lookup_join(
            new_runs,
            comparisons.select("comparison_id", "total_models"),
            ["comparison_id"],
        ).select(
            F.lit("model").alias("run_level"), F.col("run_id").alias("record_id"), "*"
        )
        records = parents.unionByName(children, allowMissingColumns=True)
        self._records.add(records.withColumn("model_path", F.lit(None).cast("string")))
