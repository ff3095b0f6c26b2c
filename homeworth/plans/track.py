"""Jobs that import externally run model comparisons into the run log and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.models.registry import Registry
from homeworth.models.tracking import RunLog, add_run_metrics
from homeworth.plans.logged import logged, logger
from homeworth.sources.tables import read_with_schema, overwrite_table


@logged
def track_runs(
    spark: SparkSession, model_runs_path: str, predictions_path: str, runs_path: str
) -> DataFrame:
    """Evaluate the runs, append new comparisons to the run log, and return all logged records.

    Also overwrites the ``summary`` table under ``runs_path`` with a summary of all runs.
    """
    run_log = RunLog(spark, runs_path)
    run_log.log_scored_runs(
        _read_runs_with_metrics(spark, model_runs_path, predictions_path)
    )
    summary_df = overwrite_table(run_log.summary(), f"{runs_path}/summary")
    logger.info(
        "The summary of %d runs is at %s/summary", summary_df.count(), runs_path
    )
    return run_log.records()


@logged
def track_statuses(
    spark: SparkSession, model_runs_path: str, runs_path: str, batches: int = 3
) -> DataFrame:
    """Log each run's start time, end time and status, and return them for all logged runs and comparisons."""
    statuses = RunLog(spark, runs_path).statuses
    runs_df = read_with_schema(spark, model_runs_path, "model_runs")
    for batch_index in range(batches):
        statuses.record(runs_df.where(F.pmod("run_id", F.lit(batches)) == batch_index))
    return statuses.read()


@logged
def register_best_models(
    spark: SparkSession,
    model_runs_path: str,
    predictions_path: str,
    registry_path: str,
    earlier_versions_path: str | None = None,
) -> DataFrame:
    """Import any earlier versions, register the best model of each complete comparison, and return all versions."""
    registry = Registry(spark, registry_path)
    if earlier_versions_path:
        registry.adopt(read_with_schema(spark, earlier_versions_path, "model_versions"))
    registry.register_winners(
        _read_runs_with_metrics(spark, model_runs_path, predictions_path)
    )
    return registry.versions()


def _read_runs_with_metrics(
    spark: SparkSession, model_runs_path: str, predictions_path: str
) -> DataFrame:
    return add_run_metrics(
        read_with_schema(spark, model_runs_path, "model_runs"),
        read_with_schema(spark, predictions_path, "holdout_predictions"),
    )
