"""Queries over historical training runs and their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.metrics import compute_error_metrics, filter_valid_predictions
from homeworth.plans.track import register_best_models, track_runs, track_statuses
from homeworth.reports.runs import (
    build_leaderboard,
    compute_segment_errors,
    summarise_runs,
    find_worst_predictions,
)
from homeworth.runtime.scratch import scratch_path
from homeworth.sources.tables import read_table, table_path

VALID_PREDICTIONS_SQL = """
SELECT DISTINCT *, abs(actual - predicted) AS abs_error FROM holdout_predictions
WHERE isfinite(actual) AND isfinite(predicted)
"""

ERROR_METRICS_SQL = """
avg(abs_error ORDER BY abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse,
CASE WHEN count(*) < 2 THEN NULL
     WHEN min(actual) = max(actual) THEN (max(abs_error) = 0)::DOUBLE
     ELSE 1 - avg(abs_error ^ 2) / var_pop(actual) END AS r2
"""


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for each run from its holdout predictions."""
    metrics = compute_error_metrics(
        filter_valid_predictions(_read_predictions(spark, data_dir)), ["run_id"]
    )
    return metrics.select(
        "run_id", F.col("predictions").alias("test_rows"), "mae", "rmse", "r2"
    )


RUN_METRICS_SQL = f"""
SELECT run_id, count(*) AS test_rows, {ERROR_METRICS_SQL} FROM ({VALID_PREDICTIONS_SQL}) GROUP BY run_id
"""

_RANKED_RUNS_SQL = f"""
SELECT runs.*, mae, rmse, r2, count(*) OVER comparison AS total_models,
       min(started_at) OVER comparison AS first_started_at, max(started_at) OVER comparison AS last_started_at,
       mae - min(mae) OVER comparison AS mae_gap,
       CASE WHEN bool_and(status = 'FINISHED') OVER comparison AND mae IS NOT NULL
            THEN row_number() OVER (comparison ORDER BY mae NULLS LAST, model_order, runs.run_id) END AS place
FROM model_runs runs LEFT JOIN ({RUN_METRICS_SQL}) metrics ON metrics.run_id = runs.run_id AND status = 'FINISHED'
WINDOW comparison AS (PARTITION BY comparison_id)
"""


def track_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each comparison, append the results to the run log and return the log."""
    input_paths = table_path(data_dir, "model_runs"), table_path(
        data_dir, "holdout_predictions"
    )
    return track_runs(spark, *input_paths, scratch_path(spark, "runs")).drop(
        "params", "model_path"
    )


RUN_RECORDS_SQL = f"""
WITH placed AS ({_RANKED_RUNS_SQL})
SELECT 'model' AS run_level, run_id AS record_id, comparison_id, model_name, total_models, mae, rmse, r2 FROM placed
UNION ALL
SELECT 'comparison', comparison_id, comparison_id, model_name, total_models, mae, rmse, r2
FROM (SELECT DISTINCT comparison_id, total_models FROM placed)
LEFT JOIN (FROM placed WHERE place = 1) USING (comparison_id, total_models)
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run with rounded metrics and a flag for the best run in its comparison."""
    return summarise_runs(
        read_table(spark, data_dir, "model_runs"), _read_predictions(spark, data_dir)
    )


RUN_SUMMARY_SQL = f"""
SELECT comparison_id, run_id, model_name, round(mae) AS mae, round(r2, 3) AS r2, coalesce(place = 1, false) AS is_best
FROM ({_RANKED_RUNS_SQL})
"""


def run_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and status of each run and comparison in the run log.

    ``is_latest`` flags the most recent record per run level, model and status.
    """
    return track_statuses(
        spark, table_path(data_dir, "model_runs"), scratch_path(spark, "runs")
    )


RUN_STATUSES_SQL = """
WITH comparisons AS (
    SELECT comparison_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
           CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
                WHEN bool_and(status = 'FINISHED') THEN 'FINISHED' ELSE 'RUNNING' END AS outcome
    FROM model_runs GROUP BY comparison_id)
SELECT *, row_number() OVER (PARTITION BY run_level, model_name, status
                             ORDER BY started_at DESC, record_id DESC) = 1 AS is_latest
FROM (SELECT 'model' AS run_level, run_id AS record_id, comparison_id, model_name, status, started_at, ended_at
      FROM model_runs
      UNION ALL
      SELECT 'comparison', comparison_id, comparison_id, NULL, outcome, started_at,
             if(outcome = 'RUNNING', NULL, ended_at)
      FROM comparisons)
"""


def register_best_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the best model of each completed comparison as a new version and return the registry."""
    input_paths = table_path(data_dir, "model_runs"), table_path(
        data_dir, "holdout_predictions"
    )
    existing_versions_path = table_path(data_dir, "model_versions")
    versions = register_best_models(
        spark, *input_paths, scratch_path(spark, "registry"), existing_versions_path
    )
    return versions.select(
        "model_version", "model_name", "comparison_id", "run_id", "mae"
    )


REGISTERED_VERSIONS_SQL = f"""
SELECT (SELECT coalesce(max(model_version), 0) FROM model_versions)
       + row_number() OVER (ORDER BY last_started_at, comparison_id) AS model_version,
       model_name, comparison_id, run_id, mae
FROM ({_RANKED_RUNS_SQL}) WHERE place = 1
UNION ALL BY NAME
SELECT model_version, model_name FROM model_versions
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly leaderboard of each model type's wins, mean rank and mean MAE gap to the best run."""
    return build_leaderboard(
        read_table(spark, data_dir, "model_runs"), _read_predictions(spark, data_dir)
    )


LEADERBOARD_SQL = f"""
SELECT date_trunc('month', make_timestamp(epoch_us(first_started_at)))::DATE AS month, model_name,
       count(*) AS runs, count(*) FILTER (place = 1) AS wins,
       avg(place) AS mean_place, avg(mae) AS mean_mae, avg(mae_gap) AS mean_mae_gap
FROM ({_RANKED_RUNS_SQL}) WHERE place IS NOT NULL
GROUP BY ALL
"""


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for each model type by district and by property type."""
    runs = read_table(spark, data_dir, "model_runs")
    listings = read_table(spark, data_dir, "typed_listings")
    return compute_segment_errors(_read_predictions(spark, data_dir), runs, listings)


SEGMENT_ERRORS_SQL = f"""
SELECT model_name, feature, coalesce(nullif(text, ''), 'Unknown') AS category, count(*) AS predictions,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
       avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse
FROM (SELECT *, unnest(['location', 'property_type']) AS feature, unnest([location, property_type]) AS text
      FROM ({VALID_PREDICTIONS_SQL}) JOIN model_runs USING (run_id) LEFT JOIN typed_listings USING (listing_id)
      WHERE status = 'FINISHED')
GROUP BY ALL
"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten holdout predictions with the largest absolute error, joined to their listings."""
    return find_worst_predictions(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "typed_listings"),
    )


LARGEST_ERRORS_SQL = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, listing_id))::INT AS place,
       listing_id, actual, predicted, abs_error, location, property_type, size, price
FROM ({VALID_PREDICTIONS_SQL}) LEFT JOIN typed_listings USING (listing_id)
QUALIFY place <= 10
"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")
