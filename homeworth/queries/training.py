"""Queries that fit price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.models.comparison import CATALOGUE, fit_model
from homeworth.models.scorer import Scorer
from homeworth.operators.features import filter_test_rows, prepare_features
from homeworth.plans.experiments import (
    cross_validate,
    search_boosting,
    train_per_segment,
)
from homeworth.plans.features import build_features, read_features
from homeworth.plans.flow import FlowPaths, read_metrics, run_flow
from homeworth.plans.score import score_requests
from homeworth.plans.train import fit_one_model, train_and_select
from homeworth.reports.backtest import backtest_by_month
from homeworth.reports.importance import permutation_importance
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import scratch_path
from homeworth.sources.tables import read_table, table_path


def train_and_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four price models on the test set, then save and register the best one."""
    return _train_on_clean_listings(
        spark, data_dir, FlowPaths(scratch_path(spark, "training"))
    )


def bulk_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, then score all requests with the saved scorer."""
    paths = FlowPaths(scratch_path(spark, "training"))
    _train_on_clean_listings(spark, data_dir, paths)
    return score_requests(
        spark,
        paths.scorer,
        table_path(data_dir, "price_requests"),
        scratch_path(spark, "scored"),
    )


def full_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the result pages and return the model comparison metrics."""
    paths = FlowPaths(scratch_path(spark, "flow"))
    run_flow(spark, paths.root, pages_path=table_path(data_dir, "result_pages"))
    raw_row_count = (
        F.lit(spark.read.parquet(paths.clean).count()).cast("bigint").alias("raw_rows")
    )
    metrics = read_metrics(spark, paths)
    return metrics.select(*metrics.columns[:2], raw_row_count, *metrics.columns[2:])


def retrain_from_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the raw listings and score every priced listing with the best model."""
    paths = FlowPaths(scratch_path(spark, "flow"))
    run_flow(
        spark,
        paths.root,
        raw_path=table_path(data_dir, "raw_listings"),
        skip_extraction=True,
    )
    scorer = Scorer.load(spark, paths.scorer)
    predictions = scorer.transform(
        ensure_parallelism(read_features(spark, paths.features).drop("features"))
    )
    return predictions.select(
        "row_id",
        "split",
        "label",
        F.lit(scorer.model.name).alias("model_name"),
        "prediction",
    )


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model and score every priced listing."""
    return _fit_and_predict(spark, data_dir, "linear")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and score every priced listing."""
    return _fit_and_predict(spark, data_dir, "forest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gradient boosting model with shallow trees and score every priced listing."""
    return _fit_and_predict(spark, data_dir, "boosting")


def fit_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gradient boosting model with deeper trees and score every priced listing."""
    return _fit_and_predict(spark, data_dir, "deep_boosting")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four price models using five-fold cross-validation."""
    return cross_validate(_read_listings(spark, data_dir), scratch_path(spark, "runs"))


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted model's tree depth and number of rounds without using the test set."""
    return search_boosting(
        _read_listings(spark, data_dir),
        scratch_path(spark, "runs"),
        scratch_path(spark, "scorer"),
    )


def train_per_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the four price models for each property type that has enough listings."""
    output_paths = scratch_path(spark, "scorers"), scratch_path(spark, "runs")
    return train_per_segment(
        _read_listings(spark, data_dir), "property_type", *output_paths
    ).drop("model_order")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, retraining it at the start of each month."""
    return backtest_by_month(_read_listings(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by their permutation importance for the boosted model."""
    labelled, preprocessor = prepare_features(_read_listings(spark, data_dir))
    scorer = fit_model(labelled, preprocessor, "boosting", CATALOGUE["boosting"])
    return permutation_importance(scorer, filter_test_rows(labelled))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "typed_listings")


def _fit_and_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return fit_one_model(
        _read_listings(spark, data_dir),
        name,
        CATALOGUE[name],
        scratch_path(spark, "scorer"),
    )


def _train_on_clean_listings(
    spark: SparkSession, data_dir: str, paths: FlowPaths
) -> DataFrame:
    build_features(
        spark,
        table_path(data_dir, "typed_listings"),
        paths.preprocessor,
        paths.features,
    )
    output_paths = paths.model, paths.scorer, paths.runs, paths.registry
    return train_and_select(spark, paths.features, paths.preprocessor, *output_paths)
