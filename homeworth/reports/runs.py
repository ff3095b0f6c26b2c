"""Error analysis and model leaderboards for past training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.models.tracking import (
    RUN_ORDER,
    rounded_metric_columns,
    add_run_metrics,
    summarise_comparisons,
)
from homeworth.operators.joins import lookup_join
from homeworth.operators.metrics import filter_valid_predictions
from homeworth.operators.preprocessing import unpivot_categories
from homeworth.operators.ranking import add_row_numbers_by_group, top_per_group
from homeworth.runtime.scratch import checkpoint_dataframe


def compute_segment_errors(
    predictions: DataFrame,
    runs: DataFrame,
    listings: DataFrame,
    features: tuple[str, ...] = ("location", "property_type"),
) -> DataFrame:
    """Compute test errors per model type and category of ``features``, pooled over the finished runs."""
    finished_runs_df = runs.where(F.col("status") == "FINISHED").select(
        "run_id", "model_name"
    )
    error = F.col("actual") - F.col("predicted")
    terms = {
        "actual": F.col("actual"),
        "predicted": F.col("predicted"),
        "absolute": F.abs(error),
        "squared": error**2,
    }
    # Pre-aggregate so that the join sees only a few rows per listing, however many runs tested it.
    per_listing_df = (
        lookup_join(
            filter_valid_predictions(predictions), finished_runs_df, ["run_id"], "inner"
        )
        .groupBy("listing_id", "model_name")
        .agg(
            F.count("*").alias("rows"),
            *[F.sum(term).alias(name) for name, term in terms.items()]
        )
        .join(listings.select("listing_id", *features), "listing_id", "left")
    )
    means = {name: F.sum(name) / F.sum("rows") for name in terms}
    return (
        unpivot_categories(
            per_listing_df, "model_name", "rows", *terms, features=features
        )
        .groupBy("model_name", "feature", "category")
        .agg(
            F.sum("rows").alias("predictions"),
            means["actual"].alias("mean_actual"),
            means["predicted"].alias("mean_predicted"),
            means["absolute"].alias("mae"),
            F.sqrt(means["squared"]).alias("rmse"),
        )
    )


def find_worst_predictions(
    predictions: DataFrame, listings: DataFrame, per_run: int = 10
) -> DataFrame:
    """Return each run's largest test errors, joined with the listing details."""
    detail_columns = ("location", "property_type", "size", "price")
    errors_df = filter_valid_predictions(predictions).withColumn(
        "abs_error", F.abs(F.col("actual") - F.col("predicted"))
    )
    ranked_df = top_per_group(
        errors_df, ["run_id"], [F.desc("abs_error"), "listing_id"], per_run
    )
    worst_df = checkpoint_dataframe(
        ranked_df.select(
            "run_id", "place", "listing_id", "actual", "predicted", "abs_error"
        )
    )
    # Semi-join down to the few required listings first to avoid shuffling the listings table.
    details_df = lookup_join(
        listings.select("listing_id", *detail_columns),
        worst_df.select("listing_id"),
        ["listing_id"],
        "left_semi",
    )
    return lookup_join(
        worst_df, checkpoint_dataframe(details_df), ["listing_id"]
    ).select(*worst_df.columns, *detail_columns)


def summarise_runs(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each run's MAE (whole numbers) and R2 (three decimals). ``is_best`` flags winners of complete comparisons."""
    metrics_df = checkpoint_dataframe(add_run_metrics(runs, predictions))
    winners_df = (
        summarise_comparisons(metrics_df)
        .selectExpr("winner.run_id", "true AS is_best")
        .dropna()
    )
    flagged_df = metrics_df.join(winners_df, "run_id", "left").fillna(False, "is_best")
    return flagged_df.select(
        "comparison_id", "run_id", "model_name", *rounded_metric_columns(), "is_best"
    )


def build_leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return wins, mean rank and mean MAE gap to the winner per month and model type, over complete comparisons."""
    sort_order = [F.asc_nulls_last(name) for name in RUN_ORDER]
    ranked_df = add_row_numbers_by_group(
        add_run_metrics(runs, predictions), ["comparison_id"], sort_order, "place"
    )
    complete_df = summarise_comparisons(ranked_df).where(F.col("winner").isNotNull())
    best_mae_df = complete_df.select(
        "comparison_id",
        utc_month("first_started_at").alias("month"),
        F.col("winner.mae").alias("lowest"),
    )
    return (
        lookup_join(
            ranked_df.where(F.col("mae").isNotNull()),
            best_mae_df,
            ["comparison_id"],
            "inner",
        )
        .groupBy("month", "model_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("place") == 1).alias("wins"),
            F.avg("place").alias("mean_place"),
            F.avg("mae").alias("mean_mae"),
            F.avg(F.col("mae") - F.col("lowest")).alias("mean_mae_gap"),
        )
    )
