"""Regression error metrics, computed for any number of models or segments in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import is_finite, deterministic_sum
from homeworth.operators.repeats import deduplicate_by_key


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the logged predictions with finite values, removing duplicates left by retried writes."""
    finite_df = predictions.where(
        is_finite(F.col("actual")) & is_finite(F.col("predicted"))
    )
    return deduplicate_by_key(finite_df, "run_id", "listing_id")


def compute_error_metrics(
    df: DataFrame,
    keys: Sequence[str],
    actual_col: str = "actual",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Compute the ``predictions`` count, ``mae``, ``rmse``, ``r2`` and the ``actual_varies`` flag for each group.

    ``r2`` is null for fewer than two rows. If the actual value is constant, it is 1 for a perfect fit and 0 otherwise.
    Groups with the same errors get exactly the same ``mae``, so model selection never depends on rounding.
    """
    pairs_df = df.select(
        *keys,
        F.col(actual_col).alias("actual"),
        F.col(predicted_col).alias("predicted")
    )
    stats_df = (
        pairs_df.withColumn("error", F.expr("abs(actual - predicted)"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS predictions"),
            F.try_divide(deterministic_sum("error"), F.count("*")).alias("mae"),
            F.expr("avg(error * error) AS mse"),
            F.expr("var_pop(actual) AS variance"),
            F.expr("min(actual) < max(actual) AS actual_varies"),
        )
    )
    r2_sql = "if(predictions < 2, NULL, if(actual_varies, 1 - try_divide(mse, variance), double(mae = 0)))"
    # RMSE is mathematically never below MAE, but floating-point rounding could make it so when all errors are equal.
    return stats_df.withColumns(
        {"rmse": F.expr("greatest(sqrt(mse), mae)"), "r2": F.expr(r2_sql)}
    ).drop("mse", "variance")
