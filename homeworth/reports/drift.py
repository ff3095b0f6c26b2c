"""Feature drift between price requests and the listings used for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.functions.numbers import double
from homeworth.operators.imputation import filter_priced
from homeworth.operators.joins import lookup_join
from homeworth.operators.preprocessing import unpivot_categories
from homeworth.operators.repeats import deduplicate_requests
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import NUMERIC_FEATURES


def find_unseen_categories(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Find request categories that appear in no priced listing and are therefore encoded as all zeros."""
    known_df = checkpoint_dataframe(
        unpivot_categories(filter_priced(listings)).distinct()
    )
    # Deduplicate redelivered requests last, so that only the ids of requests with known categories are shuffled.
    unseen_df = lookup_join(
        unpivot_categories(requests, "request_id", "requested_at"),
        known_df,
        ["feature", "category"],
        "left_anti",
    )
    total_requests = requests.agg(F.count_distinct("request_id")).scalar()
    counts_df = unseen_df.groupBy("feature", "category").agg(
        F.count_distinct("request_id").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    request_share = (F.col("requests") / total_requests).alias("request_share")
    return counts_df.select(
        "feature",
        "category",
        "requests",
        request_share,
        "first_requested_at",
        "last_requested_at",
    )


def compute_monthly_drift(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ``drift`` of requests from the priced listings, per month and feature.

    For numeric features, drift is the absolute mean shift in standard deviations. For categorical features, it is
    the total variation distance between the two distributions, from 0 (identical) to 1 (disjoint).
    """
    baseline_df = filter_priced(listings)
    statistics = [F.array(F.avg(name), F.stddev_pop(name)) for name in NUMERIC_FEATURES]
    baseline_row_count, *moments = baseline_df.agg(F.count("*"), *statistics).first()
    requests_df = deduplicate_requests(
        requests.withColumn("month", utc_month("requested_at")), "month"
    )

    mean_shifts = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.abs(F.avg(name) - double(mean)) / (stddev or 1.0)).alias("drift"),
        )
        for name, (mean, stddev) in zip(NUMERIC_FEATURES, moments)
    ]
    monthly_df = requests_df.groupBy("month").agg(
        F.count("*").alias("requests"), F.array(*mean_shifts).alias("shifts")
    )
    numeric_drift_df = monthly_df.select("month", "requests", F.inline("shifts"))

    # Both distributions sum to 1, so half the sum of absolute differences equals the sum of the positive
    # differences. Categories that are absent in a month therefore need no row.
    baseline_share = F.try_divide(
        F.coalesce("base_count", F.lit(0)), F.lit(baseline_row_count)
    )
    share_diff = F.col("count") / F.col("requests") - baseline_share
    baseline_counts_df = (
        unpivot_categories(baseline_df)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("base_count"))
    )
    categorical_drift_df = (
        unpivot_categories(requests_df, "month")
        .groupBy("month", "feature", "category")
        .count()
        .join(baseline_counts_df, ["feature", "category"], "left")
        .join(F.broadcast(monthly_df.select("month", "requests")), "month")
        .groupBy("month", "requests", "feature")
        .agg(F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)).alias("drift"))
        .withColumn("drift", F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")))
    )
    return numeric_drift_df.unionByName(categorical_drift_df).select(
        "month", "feature", "requests", "drift"
    )
