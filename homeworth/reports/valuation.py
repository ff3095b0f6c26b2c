"""Model-based valuation reports: a hedonic price index and prediction intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.models.least_squares import (
    INDICATOR_TERMS,
    LABEL,
    numeric_terms,
    solve_normal_equations,
    sum_products,
)
from homeworth.models.registry import RegisteredModels
from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.imputation import fill_categorical_nulls, impute, filter_priced
from homeworth.operators.joins import lookup_join
from homeworth.operators.outliers import add_label
from homeworth.operators.quantiles import count_values, quantiles_by_key
from homeworth.operators.repeats import deduplicate_requests
from homeworth.runtime.frames import create_small_dataframe, ensure_parallelism
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import NUMERIC_FEATURES

# Sentinel for all property types combined. Categories are never empty after imputation, so it cannot collide.
_ALL_TYPES = ""

_INDEX_SCHEMA = "month date, listings bigint, mean_price double, adjusted_price double, price_index double"


def compute_price_index(listings: DataFrame) -> DataFrame:
    """Compute each month's mean capped price and ``adjusted_price``, the price of the overall average listing.

    The raw mean also rises when larger or better located homes come on the market. A linear model with a term per
    month controls for this (a hedonic index). ``price_index`` is the adjusted price with the first month as 100.
    """
    imputed_df = impute(add_label(listings)).withColumns(
        {"month": utc_month("scraped_at"), GROUP_COLUMN: F.lit(0)}
    )
    terms = {
        **INDICATOR_TERMS,
        "month": ("string(month)", "1D"),
        **numeric_terms(*NUMERIC_FEATURES, LABEL),
    }
    weights_df = solve_normal_equations(
        sum_products(ensure_parallelism(imputed_df), GROUP_COLUMN, terms), GROUP_COLUMN
    ).where("feature = 'month'")
    monthly_stats = sorted(
        imputed_df.groupBy("month")
        .agg(F.count("*").alias("listings"), F.avg(LABEL).alias("mean_price"))
        .join(
            weights_df.selectExpr("try_cast(category AS date) AS month", "weight"),
            "month",
        )
        .collect()
    )
    total_listings = sum(row.listings for row in monthly_stats)
    base_price = sum(
        (row.mean_price - row.weight) * row.listings / total_listings
        for row in monthly_stats
    )
    adjusted_prices = [base_price + row.weight for row in monthly_stats]
    result_rows = [
        (
            row.month,
            row.listings,
            row.mean_price,
            price,
            100 * price / adjusted_prices[0] if adjusted_prices[0] else None,
        )
        for row, price in zip(monthly_stats, adjusted_prices)
    ]
    return create_small_dataframe(listings.sparkSession, result_rows, _INDEX_SCHEMA)


def compute_price_ranges(
    requests: DataFrame,
    listings: DataFrame,
    models: RegisteredModels,
    tail_fraction: float = 0.1,
    min_listings: int = 1,
) -> DataFrame:
    """Return the latest model's prediction for each request, with a ``low_price`` to ``high_price`` interval.

    The bounds come from quantiles of the ratio of asking to predicted price for the same property type, excluding
    ``tail_fraction`` at each end. The model should not have been fitted on ``listings``. Non-positive predictions
    get no interval. Types with fewer than ``min_listings`` listings fall back to the quantiles of all listings;
    ``range_basis`` records which was used, ``property_type`` or ``all_listings``.
    """

    def score(df: DataFrame) -> DataFrame:
        return models.score_with_latest(fill_categorical_nulls(df, ["property_type"]))

    scored_listings_df = (
        score(ensure_parallelism(filter_priced(listings)))
        .where("predicted_price > 0")
        .select(
            F.explode(F.array("property_type", F.lit(_ALL_TYPES))).alias("kind"),
            "price",
            "predicted_price",
        )
    )
    ratio_counts_df = count_values(
        scored_listings_df, ["kind"], F.col("price") / F.col("predicted_price")
    )
    quantiles_df = checkpoint_dataframe(
        quantiles_by_key(
            ratio_counts_df, ["kind"], {"low": tail_fraction, "high": 1 - tail_fraction}
        )
    )
    per_type_df = quantiles_df.where(F.col("rows") >= min_listings).selectExpr(
        "kind AS property_type", "low", "high"
    )
    overall_df = quantiles_df.where(F.col("kind") == _ALL_TYPES)
    positive_price = F.when(F.col("predicted_price") > 0, F.col("predicted_price"))
    bounds = [
        (positive_price * F.coalesce(bound, overall_df.select(bound).scalar())).alias(
            f"{bound}_price"
        )
        for bound in ("low", "high")
    ]
    joined_df = lookup_join(
        score(deduplicate_requests(requests)), per_type_df, ["property_type"]
    )
    range_basis = (
        F.when(F.col("low").isNull(), "all_listings")
        .otherwise("property_type")
        .alias("range_basis")
    )
    return joined_df.select(
        "request_id", "model_version", "predicted_price", *bounds, range_basis
    )
