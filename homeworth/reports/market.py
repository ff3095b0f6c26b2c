"""Asking price reports by district, computed from clean listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.models.registry import RegisteredModels
from homeworth.operators.imputation import fill_categorical_nulls, filter_priced
from homeworth.operators.outliers import QUARTILE_PROBABILITIES, add_label
from homeworth.operators.quantiles import count_values, quantiles_by_key
from homeworth.operators.ranking import top_per_group
from homeworth.reports.distributions import approx_quantile_aggregates

# An asking price below this fraction of the predicted price is treated as a data entry error.
MIN_PLAUSIBLE_PRICE_RATIO = 0.5


def summarise_prices(listings: DataFrame) -> DataFrame:
    """Return counts, exact price quartiles and the median price per square metre by district and property type."""
    keys = ["location", "property_type"]
    measures = F.posexplode(
        F.array(F.col("price").cast("double"), _price_per_sqm())
    ).alias("measure", "value")
    counts_df = count_values(
        fill_categorical_nulls(listings, keys).select(*keys, measures),
        [*keys, "measure"],
        "value",
    )

    def pivot_measure(measure_index: int, name: str) -> Column:
        return F.max(F.when(F.col("measure") == measure_index, F.col(name)))

    return (
        quantiles_by_key(counts_df, [*keys, "measure"], QUARTILE_PROBABILITIES)
        .groupBy(*keys)
        .agg(
            pivot_measure(0, "rows").alias("listings"),
            pivot_measure(0, "values").alias("priced_listings"),
            *[
                pivot_measure(0, name).alias(f"{name}_price")
                for name in QUARTILE_PROBABILITIES
            ],
            pivot_measure(1, "median").alias("median_price_per_sqm"),
        )
    )


def compute_price_trend(listings: DataFrame) -> DataFrame:
    """Compute the exact median price per square metre and its month-over-month ratio by district and month."""
    keys = ["location", "month"]
    valid_df = _filter_positive_price_and_size(listings).withColumn(
        "month", utc_month("scraped_at")
    )
    medians_df = quantiles_by_key(
        count_values(valid_df, keys, _price_per_sqm()), keys, {"median": 0.5}
    )
    window = Window.partitionBy("location").orderBy("month")
    previous_median = F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag("median").over(window),
    )
    return medians_df.select(
        *keys,
        F.col("rows").alias("listings"),
        F.col("median").alias("median_price_per_sqm"),
        (F.col("median") / previous_median).alias("ratio_to_previous"),
    )


def estimate_price_ranges(listings: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Estimate each district's 10th, 50th and 90th percentile of price per square metre, within ``rank_error``."""
    percentiles = approx_quantile_aggregates(
        _price_per_sqm(), {"p10": 0.1, "p50": 0.5, "p90": 0.9}, rank_error
    )
    return (
        _filter_positive_price_and_size(listings)
        .groupBy("location")
        .agg(
            F.count("*").alias("listings"),
            *[value.alias(name) for name, value in percentiles.items()],
        )
    )


def fit_size_regressions(listings: DataFrame) -> DataFrame:
    """Regress the capped price on size for each district. The slope is the marginal price of a square metre."""
    labelled_df = fill_categorical_nulls(add_label(listings), ["location"]).where(
        F.col("size").isNotNull()
    )
    size_varies, label_varies = (
        F.min(name) < F.max(name) for name in ("size", "label")
    )

    def guard_zero_variance(
        statistic: Column, constant_label_default: Column
    ) -> Column:
        return F.when(
            size_varies,
            F.when(label_varies, statistic).otherwise(constant_label_default),
        )

    return labelled_df.groupBy("location").agg(
        F.count("*").alias("listings"),
        guard_zero_variance(F.regr_slope("label", "size"), F.lit(0.0)).alias("slope"),
        guard_zero_variance(F.regr_intercept("label", "size"), F.min("label")).alias(
            "intercept"
        ),
        guard_zero_variance(F.regr_r2("label", "size"), F.lit(None)).alias("r2"),
    )


def find_underpriced_listings(
    listings: DataFrame, models: RegisteredModels, per_district: int = 10
) -> DataFrame:
    """Find the listings in each district that are priced furthest below the latest model's prediction."""
    price_ratio = F.try_divide("price", "predicted_price")
    underpriced_df = models.score_with_latest(
        fill_categorical_nulls(filter_priced(listings), ["location"])
    ).where(
        (F.col("predicted_price") > 0)
        & (price_ratio >= MIN_PLAUSIBLE_PRICE_RATIO)
        & (price_ratio < 1)
    )
    ranked_df = top_per_group(
        underpriced_df,
        ["location"],
        [F.round(price_ratio, 6), "listing_id"],
        per_district,
    )
    return ranked_df.select(
        "location", "place", "listing_id", "price", "predicted_price"
    )


def _price_per_sqm() -> Column:
    return F.when(F.col("size") > 0, F.try_divide("price", "size"))


def _filter_positive_price_and_size(listings: DataFrame) -> DataFrame:
    return fill_categorical_nulls(
        listings.where((F.col("price") > 0) & (F.col("size") > 0)), ["location"]
    )
