"""Expanding-window monthly backtest of the linear model, using three scans regardless of the number of months.

The first scan computes value counts for each month's medians and outlier fences. The second computes the sufficient
statistics for least squares. Both aggregate by month, so only the aggregates are replicated for later test months.
The third scan computes the error metrics.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.functions.numbers import clip
from homeworth.models.least_squares import (
    ENTRY_COLUMNS,
    INDICATOR_TERMS,
    INTERCEPT,
    LABEL,
    Terms,
    solve_normal_equations,
    sum_products,
)
from homeworth.operators.imputation import fill_categorical_nulls, filter_priced
from homeworth.operators.joins import fits_broadcast, lookup_join
from homeworth.operators.outliers import QUARTILE_PROBABILITIES, fences
from homeworth.operators.quantiles import count_values, quantiles_by_key
from homeworth.runtime.frames import create_small_dataframe, ensure_parallelism
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import (
    CATEGORICAL_FEATURES,
    FIELDS,
    NUMERIC_FIELDS,
    NUMERIC_FEATURES,
)

_RULE_SCHEMA = "tested date, lower double, upper double, " + ", ".join(
    f"{name}_fill double" for name in NUMERIC_FEATURES
)

# Terms aggregated before any month's imputation and clipping rules are applied. Null numeric values get their own term.
# Prices are bucketed into bands between adjacent fences, so each month clips either all prices in a band or none.
_UNIMPUTED_TERMS: Terms = {
    **INDICATOR_TERMS,
    **{
        name: (f"if({name} IS NULL, 'missing', '')", f"coalesce(double({name}), 1D)")
        for name in NUMERIC_FEATURES
    },
    "price": ("band", "double(price)"),
    "capped": ("band", "1D"),
}


def backtest_by_month(listings: DataFrame) -> DataFrame:
    """Compute error metrics for each month after the first, fitting preprocessing and the model on all earlier months.

    ``baseline_mae`` is the MAE of always predicting the mean training label.
    """
    priced_listings = fill_categorical_nulls(filter_priced(listings)).select(
        utc_month("scraped_at").alias("month"), *FIELDS
    )
    rules = _compute_monthly_rules(priced_listings)
    # This table and the other two that are broadcast without a size check have only one row per calendar month.
    rules_df = F.broadcast(
        create_small_dataframe(priced_listings.sparkSession, rules, _RULE_SCHEMA)
    )
    entries = checkpoint_dataframe(
        _build_normal_equations(priced_listings, rules, rules_df)
    )
    train_stats = (
        entries.where(F.col("feature") == INTERCEPT)
        .groupBy("tested")
        .pivot("other_feature", [INTERCEPT, LABEL])
        .sum("total")
        .selectExpr(
            "tested",
            f"bigint({INTERCEPT}) AS train_rows",
            f"{LABEL} / {INTERCEPT} AS mean_label",
        )
    )
    test_df = (
        priced_listings.withColumnRenamed("month", "tested")
        .join(rules_df, "tested")
        .join(F.broadcast(train_stats), "tested")
    )
    return (
        _predict(
            test_df, checkpoint_dataframe(solve_normal_equations(entries, "tested"))
        )
        .withColumn("label", clip(F.col("price"), F.col("lower"), F.col("upper")))
        .groupBy(F.col("tested").alias("month"), "train_rows")
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("avg(abs(label - mean_label)) AS baseline_mae"),
            F.expr("avg(abs(label - prediction)) AS mae"),
            F.expr("sqrt(avg(pow(label - prediction, 2))) AS rmse"),
        )
        .withColumn("rmse", F.greatest("rmse", "mae"))
    )


def _explode_to_test_months(
    df: DataFrame, months: Sequence[datetime.date]
) -> DataFrame:
    """Replicate each row once per later test month (``tested``), for which it serves as training data."""
    months_array = F.lit([month.isoformat() for month in months]).cast("array<date>")
    return (
        ensure_parallelism(df)
        .withColumn("tested", F.explode(months_array))
        .where("tested > month")
    )


def _compute_monthly_rules(listings: DataFrame) -> list[tuple]:
    """Compute each test month's price fences and imputation values from the preceding months."""
    unpivoted = listings.unpivot("month", list(NUMERIC_FIELDS), "field", "value")
    value_counts = checkpoint_dataframe(
        count_values(unpivoted, ["month", "field"], "value")
    )
    months = sorted(
        row.month for row in value_counts.select("month").distinct().collect()
    )
    quantiles = quantiles_by_key(
        _explode_to_test_months(value_counts, months),
        ["tested", "field"],
        QUARTILE_PROBABILITIES,
    )
    quartile_lookup = {(row.tested, row.field): row for row in quantiles.collect()}
    return [
        (
            month,
            *fences(
                quartile_lookup[month, "price"].q1, quartile_lookup[month, "price"].q3
            ),
            *(quartile_lookup[month, name].median or 0.0 for name in NUMERIC_FEATURES),
        )
        for month in months[1:]
    ]


def _build_normal_equations(
    listings: DataFrame, rules: Sequence[tuple], rules_df: DataFrame
) -> DataFrame:
    """Build the normal equation entries for each test month's training set, imputed and clipped by its own rules."""
    all_fences = sorted(
        {fence for _, lower, upper, *_ in rules for fence in (lower, upper)}
    )
    band_lower_bound = F.array_max(
        F.filter(
            F.lit([float("-inf"), *all_fences]), lambda fence: fence <= F.col("price")
        )
    )
    monthly_sums = sum_products(
        ensure_parallelism(listings).withColumn(
            "band", band_lower_bound.cast("string")
        ),
        "month",
        _UNIMPUTED_TERMS,
    )
    # Products of the label with itself are not needed for the fit.
    required_sums = checkpoint_dataframe(
        monthly_sums.where("feature NOT IN ('price', 'capped')")
    )
    (feature, category, factor), (other_feature, other_category, other_factor) = (
        _apply_rules_to_term(""),
        _apply_rules_to_term("other_"),
    )
    terms = [
        term.alias(name)
        for term, name in zip(
            (feature, category, other_feature, other_category), ENTRY_COLUMNS
        )
    ]
    return (
        _explode_to_test_months(required_sums, [month for month, *_ in rules])
        .join(rules_df, "tested")
        .select(
            "tested", *terms, (F.col("total") * factor * other_factor).alias("total")
        )
        .groupBy("tested", *ENTRY_COLUMNS)
        .agg(F.sum("total").alias("total"))
    )


def _apply_rules_to_term(prefix: str) -> list[Column]:
    """Return the feature, category and value multiplier of an unimputed term after applying a month's rules."""
    feature = f"{prefix}feature"
    category = f"{prefix}category"
    band = f"double({category})"
    imputation_cases = " ".join(
        f"WHEN '{name}' THEN if({category} = 'missing', {name}_fill, 1D)"
        for name in NUMERIC_FEATURES
    )
    factor = f"""
        CASE {feature} {imputation_cases}
            WHEN 'price' THEN if({band} >= lower AND {band} < upper, 1D, 0D)
            WHEN 'capped' THEN CASE WHEN {band} < lower THEN lower WHEN {band} >= upper THEN upper ELSE 0D END
            ELSE 1D
        END"""
    return [
        F.expr(f"if({feature} IN ('price', 'capped'), '{LABEL}', {feature})"),
        F.expr(f"if({feature} IN {CATEGORICAL_FEATURES}, {category}, '')"),
        F.expr(factor),
    ]


def _predict(test_df: DataFrame, weights: DataFrame) -> DataFrame:
    monthly_weights = weights.groupBy("tested").agg(
        *[
            F.expr(f"max(weight) FILTER (WHERE feature = '{term}') AS {term}_weight")
            for term in (INTERCEPT, *NUMERIC_FEATURES)
        ]
    )
    joined = test_df.join(F.broadcast(monthly_weights), "tested")
    can_broadcast = fits_broadcast(weights)
    for feature in CATEGORICAL_FEATURES:
        category_weights = weights.where(F.col("feature") == feature).select(
            "tested", "category", "weight"
        )
        joined = lookup_join(
            joined,
            category_weights.toDF("tested", feature, f"{feature}_weight"),
            ["tested", feature],
            small=can_broadcast,
        )
    contributions = [
        f"{INTERCEPT}_weight",
        *(
            f"{name}_weight * coalesce({name}, {name}_fill)"
            for name in NUMERIC_FEATURES
        ),
        *(f"coalesce({name}_weight, 0)" for name in CATEGORICAL_FEATURES),
    ]
    return joined.withColumn("prediction", F.expr(" + ".join(contributions)))
