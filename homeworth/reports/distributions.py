"""Summary statistics of the numeric columns, as used for imputation, outlier capping and scaling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import double
from homeworth.operators.imputation import compute_medians
from homeworth.operators.outliers import QUARTILE_PROBABILITIES, fences, quartiles
from homeworth.schema import NUMERIC_FIELDS


def describe_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return the counts, range, exact median, mean and population standard deviation of each column."""
    medians = compute_medians(df, columns)
    return _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "value_count": F.count(name),
            "null_count": F.count("*") - F.count(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "median": double(medians[name]),
            "mean": F.avg(name),
            "std": F.stddev_pop(name),
        },
    )


def count_outliers(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Return each column's exact quartiles, outlier fences and number of values strictly outside each fence."""
    column_quartiles = quartiles(df, columns)

    def build_aggregates(name: str) -> dict[str, Column]:
        lower, upper = map(double, column_quartiles[name].fences)
        return {
            "q1": double(column_quartiles[name].q1),
            "q3": double(column_quartiles[name].q3),
            "lower_fence": lower,
            "upper_fence": upper,
            "below_count": F.count_if(F.col(name) < lower),
            "above_count": F.count_if(F.col(name) > upper),
        }

    return _aggregate_per_column(df, columns, build_aggregates)


def estimate_fences(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles within ``rank_error`` in a single scan, and derive its outlier fences."""
    quartiles_df = _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "value_count": F.count(name),
            **approx_quantile_aggregates(
                F.col(name), QUARTILE_PROBABILITIES, rank_error
            ),
        },
    )
    return quartiles_df.withColumns(
        dict(zip(("lower_fence", "upper_fence"), fences(F.col("q1"), F.col("q3"))))
    )


def approx_quantile_aggregates(
    value: Column, probabilities: dict[str, float], rank_error: float
) -> dict[str, Column]:
    """Build named approximate quantile aggregates that share one mergeable sketch of bounded size."""
    # Use a higher accuracy than requested, because merging many sketches slightly increases the error.
    sketch = F.percentile_approx(
        value.cast("double"), list(probabilities.values()), round(4 / rank_error)
    )
    return {name: sketch[index] for index, name in enumerate(probabilities)}


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per column, even for empty input."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[value.alias(label) for label, value in build_aggregates(name).items()]
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))
