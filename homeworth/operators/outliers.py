"""Compute quartiles and interquartile range (IQR) fences, and cap outliers at those fences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import clip
from homeworth.operators.groups import lookup_by_group
from homeworth.operators.imputation import filter_priced
from homeworth.operators.quantiles import compute_column_quantiles

# The fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def fences(q1: Column | float, q3: Column | float) -> tuple:
    """Return the lower and upper IQR fences, as numbers or columns to match the inputs."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Quartiles:
    """The exact quartiles of a column; all None if it has no non-null values."""

    q1: float | None
    median: float | None
    q3: float | None

    @property
    def fences(self) -> tuple[float | None, float | None]:
        return (None, None) if self.q1 is None else fences(self.q1, self.q3)


def quartiles_per_group(
    rows: DataFrame, columns: Sequence[str], groups: int
) -> list[dict[str, Quartiles]]:
    group_quantiles = compute_column_quantiles(
        rows, columns, list(QUARTILE_PROBABILITIES.values()), groups
    )
    return [
        {name: Quartiles(*values) for name, values in by_column.items()}
        for by_column in group_quantiles
    ]


def quartiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    return quartiles_per_group(rows, columns, 1)[0]


def cap_column(column: str, *group_quartiles: Quartiles) -> Column:
    """Cap ``column`` at its IQR fences. Given quartiles for several groups, each row uses its own group's fences."""
    lower, upper = zip(*(stats.fences for stats in group_quartiles))
    return clip(F.col(column), lookup_by_group(lower), lookup_by_group(upper))


def cap_at_fences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cap each column at its own IQR fences. No rows are dropped and nulls are preserved."""
    return rows.withColumns(
        {
            name: cap_column(name, stats)
            for name, stats in quartiles(rows, columns).items()
        }
    )


def add_label(listings: DataFrame) -> DataFrame:
    """Return the priced listings with a ``label`` column: the price capped at its IQR fences."""
    priced_df = filter_priced(listings)
    return priced_df.withColumn(
        "label", cap_column("price", quartiles(priced_df, ["price"])["price"])
    )
