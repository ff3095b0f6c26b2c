"""Drop listings without a price and impute missing values in the rest."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.functions.numbers import double
from homeworth.functions.text import or_unknown
from homeworth.operators.quantiles import compute_column_quantiles
from homeworth.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def filter_priced(listings: DataFrame) -> DataFrame:
    """Return the listings with a non-null price, which training requires."""
    return listings.where(F.col("price").isNotNull())


def compute_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in compute_column_quantiles(df, columns, [0.5])[0].items()
    }


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace nulls with each column's fill value."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), double(value))
            for name, value in fill_values.items()
        }
    )


def fill_categorical_nulls(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    return df.withColumns({name: or_unknown(F.col(name)) for name in columns})


def impute(df: DataFrame) -> DataFrame:
    """Impute numeric features with their exact median and categorical features with ``Unknown``.

    An all-null numeric column stays null.
    """
    return fill_categorical_nulls(fill_numeric_nulls(df, compute_medians(df)))
