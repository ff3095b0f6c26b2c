"""Data quality reports on values lost or misparsed during extraction and cleaning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.dates import utc_month
from homeworth.functions.text import first_match, null_if_missing
from homeworth.operators.cleaning import clean_field
from homeworth.operators.ranking import top_per_group
from homeworth.schema import FIELDS, NUMERIC_FIELDS

# Maps each reason to the field it checks and a predicate matching raw text that cleaning parses into a wrong number.
SUSPECT_VALUE_CHECKS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "price_decimals": (
        "price",
        lambda text: text.rlike("[0-9][.,][0-9]{1,2}(?![0-9])"),
    ),
    "price_several_numbers": (
        "price",
        lambda text: text.rlike(r"[0-9](?:[^0-9 \u00a0.,]|[^0-9]{2,}+)[0-9]"),
    ),
    "price_not_euro": (
        "price",
        lambda text: ~text.contains("€") & ~text.contains("EUR") & text.rlike("[0-9]"),
    ),
    "size_thousands": (
        "size",
        lambda text: text.rlike(r"^[^0-9]*+[0-9]{1,3}[ \u00a0][0-9]{3}(?![0-9])"),
    ),
    "year_too_long": (
        "year_built",
        lambda text: F.length(first_match(text, "[0-9]{4,}")) > 4,
    ),
}

# 2**14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
_SKETCH_BITS = 14


def compute_field_coverage(
    cards: DataFrame, keys: Sequence[str] = ("crawl_id", "layout")
) -> DataFrame:
    """Compute how often each extracted field is empty. A spike in ``empty_share`` indicates a site markup change."""
    empty_counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(F.col(field) == "").alias("empty_cards"),
        )
        for field in FIELDS
    ]
    return (
        cards.groupBy(*keys)
        .agg(F.count("*").alias("cards"), F.array(*empty_counts).alias("fields"))
        .select(*keys, "cards", F.inline("fields"))
        .select(
            *keys,
            "field",
            "cards",
            "empty_cards",
            (F.col("empty_cards") / F.col("cards")).alias("empty_share"),
        )
    )


def count_cleaning_losses(raw_listings: DataFrame) -> DataFrame:
    """Count the raw values that were missing, lost in cleaning or kept, per month and field."""

    def count_outcomes(field: str) -> Column:
        present_count = F.count(null_if_missing(F.col(field)))
        kept_count = F.count(clean_field(field))
        return F.struct(
            F.lit(field).alias("field"),
            (F.count("*") - present_count).alias("missing_count"),
            (present_count - kept_count).alias("lost_count"),
            kept_count.alias("kept_count"),
        )

    by_month = raw_listings.groupBy(utc_month("scraped_at").alias("month"))
    return by_month.agg(F.array(*map(count_outcomes, FIELDS)).alias("fields")).select(
        "month", F.inline("fields")
    )


def top_unparsed_values(raw_listings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each numeric field's most frequent unparseable values, which point to missing cleaning rules."""
    unparsed = [
        F.when(clean_field(name).isNull(), null_if_missing(F.col(name))).alias(name)
        for name in NUMERIC_FIELDS
    ]
    stack_args = [arg for name in NUMERIC_FIELDS for arg in (F.lit(name), F.col(name))]
    value_counts = (
        raw_listings.select(*unparsed)
        .select(
            F.stack(F.lit(len(NUMERIC_FIELDS)), *stack_args).alias("field", "raw_value")
        )
        .where(F.col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    top_values = top_per_group(
        value_counts, ["field"], [F.desc("row_count"), "raw_value"], top_n
    )
    return top_values.select("field", "place", "raw_value", "row_count")


def find_suspect_numbers(
    raw_listings: DataFrame, key_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return one row per listing and matching check in :data:`SUSPECT_VALUE_CHECKS`, with the flagged raw value."""
    stack_args = [
        arg
        for reason, (field, is_suspect) in SUSPECT_VALUE_CHECKS.items()
        for arg in (F.lit(reason), F.when(is_suspect(F.col(field)), F.col(field)))
    ]
    flagged = raw_listings.select(
        *key_columns,
        F.stack(F.lit(len(SUSPECT_VALUE_CHECKS)), *stack_args).alias(
            "reason", "raw_value"
        ),
    )
    return flagged.where(F.col("raw_value").isNotNull())


def estimate_distinct_values(raw_listings: DataFrame) -> DataFrame:
    """Return each field's non-null count and its approximate distinct counts before and after cleaning."""

    def hash_non_null(value: Column) -> Column:
        # Hash first because HLL sketches ignore empty strings, which count as a value here.
        return F.when(value.isNotNull(), F.xxhash64(value))

    def estimate_cardinality(name: str) -> Column:
        return F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS)), F.lit(0)
        )

    raw_and_clean = raw_listings.select(
        *FIELDS, *[clean_field(field).alias(f"clean_{field}") for field in FIELDS]
    )
    field_stats = [
        F.struct(
            F.lit(field).alias("field"),
            F.count(field).alias("raw_values"),
            estimate_cardinality(field).alias("raw_distinct"),
            estimate_cardinality(f"clean_{field}").alias("clean_distinct"),
        )
        for field in FIELDS
    ]
    hashes = raw_and_clean.select(
        *[hash_non_null(F.col(name)).alias(name) for name in raw_and_clean.columns]
    )
    return hashes.agg(F.array(*field_stats).alias("fields")).select(F.inline("fields"))
