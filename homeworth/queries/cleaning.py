"""Queries over raw listings and feed files."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.functions.text import MISSING_TOKENS
from homeworth.plans.clean import clean_table, validate_feeds
from homeworth.plans.stores import SearchSnapshots, backfill
from homeworth.reports.data_quality import (
    count_cleaning_losses,
    top_unparsed_values,
    estimate_distinct_values,
    find_suspect_numbers,
)
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import FIELDS
from homeworth.sources.listings import read_clean_listings
from homeworth.sources.tables import read_table, overwrite_table, table_path


def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed clean table, parsing district, property type and the four numeric fields from free text."""
    clean_df = clean_table(
        spark, table_path(data_dir, "raw_listings"), scratch_path(spark, "clean")
    )
    return clean_df.select("row_id", *FIELDS)


_WHITESPACE_CHARS = r"\s\p{Z}\x0b\x1c-\x1f\x85"
_NULLIFY_MISSING_SQL = ", ".join(
    f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
    for name in FIELDS
)

TIMESTAMPED_CLEAN_LISTINGS_SQL = rf"""
SELECT row_id, scraped_at,
       nullif(regexp_replace(split_part(location, ',', 1), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g'), '') AS location,
       try_cast(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price,
       nullif(regexp_extract(property_type, '[^{_WHITESPACE_CHARS}]+'), '') AS property_type,
       try_cast(regexp_extract(size, '\p{{Nd}}+') AS BIGINT) AS size,
       construction_type,
       try_cast(regexp_extract(year_built, '\p{{Nd}}{{4}}') AS BIGINT) AS year_built,
       if(floor_number = 'Партер', 0, try_cast(regexp_extract(floor_number, '-?\p{{Nd}}+') AS BIGINT)) AS floor_number,
       floor_type
FROM (SELECT row_id, scraped_at, {_NULLIFY_MISSING_SQL} FROM raw_listings)
"""

CLEAN_LISTINGS_SQL = (
    f"SELECT * EXCLUDE (scraped_at) FROM ({TIMESTAMPED_CLEAN_LISTINGS_SQL})"
)

_RAW_AND_CLEAN_VALUES_SQL = f"""
SELECT clean.scraped_at, unnest({list(FIELDS)}) AS field,
       unnest([{", ".join(f"raw.{name}" for name in FIELDS)}]) AS raw_value,
       unnest([{", ".join(f"clean.{name}::VARCHAR" for name in FIELDS)}]) AS clean_value
FROM (SELECT row_id, {_NULLIFY_MISSING_SQL} FROM raw_listings) raw JOIN ({TIMESTAMPED_CLEAN_LISTINGS_SQL}) clean USING (row_id)
"""


def reload_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean table to CSV and read it back the way feature preparation does."""
    csv_path = scratch_path(spark, "clean-csv")
    clean_table(
        spark,
        table_path(data_dir, "raw_listings"),
        scratch_path(spark, "clean"),
        csv_path,
    )
    return read_clean_listings(spark, csv_path).select("row_id", *FIELDS)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that were missing, lost in cleaning or kept, per month and field."""
    return count_cleaning_losses(_read_raw_listings(spark, data_dir))


CLEANING_LOSSES_SQL = f"""
SELECT date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month, field,
       count(*) FILTER (raw_value IS NULL) AS missing_count,
       count(*) FILTER (raw_value IS NOT NULL AND clean_value IS NULL) AS lost_count,
       count(clean_value) AS kept_count
FROM ({_RAW_AND_CLEAN_VALUES_SQL})
GROUP BY ALL
"""


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unparseable raw values for each numeric field."""
    return top_unparsed_values(_read_raw_listings(spark, data_dir))


UNPARSED_VALUES_SQL = f"""
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, raw_value))::INT AS place,
       raw_value, count(*) AS row_count
FROM ({_RAW_AND_CLEAN_VALUES_SQL})
WHERE field IN ('price', 'size', 'year_built', 'floor_number') AND raw_value IS NOT NULL AND clean_value IS NULL
GROUP BY field, raw_value
QUALIFY place <= 20
"""


def suspect_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a review table of listings whose price, size or year would be silently misparsed."""
    return overwrite_table(
        find_suspect_numbers(_read_raw_listings(spark, data_dir)),
        scratch_path(spark, "review"),
    )


SUSPECT_NUMBERS_SQL = r"""
SELECT row_id, 'price_decimals' AS reason, price AS raw_value FROM raw_listings
WHERE regexp_matches(price, '\d[.,]\d\d?(\D|$)')
UNION ALL SELECT row_id, 'price_several_numbers', price FROM raw_listings
WHERE NOT list_has_all([' ', chr(160), '.', ','], regexp_split_to_array(price, '\d+')[2:-2])
UNION ALL SELECT row_id, 'price_not_euro', price FROM raw_listings
WHERE regexp_matches(price, '\d') AND NOT regexp_matches(price, '€|EUR')
UNION ALL SELECT row_id, 'size_thousands', size FROM raw_listings
WHERE regexp_matches(size, '^\D*\d{1,3}[ \xa0]\d{3}(\D|$)')
UNION ALL SELECT row_id, 'year_too_long', year_built FROM raw_listings
WHERE length(regexp_extract(year_built, '\d{4,}')) > 4
"""


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality before and after cleaning, to size the feature encoding."""
    return estimate_distinct_values(_read_raw_listings(spark, data_dir))


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered feed file, reporting its header, record count and records with the wrong field count."""
    files_df = ensure_parallelism(read_table(spark, data_dir, "feed_files"))
    return validate_feeds(
        files_df, scratch_path(spark, "report"), scratch_path(spark, "set-aside")
    ).drop("file_name")


def refresh_search_snapshots(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load all raw listings in batches and return the current listings for each search."""
    store = SearchSnapshots(
        read_table(spark, data_dir, "crawls"), scratch_path(spark, "snapshots")
    )
    return backfill(
        store, read_table(spark, data_dir, "raw_listings"), "scraped_at", batches
    )


CURRENT_ADS_SQL = """
SELECT * EXCLUDE (scraped_at) FROM raw_listings
WHERE crawl_id IN (
    SELECT crawl_id FROM crawls WHERE crawl_id IN (SELECT crawl_id FROM raw_listings)
    QUALIFY row_number() OVER (
        PARTITION BY base_url, region_id, location_ids ORDER BY started_at DESC, crawl_id DESC) = 1)
"""


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "raw_listings"))
