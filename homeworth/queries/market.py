"""Market analysis queries over asking prices."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.cleaning import clean_listings
from homeworth.queries.cleaning import CLEAN_LISTINGS_SQL
from homeworth.queries.features import LABELLED_LISTINGS_SQL, PRICED_LISTINGS_SQL
from homeworth.reports.comparables import find_nearest_listings
from homeworth.reports.market import (
    estimate_price_ranges,
    summarise_prices,
    compute_price_trend,
    fit_size_regressions,
)
from homeworth.reports.valuation import compute_price_index
from homeworth.runtime.frames import ensure_parallelism
from homeworth.sources.tables import read_table


def district_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and summarise asking prices by district and property type."""
    return summarise_prices(
        clean_listings(ensure_parallelism(read_table(spark, data_dir, "raw_listings")))
    )


DISTRICT_PRICES_SQL = f"""
SELECT coalesce(location, 'Unknown') AS location, coalesce(property_type, 'Unknown') AS property_type,
       count(*) AS listings, count(price) AS priced_listings,
       quantile_cont(price::DOUBLE, 0.25) AS q1_price, median(price::DOUBLE) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS q3_price, median(price / size) FILTER (size > 0) AS median_price_per_sqm
FROM ({CLEAN_LISTINGS_SQL})
GROUP BY 1, 2
"""


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per square metre by district and month."""
    return compute_price_trend(read_table(spark, data_dir, "typed_listings"))


PRICE_TREND_SQL = f"""
WITH medians AS (
    SELECT location, date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month,
           count(*) AS listings, median(price / size) AS median_price_per_sqm
    FROM ({PRICED_LISTINGS_SQL}) WHERE price > 0 AND size > 0 GROUP BY ALL)
SELECT this.*, this.median_price_per_sqm / previous.median_price_per_sqm AS ratio_to_previous
FROM medians this
LEFT JOIN medians previous ON previous.location = this.location AND previous.month + INTERVAL 1 MONTH = this.month
"""


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index, controlling for size, location and property type."""
    return compute_price_index(read_table(spark, data_dir, "typed_listings"))


def approx_district_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of price per square metre in each district using approximate quantiles."""
    return estimate_price_ranges(read_table(spark, data_dir, "typed_listings"))


def district_size_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on floor area per district; the slope is the marginal price per square metre."""
    return fit_size_regressions(read_table(spark, data_dir, "typed_listings"))


SIZE_REGRESSION_SQL = f"""
SELECT location, count(*) AS listings,
       if(min(size) < max(size), regr_slope(label, size), NULL) AS slope,
       if(min(size) < max(size), regr_intercept(label, size), NULL) AS intercept,
       if(min(size) < max(size) AND min(label) < max(label), regr_r2(label, size), NULL) AS r2
FROM ({LABELLED_LISTINGS_SQL})
WHERE size IS NOT NULL
GROUP BY location
"""


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's five nearest neighbours among priced listings of the same district and property type."""
    return find_nearest_listings(
        *(
            read_table(spark, data_dir, table)
            for table in ("price_requests", "typed_listings")
        )
    )


NEAREST_LISTINGS_SQL = """
WITH priced AS (FROM typed_listings WHERE price IS NOT NULL),
filled AS (
    SELECT * REPLACE (
        coalesce(nullif(location, ''), 'Unknown') AS location,
        coalesce(nullif(property_type, ''), 'Unknown') AS property_type,
        coalesce(size, (SELECT median(size) FROM priced), 0) AS size,
        coalesce(floor_number, (SELECT median(floor_number) FROM priced), 0) AS floor_number,
        coalesce(year_built, (SELECT median(year_built) FROM priced), 0) AS year_built)
    FROM (FROM priced UNION ALL BY NAME SELECT DISTINCT * FROM price_requests)),
ads AS (
    SELECT *, coalesce(nullif(stddev_pop(size) OVER (), 0), 1) AS size_scale,
           coalesce(nullif(stddev_pop(floor_number) OVER (), 0), 1) AS floor_scale,
           coalesce(nullif(stddev_pop(year_built) OVER (), 0), 1) AS year_scale
    FROM filled WHERE listing_id IS NOT NULL)
SELECT asked.request_id, ads.listing_id, ads.price,
       sqrt(((asked.size - ads.size) / size_scale) ^ 2 + ((asked.floor_number - ads.floor_number) / floor_scale) ^ 2
            + ((asked.year_built - ads.year_built) / year_scale) ^ 2) AS distance,
       row_number() OVER (PARTITION BY asked.request_id
                          ORDER BY round(distance, 6), ads.scraped_at DESC, ads.listing_id)::INT AS place
FROM (FROM filled WHERE request_id IS NOT NULL) asked JOIN ads USING (location, property_type)
QUALIFY place <= 5
"""
