"""Streaming queries that process all available files of a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.models.registry import RegisteredModels
from homeworth.queries.cleaning import TIMESTAMPED_CLEAN_LISTINGS_SQL
from homeworth.queries.features import PREPROCESSOR_SLOTS_SQL, PRICED_LISTINGS_SQL
from homeworth.queries.runs import ERROR_METRICS_SQL, VALID_PREDICTIONS_SQL
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import (
    CATEGORICAL_FEATURES,
    CLEAN_FIELDS_SCHEMA,
    FEATURES,
    NUMERIC_FEATURES,
    RAW_FIELDS_SCHEMA,
)
from homeworth.sources.tables import read_table, read_stream_with_schema, table_path
from homeworth.streaming.ingest import RequestPricer, start_cleaning, start_extraction
from homeworth.streaming.monitors import (
    CrawlHealthMonitor,
    DailyPriceMonitor,
    ModelErrorMonitor,
    Monitor,
    PreprocessorStateMonitor,
)


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing cards from the stream of result pages and return the raw table."""
    path = scratch_path(spark, "raw")
    start_extraction(
        _read_repartitioned_stream(spark, data_dir, "result_pages"), path
    ).awaitTermination()
    return spark.read.schema(
        f"page_id bigint, layout string, card_number int, {RAW_FIELDS_SCHEMA}"
    ).parquet(path)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of raw listings and return the clean table."""
    path = scratch_path(spark, "clean")
    start_cleaning(
        _read_repartitioned_stream(spark, data_dir, "raw_listings"), path
    ).awaitTermination()
    return spark.read.schema(
        f"row_id bigint, scraped_at timestamp, {CLEAN_FIELDS_SCHEMA}"
    ).parquet(path)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the latest registered model, returning one prediction per request."""
    pricer = RequestPricer(
        spark,
        lambda: RegisteredModels.read(spark, data_dir),
        scratch_path(spark, "scored"),
    )
    return _process_available_and_read(
        pricer, _read_stream(spark, data_dir, "price_requests")
    )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate raw listings into daily counts and median asking prices per district."""
    monitor = DailyPriceMonitor(spark, scratch_path(spark, "prices"))
    return _process_available_and_read(
        monitor, _read_repartitioned_stream(spark, data_dir, "raw_listings")
    )


DAILY_PRICES_SQL = f"""
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS day, coalesce(location, 'Unknown') AS location,
       count(*) AS listings, count(price) AS priced_listings,
       min(price) AS min_price, max(price) AS max_price, median(price::DOUBLE) AS median_price
FROM ({TIMESTAMPED_CLEAN_LISTINGS_SQL})
GROUP BY 1, 2
"""


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate logged predictions into daily error metrics per model type."""
    monitor = ModelErrorMonitor(
        read_table(spark, data_dir, "model_runs"), scratch_path(spark, "errors")
    )
    return _process_available_and_read(
        monitor, _read_stream(spark, data_dir, "holdout_predictions")
    )


DAILY_ERRORS_SQL = f"""
SELECT make_timestamp(epoch_us(logged_at))::DATE AS day, coalesce(model_name, 'Unknown') AS model_name,
       count(*) AS predictions, {ERROR_METRICS_SQL}
FROM ({VALID_PREDICTIONS_SQL}) LEFT JOIN model_runs USING (run_id)
GROUP BY 1, 2
"""


def stream_preprocessor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the preprocessor's categories, medians, means and scales from clean listings."""
    monitor = PreprocessorStateMonitor(spark, scratch_path(spark, "state"))
    return _process_available_and_read(
        monitor, _read_stream(spark, data_dir, "typed_listings")
    )


PREPROCESSOR_STATE_SQL = f"""
SELECT feature, category, count(*) AS row_count, fill_value, mean, scale
FROM (SELECT unnest({list(FEATURES)}) AS feature,
             unnest([{", ".join([*CATEGORICAL_FEATURES, *(f"if({n} IS NULL, NULL, '')" for n in NUMERIC_FEATURES)])}]) AS category
      FROM ({PRICED_LISTINGS_SQL}))
JOIN (SELECT * REPLACE (coalesce(category, '') AS category) FROM ({PREPROCESSOR_SLOTS_SQL})) USING (feature, category)
GROUP BY ALL
"""


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count fetches, failed fetches and URLs with no successful fetch per crawl."""
    return _process_available_and_read(
        CrawlHealthMonitor(spark, scratch_path(spark, "health")),
        _read_stream(spark, data_dir, "result_pages"),
    )


CRAWL_HEALTH_SQL = """
SELECT crawl_id, count(*) AS fetches, count(*) FILTER (NOT ok) AS failed_fetches, count(DISTINCT url) AS urls,
       count(DISTINCT url) - count(DISTINCT url) FILTER (ok) AS lost_urls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM result_pages)
GROUP BY crawl_id
"""


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream_with_schema(spark, table_path(data_dir, table), table)


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return ensure_parallelism(
        _read_stream(spark, data_dir, table), like=read_table(spark, data_dir, table)
    )


def _process_available_and_read(
    processor: Monitor | RequestPricer, stream_df: DataFrame
) -> DataFrame:
    processor.start(stream_df).awaitTermination()
    return processor.read()
