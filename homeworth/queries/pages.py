"""Queries over stored result pages."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.extraction import (
    extract_cards,
    extract_next_links,
    salvage_cards,
)
from homeworth.operators.pagination import follow_links
from homeworth.plans.extract import backfill_clean_table, extract_feed, replay_crawls
from homeworth.plans.flow import FlowPaths, cleaning_stage, extraction_stage, run_stages
from homeworth.plans.stores import PageStore, backfill
from homeworth.reports.data_quality import compute_field_coverage
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import CARD_KEY, FIELDS
from homeworth.sources.tables import read_table, table_path


def extract_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw feed (one row per listing card on a fetched page), write it as CSV and read it back."""
    return extract_feed(
        spark, table_path(data_dir, "result_pages"), scratch_path(spark, "feed")
    )


def crawl_to_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed for each crawl, with listings in crawl order."""
    crawls_path = table_path(data_dir, "crawls")
    pages_path = table_path(data_dir, "result_pages")
    return replay_crawls(spark, crawls_path, pages_path, scratch_path(spark, "feeds"))


def pages_to_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table directly from result pages, keeping each listing's lineage."""
    return backfill_clean_table(
        spark, table_path(data_dir, "result_pages"), scratch_path(spark, "clean")
    )


def salvage_broken_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings from pages with malformed HTML and report the type of damage for each page."""
    return salvage_cards(read_table(spark, data_dir, "result_pages"))


def salvage_to_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tolerant extraction and cleaning on damaged pages and return the clean table."""
    paths = FlowPaths(scratch_path(spark, "flow"))
    extraction = extraction_stage(
        spark, table_path(data_dir, "damaged_pages"), paths, tolerant=True
    )
    run_stages(spark, paths, [extraction, cleaning_stage(spark, paths.raw_feed, paths)])
    return spark.read.parquet(paths.clean).select(
        *CARD_KEY, "crawl_id", "damage", *FIELDS
    )


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute next-page URL for each fetched page."""
    return extract_next_links(read_table(spark, data_dir, "result_pages"))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's page sequence by following pagination links from its start URL to the last page."""
    return follow_links(
        read_table(spark, data_dir, "crawls"),
        read_table(spark, data_dir, "result_pages"),
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each extracted field is empty, per crawl and layout."""
    return compute_field_coverage(
        extract_cards(read_table(spark, data_dir, "result_pages"), ["crawl_id"])
    )


def upsert_latest_pages(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all fetches into the page store in batches and return the latest successful fetch per URL."""
    store = PageStore(spark, scratch_path(spark, "pages"))
    latest_pages_df = backfill(
        store, read_table(spark, data_dir, "result_pages"), "fetched_at", batches
    )
    return latest_pages_df.drop("http_status", "html")


LATEST_PAGES_SQL = """
SELECT url, page_id, crawl_id, fetched_at, length(html) AS html_length,
       min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at
FROM result_pages
WHERE http_status BETWEEN 200 AND 299 AND html <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""
