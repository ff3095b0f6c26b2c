"""Jobs that extract listings from stored result pages."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.operators.cleaning import clean_listings
from homeworth.operators.extraction import extract_cards
from homeworth.operators.pagination import build_crawl_feeds
from homeworth.plans.logged import logged
from homeworth.schema import CARD_KEY, FIELDS
from homeworth.sources.csv_tables import read_csv, write_csv, write_csv_partitions
from homeworth.sources.files import require_disjoint_paths
from homeworth.sources.tables import read_with_schema, overwrite_table


@logged
def extract_feed(
    spark: SparkSession, pages_path: str, feed_path: str, tolerant: bool = False
) -> DataFrame:
    """Overwrite the CSV feed with the listing cards of all successfully fetched pages, then read it back.

    ``tolerant`` parsing also recovers cards that malformed markup would truncate. The feed then includes each card's
    ``crawl_id`` and its page's ``damage``, so that errors can be traced to their source.
    """
    require_disjoint_paths(spark, pages_path, feed_path)
    lineage_cols = ["page_id", "crawl_id"] if tolerant else ["page_id"]
    write_csv(
        extract_cards(
            read_with_schema(spark, pages_path, "result_pages"),
            lineage_cols,
            tolerant=tolerant,
        ),
        feed_path,
    )
    return read_csv(spark, feed_path).fillna("", subset=list(FIELDS))


@logged
def replay_crawls(
    spark: SparkSession, crawls_path: str, pages_path: str, feeds_path: str
) -> DataFrame:
    """Overwrite each crawl's CSV feed with its listing cards, in crawl order.

    A crawl with no cards gets a header-only feed. Feeds of crawls that are not in ``crawls_path`` are unchanged.
    """
    for source_path in (crawls_path, pages_path):
        require_disjoint_paths(spark, source_path, feeds_path)
    crawls_df = read_with_schema(spark, crawls_path, "crawls")
    items_df = build_crawl_feeds(
        crawls_df, read_with_schema(spark, pages_path, "result_pages")
    )
    write_csv_partitions(
        items_df, crawls_df.select("crawl_id"), "item_number", feeds_path
    )
    return items_df


@logged
def backfill_clean_table(
    spark: SparkSession, pages_path: str, clean_path: str
) -> DataFrame:
    """Extract and clean listings in one pass with no intermediate feed, keeping each listing's crawl and page IDs."""
    require_disjoint_paths(spark, pages_path, clean_path)
    cards_df = extract_cards(
        read_with_schema(spark, pages_path, "result_pages"),
        ["page_id", "crawl_id", "fetched_at"],
    )
    return overwrite_table(
        clean_listings(cards_df).select(*CARD_KEY, "crawl_id", "fetched_at", *FIELDS),
        clean_path,
    )
