"""Incrementally loaded tables whose contents do not depend on batch boundaries or batch order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.extraction import fetch_succeeded
from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import FIELDS, RAW_FIELDS_SCHEMA
from homeworth.sources.batches import BatchTable

SEARCH_KEY = ("base_url", "region_id", "location_ids")

# Each store is hash-partitioned by key into this many buckets. Changing the value breaks existing stores.
NUM_BUCKETS = 64


def _hash_bucket(*key_columns: str) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(NUM_BUCKETS))


class PageStore:
    """Stores the latest successful fetch per URL, so retried and duplicate fetches are extracted only once."""

    SCHEMA = (
        "url string, page_id bigint, crawl_id bigint, fetched_at timestamp, http_status int, html string, "
        "html_length bigint, first_fetched_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, self.SCHEMA, self._newest_per_url, part=_hash_bucket("url")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, fetches_df: DataFrame, batch_id: str | int | None = None) -> None:
        valid_df = fetches_df.where(
            fetch_succeeded() & (F.col("html") != "")
        ).withColumns(
            {"html_length": F.length("html"), "first_fetched_at": F.col("fetched_at")}
        )
        self.table.add(self._newest_per_url(valid_df), batch_id)

    @staticmethod
    def _newest_per_url(pages_df: DataFrame) -> DataFrame:
        # Aggregate each column separately so column pruning can skip html when a reader does not need it.
        sort_key = F.struct("fetched_at", "page_id")
        latest_cols = [
            F.max_by(name, sort_key).alias(name)
            for name in pages_df.drop("url", "first_fetched_at").columns
        ]
        return pages_df.groupBy("url").agg(
            *latest_cols, F.min("first_fetched_at").alias("first_fetched_at")
        )


class SearchSnapshots:
    """Stores the current raw listings: for each search, the rows from its latest non-empty crawl."""

    SCHEMA = f"row_id bigint, crawl_id bigint, {RAW_FIELDS_SCHEMA}, bucket bigint"

    def __init__(self, crawls: DataFrame, path: str):
        self._crawls = crawls
        self.table = BatchTable(
            crawls.sparkSession,
            path,
            self.SCHEMA,
            self._of_current_crawls,
            part=F.col("bucket"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def load(self, raw_df: DataFrame, batch_id: str | int | None = None) -> None:
        """Load a batch of raw listings, dropping rows whose ``crawl_id`` is not in the crawls table."""
        self.table.add(self._of_current_crawls(raw_df), batch_id)

    def _of_current_crawls(self, df: DataFrame) -> DataFrame:
        non_empty_crawls_df = self._crawls.join(
            df.select("crawl_id").distinct(), "crawl_id"
        )
        latest_crawl_id = F.max(F.struct("started_at", "crawl_id"))["crawl_id"].alias(
            "crawl_id"
        )
        latest_crawls_df = checkpoint_dataframe(
            non_empty_crawls_df.groupBy(*SEARCH_KEY)
            .agg(latest_crawl_id)
            .select("crawl_id", _hash_bucket(*SEARCH_KEY).alias("bucket"))
        )
        return lookup_join(
            df.select("row_id", "crawl_id", *FIELDS),
            latest_crawls_df,
            ["crawl_id"],
            "inner",
        ).distinct()


def backfill(
    store: PageStore | SearchSnapshots,
    df: DataFrame,
    time_column: str,
    num_batches: int,
) -> DataFrame:
    """Load historical data in ``num_batches`` equal time ranges. A rerun skips batches that are already loaded."""
    for batch_id, batch_df in _split_by_time_range(df, time_column, num_batches):
        if batch_id not in store.table:
            store.load(batch_df, batch_id)
    return store.read()


def _split_by_time_range(
    df: DataFrame, time_column: str, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    min_ts, max_ts, row_count = df.agg(
        *[F.unix_micros(agg_fn(time_column)) for agg_fn in (F.min, F.max)], F.count("*")
    ).first()
    if row_count == 0:
        return
    interval = (max_ts - min_ts) // num_batches + 1
    for start in range(min_ts, max_ts + 1, interval):
        bounds = [
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        ]
        # Include the total row count in the batch ID so the same range is reloaded if late data has arrived.
        yield f"{start}-{interval}-{row_count}", df.where(
            F.col(time_column).between(*bounds)
        )
