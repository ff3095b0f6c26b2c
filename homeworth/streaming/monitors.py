"""Streams that incrementally maintain summary tables. No watermarks are used, so late data is never dropped."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homeworth.functions.dates import utc_day
from homeworth.functions.text import or_unknown
from homeworth.operators.cleaning import clean_field
from homeworth.operators.extraction import fetch_succeeded
from homeworth.operators.imputation import filter_priced
from homeworth.operators.joins import lookup_join
from homeworth.operators.metrics import compute_error_metrics, filter_valid_predictions
from homeworth.operators.quantiles import count_values, quantiles_by_key
from homeworth.operators.repeats import deduplicate_by_key
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, UNKNOWN
from homeworth.sources.batches import BatchTable, summed
from homeworth.streaming.sinks import UpsertTable, start_foreach_batch


class Monitor(ABC):
    """Base class for a streaming query that maintains a summary table at ``path``."""

    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._summary = UpsertTable(spark, f"{path}/summary", self.SCHEMA, self.KEYS)

    def read(self) -> DataFrame:
        return self._summary.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            self._prepare(stream_df), self._update, self._path, trigger_interval
        )

    @abstractmethod
    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.update(batch_df, batch_id)


class CrawlHealthMonitor(Monitor):
    """Tracks per-crawl counts of fetches, failed fetches, distinct URLs and URLs never fetched successfully."""

    SCHEMA = (
        "crawl_id bigint, fetches bigint, failed_fetches bigint, urls bigint, lost_urls bigint, "
        "first_fetched_at timestamp, last_fetched_at timestamp"
    )
    KEYS = ("crawl_id",)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        # The state has one entry per attempted URL and one per successful URL, so a large crawl is distributed
        # across all tasks. The difference between the two distinct counts is the number of lost URLs.
        fetches_df = stream_df.select(
            "crawl_id",
            "url",
            "fetched_at",
            fetch_succeeded().eqNullSafe(True).alias("ok"),
        )
        event_types = F.when(F.col("ok"), F.lit(["tried", "reached"])).otherwise(
            F.lit(["tried"])
        )
        events_df = fetches_df.select(
            "crawl_id", "url", F.explode(event_types).alias("first")
        )
        distinct_events_df = deduplicate_by_key(events_df, *events_df.columns)
        attempted_count, succeeded_count = (
            F.count_if(F.col("first") == event_type)
            for event_type in ("tried", "reached")
        )
        return (
            fetches_df.unionByName(distinct_events_df, allowMissingColumns=True)
            .groupBy("crawl_id")
            .agg(
                F.count("ok").alias("fetches"),
                F.count_if(~F.col("ok")).alias("failed_fetches"),
                attempted_count.alias("urls"),
                (attempted_count - succeeded_count).alias("lost_urls"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )


class ModelErrorMonitor(Monitor):
    """Tracks pooled error metrics per day and model name from a stream of test predictions."""

    SCHEMA = "day date, model_name string, predictions bigint, mae double, rmse double, r2 double"
    KEYS = ("day", "model_name")

    def __init__(self, runs_df: DataFrame, path: str):
        super().__init__(runs_df.sparkSession, path)
        self._model_names = runs_df.select("run_id", "model_name")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        predictions_df = lookup_join(
            filter_valid_predictions(stream_df), self._model_names, ["run_id"]
        ).fillna({"model_name": UNKNOWN})
        return compute_error_metrics(
            predictions_df.withColumn("day", utc_day("logged_at")), self.KEYS
        )


class DailyPriceMonitor(Monitor):
    """Tracks listing counts, price range and exact median price per day and district from a stream of raw ads."""

    SCHEMA = (
        "day date, location string, listings bigint, priced_listings bigint, "
        "min_price bigint, max_price bigint, median_price double"
    )
    KEYS = ("day", "location")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "day date, location string, value bigint, rows bigint"
        self._counts = BatchTable(
            spark, f"{path}/counts", schema, summed("rows"), part=F.col("day")
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        location = or_unknown(clean_field("location"))
        price = clean_field("price")
        return stream_df.select(
            utc_day("scraped_at").alias("day"),
            location.alias("location"),
            price.alias("price"),
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        # A median cannot be updated incrementally, but counts per price can. Only the days in this batch are re-read.
        self._counts.add(count_values(batch_df, self.KEYS, "price"), batch_id)
        changed_keys_df = checkpoint_dataframe(
            self._counts.batch(batch_id).select(*self.KEYS).distinct()
        )
        counts_df = checkpoint_dataframe(
            lookup_join(
                self._counts.read(self._counts.parts(batch_id)),
                changed_keys_df,
                self.KEYS,
                "left_semi",
            )
        )
        column_mapping = {
            "rows": "listings",
            "values": "priced_listings",
            "min": "min_price",
            "max": "max_price",
        }
        super()._update(
            quantiles_by_key(
                counts_df, self.KEYS, {"median_price": 0.5}
            ).withColumnsRenamed(column_mapping),
            batch_id,
        )


class PreprocessorStateMonitor(Monitor):
    """Tracks the parameters that a preprocessor would have if fitted on all clean listings received so far.

    The summary has one row per category, plus one row with category ``''`` per numeric feature with a non-null value.
    """

    SCHEMA = "feature string, category string, row_count bigint, fill_value double, mean double, scale double"
    KEYS = ("feature", "category")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "feature string, category string, value bigint, rows bigint"
        self._counts = BatchTable(spark, f"{path}/counts", schema, summed("rows"))

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        feature_rows = [
            (F.lit(name), or_unknown(F.col(name)), F.lit(None).cast("bigint"))
            for name in CATEGORICAL_FEATURES
        ]
        feature_rows += [
            (F.lit(name), F.lit(""), F.col(name)) for name in NUMERIC_FEATURES
        ]
        unpivoted = F.stack(
            F.lit(len(FEATURES)), *[column for row in feature_rows for column in row]
        )
        return filter_priced(stream_df).select(unpivoted.alias(*self.KEYS, "value"))

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new median changes the imputed value of every earlier null, so recompute the statistics from all counts.
        self._counts.add(count_values(batch_df, self.KEYS, "value"), batch_id)
        counts_df = self._counts.read()
        is_numeric = F.col("category") == ""
        category_counts_df = counts_df.where(~is_numeric).select(
            *self.KEYS, F.col("rows").alias("row_count")
        )
        medians_df = quantiles_by_key(
            counts_df.where(is_numeric), ["feature"], {"fill_value": 0.5}
        )
        fill_values_df = medians_df.where(F.col("values") > 0).select(
            "feature", F.col("values").alias("row_count"), "fill_value"
        )

        deviation = F.coalesce(F.col("value") - F.col("fill_value"), F.lit(0.0))
        mean_deviation, mean_squared_deviation = (
            F.sum(F.col("rows") * term) / F.sum("rows")
            for term in (deviation, deviation * deviation)
        )
        variance = mean_squared_deviation - mean_deviation * mean_deviation
        numeric_stats_df = (
            counts_df.where(is_numeric)
            .join(F.broadcast(fill_values_df), "feature")
            .groupBy(*self.KEYS, "row_count", "fill_value")
            .agg(
                (F.col("fill_value") + mean_deviation).alias("mean"),
                F.when(variance > 0, F.sqrt(variance)).otherwise(1.0).alias("scale"),
            )
        )
        super()._update(
            category_counts_df.unionByName(numeric_stats_df, allowMissingColumns=True),
            batch_id,
        )
