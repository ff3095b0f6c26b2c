"""Append-only streams for card extraction, cleaning of raw ads and feed files, and scoring of price requests."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homeworth.models.registry import RegisteredModels, with_version
from homeworth.operators.cleaning import clean_listings
from homeworth.operators.extraction import extract_cards
from homeworth.operators.feed_records import (
    accepted_records,
    parse_feed_records,
    rejected_records,
    materialise_by_validity,
)
from homeworth.operators.repeats import deduplicate_by_key
from homeworth.runtime.tasks import run_concurrently
from homeworth.schema import CLEAN_FIELDS_SCHEMA, TABLE_SCHEMAS
from homeworth.sources.batches import BatchTable
from homeworth.sources.feeds import empty_feed_files, stream_feed_files
from homeworth.streaming.sinks import (
    add_stateful_batch,
    start_parquet_sink,
    start_foreach_batch,
)

_LINEAGE_SCHEMA = "file_id bigint, file_name string, record_number bigint"


def start_extraction(
    pages_df: DataFrame, raw_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Extract listing cards from incoming pages and append them to the raw table."""
    return start_parquet_sink(extract_cards(pages_df), raw_path, trigger_interval)


def start_cleaning(
    raw_df: DataFrame, clean_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean incoming raw ads and append them to the clean table."""
    return start_parquet_sink(clean_listings(raw_df), clean_path, trigger_interval)


class RequestPricer:
    """Appends one predicted price per request, using the latest model version registered when the request arrives.

    Requests can be redelivered at any time, so all request IDs are kept in the deduplication state. Requests that
    arrive while the registry is empty are buffered and scored in the first micro-batch for which a model is available.
    """

    SCHEMA = "request_id bigint, requested_at timestamp, model_version bigint, predicted_price double"

    def __init__(
        self,
        spark: SparkSession,
        read_registry: Callable[[], RegisteredModels],
        path: str,
    ):
        self._read_registry = read_registry
        self._path = path
        self._answers = BatchTable(spark, f"{path}/answers", self.SCHEMA)
        self._waiting = BatchTable(
            spark, f"{path}/waiting", TABLE_SCHEMAS["price_requests"]
        )
        self._version = self._model = None

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            deduplicate_by_key(requests_df, "request_id"),
            self._answer,
            self._path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._answers.read()

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        registry = self._read_registry()
        latest_version = registry.latest()
        # Route a batch replayed after a restart to the same table as its first attempt.
        if batch_id in self._answers:
            add_stateful_batch(self._answers, requests_df, batch_id)
        elif latest_version is None or batch_id in self._waiting:
            add_stateful_batch(self._waiting, requests_df, batch_id)
        else:
            if latest_version != self._version:
                self._version, self._model = latest_version, registry.load(
                    [latest_version]
                )
            for pending_batch_id in takewhile(
                self._waiting.__contains__, reversed(range(batch_id))
            ):
                requests_df = requests_df.unionByName(
                    self._waiting.batch(pending_batch_id), allowMissingColumns=True
                )
            add_stateful_batch(
                self._answers,
                self._model.score(with_version(requests_df, latest_version)),
                batch_id,
            )


class FeedIngestor:
    """Loads and cleans each CSV feed file in a landing folder exactly once, and quarantines invalid records."""

    def __init__(self, spark: SparkSession, folder: str, path: str):
        self._spark = spark
        self._folder = folder
        self._path = path
        self._clean = BatchTable(
            spark, f"{path}/clean", f"{_LINEAGE_SCHEMA}, {CLEAN_FIELDS_SCHEMA}"
        )
        self._rejects = BatchTable(
            spark, f"{path}/rejects", f"{_LINEAGE_SCHEMA}, reason string, record string"
        )

    def start(
        self, files_per_batch: int | None = None, trigger_interval: str | None = None
    ) -> StreamingQuery:
        files_df = stream_feed_files(self._spark, self._folder, files_per_batch)
        return start_foreach_batch(files_df, self._load, self._path, trigger_interval)

    def clean_table(self) -> DataFrame:
        return self._clean.read()

    def rejects(self) -> DataFrame:
        """Return the records rejected so far, plus the zero-byte files, which the streaming source skips."""
        empty_file_records_df = parse_feed_records(
            empty_feed_files(self._spark, self._folder)
        )
        return self._rejects.read().unionByName(rejected_records(empty_file_records_df))

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        files_df.persist()
        try:
            records_df = materialise_by_validity(parse_feed_records(files_df))
        finally:
            files_df.unpersist()
        run_concurrently(
            self._spark,
            lambda: self._clean.add(
                clean_listings(accepted_records(records_df)), batch_id
            ),
            lambda: self._rejects.add(rejected_records(records_df), batch_id),
        )
