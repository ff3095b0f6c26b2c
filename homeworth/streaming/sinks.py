"""Streaming sinks with exactly-once semantics across restarts.

Each stream stores its checkpoint inside its output directory so that the two always stay together.
``trigger_interval`` is the processing-time trigger, such as ``"1 minute"``. Without it, the stream uses the
``availableNow`` trigger: it processes all available data and then stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homeworth.sources.batches import BatchTable, keep_latest_by_key

# Deduplicating without a watermark needs more state than fits in Spark's default on-heap state store, so use RocksDB.
# These defaults apply to the library's streams unless they are already set on the session.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_parquet_sink(
    stream_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table that can be read with ``spark.read.parquet`` or by downstream streams."""
    return _start(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent to handle replays."""
    return _start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        path,
        trigger_interval,
    )


def add_stateful_batch(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of a stateful stream. A batch already in the table is still evaluated to advance the state."""
    if batch_id not in table:
        table.add(batch_df, batch_id)
    else:
        batch_df.write.format("noop").mode("append").save()


class UpsertTable:
    """A table with one row per key. Each micro-batch upserts only the rows that changed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._table = BatchTable(
            spark,
            path,
            f"{schema}, batch_id bigint",
            keep_latest_by_key(keys, "batch_id"),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        add_stateful_batch(
            self._table, updates_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{path}/_checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        return writer.start()
    finally:
        # The query copies the session config when it starts, so the temporary settings can be removed.
        for key in unset_keys:
            spark.conf.unset(key)
