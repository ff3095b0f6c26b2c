"""Deduplication of the exact duplicates caused by at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homeworth.schema import FEATURES


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key from a batch or streaming DataFrame.

    Spark deduplicates batch data map-side, but would shuffle all duplicates of a key in a stream to one task.
    Streams are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def deduplicate_requests(requests_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct requests in a batch DataFrame: ``request_id``, ``extra_cols`` and the features.

    ``distinct`` uses a hash aggregation, whereas picking the string columns of one row per ID would require a sort.
    """
    return requests_df.select("request_id", *extra_cols, *FEATURES).distinct()
