"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent, and
each text is compared in full with the previous one. Hash collisions therefore never cause false duplicates.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeworth.llm.documents import deduplicate_by_id, text_or_empty, exclude_ids
from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import materialise

# The range partition key is a prefix of this many bytes plus a digest, so the boundary sample stays small regardless of
# text length. The key ends with the id, which lets a very large duplicate group span several partitions to avoid skew.
SPLITTER_BYTES = 32

_RUN_BITS = 40
_RUN_SCHEMA = "doc_id bigint, text_sha256 string, run bigint, leads boolean, border_content binary"


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to a single space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = unchanged,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Exactly one row is kept per normalised text: the one with the smallest or largest id, even if that row is itself
    duplicated. Null text is treated as empty, and null ids rank last. Texts are compared in full regardless of length.
    Other columns are ignored, and empty input produces an empty result.
    """
    id_order, id_agg = {
        "smallest": (F.asc_nulls_last, F.min),
        "largest": (F.desc_nulls_last, F.max),
    }[keep]
    doc_id = F.col("doc_id").cast("bigint")
    content = normalise(text_or_empty()).cast("binary").alias("content")
    hashed_df = documents.select(doc_id, content).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    range_keys = [F.substring("content", 1, SPLITTER_BYTES), "text_sha256"]
    partitioned_df = hashed_df.repartitionByRange(*range_keys, id_order("doc_id"))
    sorted_df = partitioned_df.sortWithinPartitions(
        *range_keys, "content", id_order("doc_id")
    )
    rows = _join_runs_across_ranges(
        materialise(sorted_df.mapInArrow(_assign_run_ids, _RUN_SCHEMA))
    )

    groups = rows.groupBy("group").agg(
        id_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        rows, materialise(groups.where(F.col("group_size") > 1)), ["group"]
    ).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("leads") & (F.col("run") == F.col("group"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Callable[[Column], Column] = unchanged
) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and keep the smallest-id document per normalised text, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        materialise(mark_exact_duplicates(documents, normalise).where(~F.col("kept"))),
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal texts in a sorted partition.

    Two extra boundary rows hold the partition's first and last content, so runs can be merged across partitions.
    """
    first_run_id = TaskContext.get().partitionId() << _RUN_BITS
    run_id, first, last = first_run_id - 1, None, None
    for batch in filter(len, batches):
        contents = batch["content"]
        differs_from_prev = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[contents[0].as_py() != last], differs_from_prev]
        )
        run_ids = run_id + np.cumsum(is_run_start)
        yield _build_run_batch(
            run_ids, batch["doc_id"], batch["text_sha256"], is_run_start
        )
        run_id = int(run_ids[-1])
        first = contents[0].as_py() if first is None else first
        last = contents[-1].as_py()
    if last is not None:
        yield _build_run_batch([first_run_id, run_id], border_content=[first, last])


def _build_run_batch(
    run, doc_id=None, text_sha256=None, leads=None, border_content=None
) -> pa.RecordBatch:
    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return pa.nulls(len(run), dtype) if values is None else pa.array(values, dtype)

    return pa.record_batch(
        {
            "doc_id": to_array(doc_id, pa.int64()),
            "text_sha256": to_array(text_sha256, pa.string()),
            "run": to_array(run, pa.int64()),
            "leads": to_array(leads, pa.bool_()),
            "border_content": to_array(border_content, pa.binary()),
        }
    )


def _join_runs_across_ranges(runs: DataFrame) -> DataFrame:
    """Add ``group`` to each document: the first run with the same content, which may be in an earlier partition."""
    is_boundary = F.col("border_content").isNotNull()
    first_run_id = F.min("run").over(Window.partitionBy("border_content"))
    boundary_groups = materialise(
        runs.where(is_boundary).select("run", first_run_id.alias("group")).distinct()
    )
    rows = runs.where(~is_boundary).drop("border_content")
    return lookup_join(rows, boundary_groups, ["run"]).withColumn(
        "group", F.coalesce("group", "run")
    )
