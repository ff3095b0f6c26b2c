"""Encode training rows compactly for tree fitting: one bin per feature, packed into blocks of bounded size."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from homeworth.operators.groups import GROUP_COLUMN, group_id_column
from homeworth.operators.preprocessing import (
    SCALED_COLUMNS,
    SLOT_COLUMNS,
    Preprocessor,
    encode_features,
)
from homeworth.runtime.scratch import checkpoint_dataframe, materialise
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    get_row_key,
)

register_module_by_value(__name__)

BLOCK_ROWS = 250_000

# A feature is run-length encoded only if the average run length stays at or above this many rows.
_RUN_ROWS = 8

# Numeric values are counted in log-scale buckets of this resolution, so there are few counts even at high cardinality.
_STEPS_PER_LOG_UNIT = 4096

# The rest of a double's 53 significand bits are headroom for summing across features and for sampling with replacement.
_SUM_BITS = 48

_BLOCK_SCHEMA = f"{GROUP_COLUMN} bigint, codes array<binary>, lengths binary, targets binary, hashes binary"


@dataclass(frozen=True)
class Bins:
    """Feature bins for one group. A category's bin is its slot; scaled numeric features are bucketed by ``edges``.

    A target is the label minus ``origin``, quantised to a multiple of ``unit``. Sums of these targets are exact, so the
    fitted trees do not depend on partitioning or aggregation order.
    """

    starts: np.ndarray
    edges: list[np.ndarray]
    origin: float
    unit: float

    @property
    def code_types(self) -> list[np.dtype]:
        return [np.min_scalar_type(width - 1) for width in np.diff(self.starts)]

    def rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.unit) * self.unit

    def tests(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature slot and threshold for a split at each of the ``bins``."""
        num_categories = self.starts[len(CATEGORICAL_FEATURES)]
        numeric_indices = (
            np.searchsorted(self.starts[len(CATEGORICAL_FEATURES) :], bins, "right") - 1
        )
        thresholds = np.concatenate(
            [[0.5], *(np.append(edges, np.inf) for edges in self.edges)]
        )
        return (
            np.where(numeric_indices < 0, bins, num_categories + numeric_indices),
            thresholds[np.maximum(bins - num_categories + 1, 0)],
        )

    def packed(self, rows: pa.Table) -> pa.RecordBatch:
        codes = [
            rows[name].to_numpy() - start
            for name, start in zip(SLOT_COLUMNS, self.starts)
        ]
        codes += [
            np.searchsorted(edges, rows[name].to_numpy())
            for name, edges in zip(SCALED_COLUMNS, self.edges)
        ]
        order, codes, lengths = _run_length_encode(
            [column.astype(dtype) for column, dtype in zip(codes, self.code_types)]
        )
        block = {
            GROUP_COLUMN: rows[GROUP_COLUMN][0].as_py(),
            "codes": [column.tobytes() for column in codes],
            "lengths": lengths.astype(np.int32).tobytes(),
            "targets": self.rounded(rows["label"].to_numpy() - self.origin)
            .take(order)
            .tobytes(),
            "hashes": rows["hash"].to_numpy().take(order).tobytes(),
        }
        return pa.RecordBatch.from_pylist([block])

    def unpacked(self, block: Row) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Deserialise a block into per-feature bin codes, run lengths and targets."""
        codes = list(map(np.frombuffer, block.codes, self.code_types))
        return (
            codes,
            np.frombuffer(block.lengths, np.int32),
            np.frombuffer(block.targets),
        )


def build_binned_blocks(
    rows: DataFrame,
    preprocessors: Sequence[Preprocessor],
    labels: Sequence,
    max_bins: int,
    num_partitions: int,
) -> tuple[DataFrame, list[Bins]]:
    """Pack ``rows`` and their key hashes into checkpointed single-group blocks. Return the blocks and each group's bins."""
    row_key = get_row_key(rows)
    inputs_df = rows.select(
        group_id_column(len(preprocessors)),
        F.xxhash64(*row_key, "label").alias("hash"),
        "label",
        *FEATURES,
    )
    # An all-null feature becomes a constant, so it is never split on.
    encoded_df = (
        encode_features(inputs_df, preprocessors)
        .drop(*CATEGORICAL_FEATURES)
        .fillna(0.0, [*NUMERIC_FEATURES, *SCALED_COLUMNS])
    )
    encoded_df = materialise(encoded_df)
    counts, bins = _value_counts(encoded_df), []
    for group, (preprocessor, label_stats) in enumerate(zip(preprocessors, labels)):
        edges = [
            _compute_bin_edges(sorted(counts[group, feature]), max_bins)
            for feature in range(len(NUMERIC_FEATURES))
        ]
        widths = [
            *(preprocessor.block_sizes[name] for name in CATEGORICAL_FEATURES),
            *(len(feature_edges) + 1 for feature_edges in edges),
        ]
        unit = math.ldexp(
            1,
            math.frexp(label_stats.rows * (label_stats.highest - label_stats.lowest))[1]
            - _SUM_BITS,
        )
        bins.append(Bins(np.cumsum([0, *widths]), edges, label_stats.lowest, unit))
    block_rows = BLOCK_ROWS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bins[block[GROUP_COLUMN][0].as_py()].packed(block)
            for block in _blocks(batches, block_rows)
        )

    # Homes of similar size fall into only a few tree nodes, so colocating them keeps each block's histograms small.
    sort_keys = GROUP_COLUMN, *SCALED_COLUMNS, "hash"
    sorted_df = (
        encoded_df.drop(*NUMERIC_FEATURES)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys[:2])
    )
    return (
        checkpoint_dataframe(sorted_df.mapInArrow(pack_partition, _BLOCK_SCHEMA)),
        bins,
    )


def _run_length_encode(
    codes: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort rows by their features, lowest cardinality first, and return the sort order, codes and run lengths.

    The leading features are constant within a run and store one code per run, so their per-row cost is negligible.
    """
    features = sorted(
        range(len(codes)),
        key=lambda feature: np.count_nonzero(np.bincount(codes[feature])),
    )
    order = np.lexsort([codes[feature] for feature in reversed(features)])
    codes, run_starts, rle_features = (
        [column.take(order) for column in codes],
        np.arange(len(order)) == 0,
        [],
    )
    for feature in features:
        candidate_starts = run_starts | (codes[feature] != np.roll(codes[feature], 1))
        if np.count_nonzero(candidate_starts) * _RUN_ROWS > len(order):
            break
        run_starts, rle_features = candidate_starts, [*rle_features, feature]
    lengths = np.diff(np.flatnonzero(run_starts), append=len(order))
    return (
        order,
        [
            column[run_starts] if feature in rle_features else column
            for feature, column in enumerate(codes)
        ],
        lengths,
    )


def _value_counts(encoded_df: DataFrame) -> dict[tuple[int, int], list[list[float]]]:
    """Return the min and max scaled value and the row count of each log-scale bucket, by group and numeric feature."""
    buckets = [
        F.floor(F.signum(name) * F.log1p(F.abs(name)) * _STEPS_PER_LOG_UNIT)
        for name in NUMERIC_FEATURES
    ]
    structs = [
        F.struct(bucket.alias("step"), F.col(scaled).alias("x"))
        for bucket, scaled in zip(buckets, SCALED_COLUMNS)
    ]
    exploded_df = encoded_df.select(
        GROUP_COLUMN, F.posexplode(F.array(*structs)).alias("feature", "number")
    )
    stats_df = exploded_df.groupBy(GROUP_COLUMN, "feature", "number.step").agg(
        F.min("number.x"), F.max("number.x"), F.count("*")
    )
    counts = defaultdict(list)
    for group, feature, _, *bucket_stats in stats_df.collect():
        counts[group, feature].append(bucket_stats)
    return counts


def _compute_bin_edges(buckets: Sequence[Sequence[float]], max_bins: int) -> np.ndarray:
    """Return the midpoints between buckets: all if they fit ``max_bins``, else those giving roughly equal-frequency bins."""
    min_values, max_values, counts = np.array(buckets).T
    midpoints = (max_values[:-1] + min_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges, rows_per_bin = [], counts.sum() / max_bins
    for midpoint, rank in zip(midpoints, np.cumsum(counts)[:-1] + counts[1:] / 2):
        if rank > rows_per_bin * (len(edges) + 1):
            edges.append(midpoint)
    return np.array(edges)


def _blocks(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Rechunk batches sorted by group into single-group tables of at most ``block_rows`` rows."""
    buffer, buffered_rows, current_group = [], 0, None
    for batch in batches:
        for group, offset, count in zip(
            *np.unique(
                batch[GROUP_COLUMN].to_numpy(), return_index=True, return_counts=True
            )
        ):
            for start in range(0, count, block_rows):
                chunk = batch.slice(offset + start, min(block_rows, count - start))
                if buffer and (
                    group != current_group or buffered_rows + len(chunk) > block_rows
                ):
                    yield pa.Table.from_batches(buffer)
                    buffer, buffered_rows = [], 0
                buffer.append(chunk)
                buffered_rows = buffered_rows + len(chunk)
                current_group = group
    if buffer:
        yield pa.Table.from_batches(buffer)
