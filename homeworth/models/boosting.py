"""Gradient boosting with at most one Spark aggregation per tree level, over cached blocks of bins and residuals.

Every pass scans all blocks, so residuals are stored compactly as integer multiples of their group's ``unit``. The cache
is rewritten only every few passes; in between, pending trees are applied on the fly to just the rows being aggregated.

Only the rows of the smaller children are aggregated. Each root histogram is derived from the previous tree's leaf
histograms. The pass that counts those also speculatively aggregates the next tree's first level for its likely root splits.
"""

from collections.abc import Generator, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

from homeworth.models.binning import Bins
from homeworth.models.histograms import (
    ROOT_TREE,
    Block,
    find_best_splits,
    extend_tree,
    find_speculative_splits,
    merged,
    next_root_histogram,
    take_unchecked,
    prune_to_smaller_children,
    row_sums,
    add_sibling_histograms,
)
from homeworth.operators.groups import GROUP_COLUMN
from homeworth.runtime.tasks import optimise_for_short_tasks, register_module_by_value

register_module_by_value(__name__)

REWRITE_PASSES = 8
CHECKPOINT_ROUNDS = 25

# Maximum number of speculative splits aggregated for the next root. A hit saves a pass; the trees are never affected.
GUESSES = 4

# Above this many tasks, histograms are reduced on the executors before being sent to the driver.
DIRECT_TASKS = 64

# The pruned trees a group requests in one pass, or the resulting histograms. Speculative splits are keyed by bin.
ArraysByKey = Mapping[str | int, np.ndarray]
_SUMMED, _COUNTED = "summed", "counted"

# For each group, the trees whose predictions have not yet been subtracted from the cached residuals.
NewTreesByGroup = Sequence[Sequence[np.ndarray]]


def fit_boosted_trees(
    blocks: DataFrame, bins: Sequence[Bins], rounds: int, rate: float, depth: int
) -> list[list]:
    """Fit an additive tree ensemble to each group's targets. Groups share every pass but progress independently."""
    starts, ensembles, num_applied = (
        [group_bins.starts for group_bins in bins],
        [[] for _ in bins],
        [0] * len(bins),
    )
    growers = [
        _grow_trees(trees, group_starts, rounds, rate, depth)
        for trees, group_starts in zip(ensembles, starts)
    ]
    aggregate_blocks, apply_trees = (
        optimise_for_short_tasks(partial(func, starts))
        for func in (_compute_histograms, _after_trees)
    )
    cached_rdds = [
        blocks.drop("hashes")
        .rdd.map(partial(_unpack_block, bins))
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    ]
    requests = dict(enumerate(map(next, growers)))
    merge_on_driver = cached_rdds[0].getNumPartitions() <= DIRECT_TASKS
    passes = 0
    try:
        while requests:
            pending, num_trees = [
                trees[offset:] for trees, offset in zip(ensembles, num_applied)
            ], list(map(len, ensembles))
            should_checkpoint = (
                max(num_trees) // CHECKPOINT_ROUNDS
                > max(num_applied) // CHECKPOINT_ROUNDS
            )
            if should_checkpoint or (passes >= REWRITE_PASSES and any(pending)):
                cached_rdds.append(
                    cached_rdds[0]
                    .map(partial(apply_trees, pending))
                    .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                pending, num_applied, passes = [[] for _ in bins], num_trees, 0
            if should_checkpoint:
                cached_rdds[-1].checkpoint()
            partials, passes = (
                cached_rdds[-1].mapPartitions(
                    partial(aggregate_blocks, requests, pending)
                ),
                passes + 1,
            )
            histograms, requests = (
                _added(*partials.collect())
                if merge_on_driver
                else partials.treeReduce(_added)
            ), {}
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for group in {group for group, _ in histograms}:
                with suppress(StopIteration):
                    requests[group] = growers[group].send(
                        {
                            key: histograms[group_id, key]
                            for group_id, key in histograms
                            if group_id == group
                        }
                    )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    for trees, group_bins in zip(ensembles, bins):
        for tree in trees:
            tree["value"] *= group_bins.unit
    return ensembles


def _grow_trees(
    ensemble: list, starts: np.ndarray, rounds: int, rate: float, depth: int
) -> Generator[ArraysByKey, ArraysByKey, None]:
    """Append one group's trees to ``ensemble``. Each pass yields the pruned trees to aggregate and receives their histograms."""
    root, histograms = (yield {_SUMMED: ROOT_TREE})[_SUMMED], {}
    for iteration in range(1, rounds + 1):
        levels = [root]
        tree = find_best_splits(root, starts, 1 if depth else np.inf)
        while (level := len(levels)) < depth and tree["node"][-1] >= 1 << level:
            if (
                level > 1
                or (child_histogram := histograms.get(int(tree["bin"][0]))) is None
            ):
                child_histogram = (
                    yield {_SUMMED: prune_to_smaller_children(tree, level)}
                )[_SUMMED]
            levels.append(add_sibling_histograms(child_histogram, levels[-1]))
            tree = extend_tree(tree, find_best_splits(levels[-1], starts))
        tree["value"] = np.rint(tree["value"] * (rate if iteration > 1 else 1))
        ensemble.append(tree)
        histograms = {}
        if iteration < rounds and tree["node"][-1] >= 1 << level:
            candidates = (
                find_speculative_splits(
                    next_root_histogram(levels, tree, starts), starts, GUESSES
                )
                if depth > 1
                else {}
            )
            histograms = yield {
                _COUNTED: prune_to_smaller_children(tree, level),
                **candidates,
            }
            levels.append(add_sibling_histograms(histograms[_COUNTED], levels[-1]))
        root = next_root_histogram(levels, tree, starts)


def _unpack_block(bins: Sequence[Bins], block: Row) -> tuple:
    group_bins = bins[block[GROUP_COLUMN]]
    codes, lengths, targets = group_bins.unpacked(block)
    return block[GROUP_COLUMN], codes, lengths, _narrowed(targets / group_bins.unit)


def _narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast integer-valued floats to int32 to halve their size when they fit, as they usually do for large tables."""
    return (
        values.astype(np.int32)
        if -(2**31) <= values.min() and values.max() < 2**31
        else values
    )


def _compute_histograms(
    starts: Sequence[np.ndarray],
    wanted: Mapping[int, ArraysByKey],
    newer: NewTreesByGroup,
    blocks: Iterator[tuple],
) -> Iterator[dict]:
    partials = []
    for group, codes, lengths, residuals in blocks:
        block = Block(starts[group], codes, lengths)
        for key, tree in wanted.get(group, {}).items():
            leaves, leaf_indices, row_indices = block.leaves(tree)
            if len(row_indices):
                row_residuals = take_unchecked(residuals, row_indices)
                if newer[group] and key != _COUNTED:
                    row_residuals = _update_residuals(
                        row_residuals, block.part(row_indices), newer[group]
                    )
                partials.append(
                    {
                        (group, key): block.histogram(
                            leaves,
                            leaf_indices,
                            row_indices,
                            row_sums(1.0, row_residuals),
                        )
                    }
                )
    yield _added(*partials)


def _added(*partials: Mapping[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
    return {
        key: merged(histograms[key] for histograms in partials if key in histograms)
        for key in set().union(*partials)
    }


def _after_trees(
    starts: Sequence[np.ndarray], newer: NewTreesByGroup, block: tuple
) -> tuple:
    group, codes, lengths, residuals = block
    return (
        group,
        codes,
        lengths,
        _update_residuals(
            residuals, Block(starts[group], codes, lengths), newer[group]
        ),
    )


def _update_residuals(
    residuals: np.ndarray, block: Block, trees: Sequence[np.ndarray]
) -> np.ndarray:
    residuals = residuals.astype(np.float64)
    for tree in trees:
        residuals -= block.outputs(tree)
    return _narrowed(residuals)
