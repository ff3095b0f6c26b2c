"""Train bagged trees with one Spark job per level: aggregate blocks into histograms and shuffle them by tree.

Only the smaller child of each split is aggregated. Each level's histograms stay cached on the executors that reduced
them, and the larger child's histogram is derived by subtracting the smaller child's from the parent's.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row

from homeworth.models.binning import Bins
from homeworth.models.histograms import (
    ROOT_TREE,
    Block,
    find_best_splits,
    extend_tree,
    merged,
    take_unchecked,
    prune_to_smaller_children,
    row_sums,
    add_sibling_histograms,
)
from homeworth.operators.groups import GROUP_COLUMN
from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# Inverse CDF lookup table for Poisson(1), used to draw each row's bootstrap sample count.
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.repeat(
    np.arange(12, dtype=np.uint8),
    np.diff(np.rint(_POISSON_CDF * 2**_DRAW_BITS).astype(int), prepend=0),
)

# Maximum number of trees trained in one batch. Every task holds the whole batch in memory.
TREES_AT_ONCE = 600

# Maximum number of trees whose histograms a single task reduces and holds.
TREES_PER_TASK = 25

# Merging sorts all cells, so a tree's partial histograms are buffered until there are this many.
MERGE_BATCH_SIZE = 16


def fit_bagged_trees(
    blocks: DataFrame,
    bins: Sequence[Bins],
    groups: list[int],
    count: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> list[list[np.ndarray]]:
    """Fit ``count`` trees for each of the ``groups``. Node values are target means."""
    trees_by_group = {group: [] for group in groups}
    tree_ids = [
        (group, tree_index) for tree_index, group in product(range(count), groups)
    ]
    for offset in range(0, len(tree_ids), TREES_AT_ONCE):
        batch = tree_ids[offset : offset + TREES_AT_ONCE]
        for (group, _), tree in zip(
            batch, _grow_tree_batch(blocks.rdd, bins, batch, depth, min_leaf_rows, seed)
        ):
            trees_by_group[group].append(tree)
    return list(trees_by_group.values())


def bootstrap_counts(hashes: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample. Counts are derived from row hashes, so no sample is stored."""
    salt, multiplier = np.random.SeedSequence([seed % 2**64, tree]).generate_state(
        2, np.uint64
    )
    mixed = hashes ^ salt
    mixed *= multiplier | np.uint64(1)
    mixed >>= np.uint64(64 - _DRAW_BITS)
    return take_unchecked(_POISSON_LOOKUP, mixed.view(np.int64))


def _grow_tree_batch(
    blocks: RDD,
    bins: Sequence[Bins],
    wave: list[tuple[int, int]],
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> list[np.ndarray]:
    """Grow one tree per (group, tree index) pair in ``wave``. Histograms are keyed by the pair's position in the list."""
    sc = blocks.context
    bin_starts = [group_bins.starts for group_bins in bins]
    num_partitions = min(
        max(math.ceil(len(wave) / TREES_PER_TASK), sc.defaultParallelism), len(wave)
    )

    def find_tree_splits(
        keyed_histogram: tuple[int, np.ndarray],
    ) -> tuple[int, np.ndarray]:
        key, histogram = keyed_histogram
        return key, find_best_splits(
            histogram, bin_starts[wave[key][0]], min_leaf_rows if depth else np.inf
        )

    trees = [ROOT_TREE] * len(wave)
    cached_rdds = []
    broadcasts = []
    try:
        for level in range(max(depth, 1)):
            active = {
                key: prune_to_smaller_children(tree, level)
                for key, tree in enumerate(trees)
                if tree["node"][-1] >= 1 << level
            }
            if not active:
                break
            broadcasts.append(sc.broadcast(active))
            partials = blocks.flatMap(
                partial(_compute_histograms, broadcasts[-1], wave, bins, seed)
            ).partitionBy(num_partitions)
            histograms = partials.reduceByKey(
                _accumulate_histograms, num_partitions
            ).mapValues(merged)
            if level:
                histograms = histograms.join(cached_rdds[-1], num_partitions).mapValues(
                    lambda pair: add_sibling_histograms(*pair)
                )
            cached_rdds.append(
                histograms.persist(StorageLevel.MEMORY_AND_DISK)
                if level < depth - 1
                else histograms
            )
            for key, nodes in histograms.map(find_tree_splits).collect():
                trees[key] = extend_tree(trees[key], nodes)
            if level:
                cached_rdds.pop(0).unpersist()
    finally:
        for resource in cached_rdds + broadcasts:
            resource.unpersist()
    return trees


def _compute_histograms(
    growing: Broadcast, wave: Sequence, bins: Sequence[Bins], seed: int, packed: Row
) -> Iterator[tuple]:
    group_bins = bins[packed[GROUP_COLUMN]]
    hashes = np.frombuffer(packed.hashes, np.uint64)
    codes, lengths, targets = group_bins.unpacked(packed)
    block = Block(group_bins.starts, codes, lengths)
    for key, tree in growing.value.items():
        group, tree_index = wave[key]
        if group == packed[GROUP_COLUMN]:
            leaves, leaf_indices, row_indices = block.leaves(tree)
            weights = bootstrap_counts(
                take_unchecked(hashes, row_indices), seed, tree_index
            )
            in_bag = np.flatnonzero(weights > 0)
            if len(sampled_rows := take_unchecked(row_indices, in_bag)):
                sums = row_sums(
                    take_unchecked(weights, in_bag),
                    take_unchecked(targets, sampled_rows),
                )
                yield key, [
                    block.histogram(
                        leaves, take_unchecked(leaf_indices, in_bag), sampled_rows, sums
                    )
                ]


def _accumulate_histograms(
    held: list[np.ndarray], more: list[np.ndarray]
) -> list[np.ndarray]:
    return (
        [merged(held + more)]
        if len(held) + len(more) >= MERGE_BATCH_SIZE
        else held + more
    )
