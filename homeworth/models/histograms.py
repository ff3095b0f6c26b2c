"""Level-wise tree growth: aggregate blocks of rows into histograms, then choose splits from the histograms.

Each row falls into one *bin* per feature, either a category or a numeric range, so the per-row cost is independent of
the number of categories. Bins are indexed globally across features, with ``starts`` holding each feature's offset.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np

from homeworth.models.trees import NUM_CATEGORICAL_ROWS, LEAF
from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# A tree is an array of nodes sorted by ID. Rows in categorical ``bin``, or above numeric ``bin``, go to child 2k + 1.
NODE_DTYPE = np.dtype(
    [("node", np.int32), ("bin", np.int32), ("rows", np.float64), ("value", np.float64)]
)
ROOT_TREE = np.array([(1, LEAF, 0, 0)], NODE_DTYPE)

# A histogram is an array of cells. The key packs the node into the high bits and the bin into the low bits. The real part
# of ``sums`` is the row count and the imaginary part is the target sum, so a single addition updates both.
CELL_DTYPE = np.dtype([("key", np.int64), ("sums", np.complex128)])
_BIN_BITS = 32
_BIN_MASK = (1 << _BIN_BITS) - 1

# Aggregate into a dense array unless it would exceed these total or per-row limits; otherwise use sort-based aggregation.
MOST_CELLS = 1 << 22
_MAX_CELLS_PER_ROW = 128

# A split whose estimated gain exceeds this fraction of the best may turn out to be the best once exact sums are known.
_NEAR_BEST_GAIN_RATIO = 0.9


class Block:
    """A block of rows stored as bin ``codes``, which are zero-based within each feature.

    Rows are grouped into runs of the given ``lengths``. A feature that is constant within every run stores one code per run.
    """

    def __init__(
        self, starts: np.ndarray, codes: Sequence[np.ndarray], lengths: np.ndarray
    ):
        self._starts = starts
        self._codes = codes
        self._lengths = lengths
        self._rows = int(lengths.sum())
        self._columns = {
            feature: column
            for feature, column in enumerate(codes)
            if len(column) == self._rows
        }
        self._every = np.packbits(
            np.append(np.ones(self._rows, bool), np.zeros(-self._rows % 64, bool))
        )
        # Cache one bitmap per split, marking the rows that go right. The first bitmap is all zeros and is used for leaves.
        self._passing = np.zeros((1, len(self._every)), np.uint8)
        self._lines = 1
        self._line_of_bin = np.zeros(starts[-1] + 1, np.intp)

    def leaves(self, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty leaves, each row's index into those leaves, and the row indices, grouped by leaf.

        In a tree from :func:`prune_to_smaller_children`, some rows reach no leaf. Rows are routed as 64-bit bitmap words
        and each node keeps only its non-zero words, so small nodes are cheap regardless of block size.
        """
        offsets = self._first_words(tree["bin"])
        children = _child_indices(tree)
        bits = self._every.view(np.uint64)
        bitmaps = self._passing.view(np.uint64)
        node_idx = np.zeros(len(bits), np.intp)
        word_idx = np.arange(len(bits))
        for _ in range(int(tree["node"][-1]).bit_length() - 1):
            right = bits & take_unchecked(
                bitmaps, take_unchecked(offsets, node_idx) + word_idx
            )
            bits = np.concatenate([bits ^ right, right])
            node_idx = children.take(node_idx, axis=1).ravel()
            (active,) = ((bits != 0) & (node_idx >= 0)).nonzero()
            bits = take_unchecked(bits, active)
            node_idx = take_unchecked(node_idx, active)
            word_idx = word_idx.take(active, mode="wrap")
        counts, (leaf_starts, _) = np.bitwise_count(bits).astype(np.intp), _runs(
            node_idx
        )
        (rows,) = np.unpackbits(bits.view(np.uint8)).view(bool).nonzero()
        rows += (64 * (word_idx - np.arange(len(word_idx)))).repeat(counts)
        return (
            tree.take(node_idx.take(leaf_starts)),
            np.arange(len(leaf_starts)).repeat(np.add.reduceat(counts, leaf_starts)),
            rows,
        )

    def outputs(self, tree: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. The largest leaf's value is the default, so its rows need no lookup."""
        largest_leaf = np.argmax(tree["rows"] * (tree["bin"] == LEAF))
        values = np.full(self._rows, tree["value"][largest_leaf])
        if largest_leaf:
            leaves, leaf_indices, row_indices = self.leaves(
                np.delete(tree, largest_leaf)
            )
            values[row_indices] = take_unchecked(leaves["value"], leaf_indices)
        return values

    def part(self, row_indices: np.ndarray) -> "Block":
        """Return a new block containing only the rows at ``row_indices``."""
        codes = [
            take_unchecked(self._column(feature), row_indices)
            for feature in range(len(self._codes))
        ]
        return Block(self._starts, codes, np.array([len(row_indices)]))

    def histogram(
        self,
        leaves: np.ndarray,
        leaf_indices: np.ndarray,
        row_indices: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Aggregate the ``sums`` of the selected rows by leaf and bin. ``leaf_indices`` maps each row to one of ``leaves``."""
        node_keys = leaves["node"].astype(np.int64) << _BIN_BITS
        num_bins = self._starts[-1]
        run_ids = take_unchecked(self._runs, row_indices)
        (run_starts,) = (
            _run_start_mask(run_ids) | _run_start_mask(leaf_indices)
        ).nonzero()
        is_sparse = len(node_keys) * num_bins > min(
            MOST_CELLS, _MAX_CELLS_PER_ROW * len(row_indices)
        )
        by_row = (
            node_keys.take(leaf_indices) if is_sparse else leaf_indices * num_bins,
            row_indices,
            sums,
        )
        by_run = (
            by_row[0].take(run_starts),
            run_ids.take(run_starts).astype(np.intp),
            np.add.reduceat(sums, run_starts),
        )
        totals = np.zeros(0 if is_sparse else len(node_keys) * num_bins, np.complex128)
        partials = []
        for start, codes in zip(self._starts, self._codes):
            offsets, indices, increments = (
                by_row if len(codes) == self._rows else by_run
            )
            if is_sparse:
                partials.append(
                    _make_cells(
                        offsets + start + take_unchecked(codes, indices), increments
                    )
                )
            else:
                np.add.at(
                    totals[start:], offsets + take_unchecked(codes, indices), increments
                )
        if is_sparse:
            return merged(partials)
        (nonempty,) = (totals.real > 0).nonzero()
        return _make_cells(
            (node_keys - num_bins * np.arange(len(node_keys))).take(
                nonempty // num_bins
            )
            + nonempty,
            totals.take(nonempty),
        )

    @cached_property
    def _runs(self) -> np.ndarray:
        return np.arange(
            len(self._lengths), dtype=np.min_scalar_type(len(self._lengths))
        ).repeat(self._lengths)

    def _column(self, feature: int) -> np.ndarray:
        if feature not in self._columns:
            self._columns[feature] = self._codes[feature].repeat(self._lengths)
        return self._columns[feature]

    def _first_words(self, splits: np.ndarray) -> np.ndarray:
        """Return the word offset of each split's bitmap in the flattened cache, building any missing bitmaps."""
        missing = set(
            splits[(self._line_of_bin.take(splits) == 0) & (splits != LEAF)].tolist()
        )
        if self._lines + len(missing) > len(self._passing):
            extra_capacity = np.zeros(
                (self._lines + len(missing), len(self._every)), np.uint8
            )
            self._passing = np.concatenate(
                [self._passing[: self._lines], extra_capacity]
            )
        starts = self._starts.tolist()
        for split in missing:
            feature = bisect_right(starts, split) - 1
            codes = self._column(feature)
            code = split - starts[feature]
            bitmap = np.packbits(
                codes == code if feature < NUM_CATEGORICAL_ROWS else codes > code
            )
            self._passing[self._lines, : len(bitmap)], self._line_of_bin[split] = (
                bitmap,
                self._lines,
            )
            self._lines += 1
        return self._line_of_bin.take(splits) * (len(self._every) // 8)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at ``indices``, which must be in range. Skipping the bounds check makes this twice as fast."""
    return values.take(indices, mode="clip")


def row_sums(weights: np.ndarray | float, targets: np.ndarray) -> np.ndarray:
    """Return each row's histogram contribution: its weight (real part) and weighted target (imaginary part)."""
    sums = np.empty(len(targets), np.complex128)
    sums.real, sums.imag = weights, weights * targets
    return sums


def merged(histograms: Iterable[np.ndarray]) -> np.ndarray:
    """Sum histograms into one that is sorted by key and has no empty cells."""
    keys, sums = map(
        np.concatenate, zip(*((cells["key"], cells["sums"]) for cells in histograms))
    )
    order = keys.argsort(kind="stable")
    (run_starts,) = _run_start_mask(keys := keys.take(order)).nonzero()
    sums = np.add.reduceat(sums.take(order), run_starts)
    (nonempty,) = (sums.real > 0).nonzero()
    return _make_cells(keys.take(run_starts.take(nonempty)), sums.take(nonempty))


def smaller_children(tree: np.ndarray, level: int) -> np.ndarray:
    """Return the node with fewer rows from each sibling pair on the tree's last ``level``, or the root at level 0."""
    last_level = tree[tree["node"] >= 1 << level]
    return (
        last_level["node"][::2] + (last_level["rows"][1::2] < last_level["rows"][::2])
        if level
        else last_level["node"]
    )


def prune_to_smaller_children(tree: np.ndarray, level: int) -> np.ndarray:
    """Keep only the paths to the :func:`smaller_children`, the only nodes that need aggregating on that ``level``."""
    path_nodes = np.unique(
        smaller_children(tree, level)[:, None] >> np.arange(level + 1)
    )
    return tree.take(np.searchsorted(tree["node"], path_nodes))


def add_sibling_histograms(children: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Extend the merged histogram of one child per split with its siblings, each computed as parent minus child."""
    keys = children["key"].copy()
    parent_keys = parents["key"].copy()
    sibling_sums = parents["sums"].copy()
    nodes = keys >> _BIN_BITS
    parent_nodes = parent_keys >> _BIN_BITS
    sibling_sums[
        parent_keys.searchsorted((nodes >> 1 << _BIN_BITS) + (keys & _BIN_MASK))
    ] -= children["sums"]
    child_nodes, (run_starts, lengths) = nodes[_run_start_mask(nodes)], _runs(
        parent_nodes
    )
    siblings = np.zeros(len(run_starts), np.int64)
    siblings[parent_nodes[run_starts].searchsorted(child_nodes >> 1)] = (
        child_nodes ^ 1
    ) << _BIN_BITS
    siblings = siblings.repeat(lengths)
    (nonempty,) = ((siblings > 0) & (sibling_sums.real > 0)).nonzero()
    keys = np.concatenate([keys, (siblings + (parent_keys & _BIN_MASK)).take(nonempty)])
    order = keys.argsort(kind="stable")
    return _make_cells(
        keys.take(order),
        np.concatenate([children["sums"], sibling_sums.take(nonempty)]).take(order),
    )


def find_best_splits(
    histogram: np.ndarray, starts: np.ndarray, min_leaf_rows: int = 1
) -> np.ndarray:
    """Split each node of a merged histogram to minimise squared error. Return the nodes followed by their children.

    Ties go to the lowest bin. A node's value is the mean of its targets.
    """
    nodes = histogram["key"] >> _BIN_BITS
    bins = histogram["key"] & _BIN_MASK
    left, right, gains = _evaluate_splits(histogram, starts, min_leaf_rows)
    run_starts, lengths = _runs(nodes)
    best = np.flatnonzero(
        gains == np.repeat(np.maximum.reduceat(gains, run_starts), lengths)
    )
    best = best[_runs(nodes[best])[0]]
    split_cells = best[gains[best] > 0]
    totals = np.append(
        left[best] + right[best],
        np.column_stack([left[split_cells], right[split_cells]]),
    )
    result = np.empty(len(totals), NODE_DTYPE)
    result["node"] = np.append(nodes[best], 2 * nodes[split_cells, None] + (0, 1))
    result["bin"] = np.append(
        np.where(gains[best] > 0, bins[best], LEAF), np.full(2 * len(split_cells), LEAF)
    )
    result["rows"], result["value"] = totals.real, totals.imag / totals.real
    return result


def extend_tree(tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the tree with its last level replaced by the :func:`find_best_splits` output for that level."""
    return np.concatenate([tree[tree["node"] < splits["node"][0]], splits])


def find_speculative_splits(
    root: np.ndarray, starts: np.ndarray, max_splits: int
) -> dict[int, np.ndarray]:
    """Return pruned stumps for a root's near-best splits, keyed by bin. Together they cover at most half of its rows."""
    left, right, gains = _evaluate_splits(root, starts, 1)
    best = np.flatnonzero(gains > _NEAR_BEST_GAIN_RATIO * gains.max())
    best = best[np.argsort(-gains[best], kind="stable")[:max_splits]]
    best = best[
        2 * np.minimum(left.real, right.real)[best].cumsum()
        <= left[0].real + right[0].real
    ]
    stumps = zip(
        (root["key"][best] & _BIN_MASK).tolist(), 2 + (right.real < left.real)[best]
    )
    return {
        split: np.array([(1, split, 0, 0), (child, LEAF, 0, 0)], NODE_DTYPE)
        for split, child in stumps
    }


def next_root_histogram(
    levels: Sequence[np.ndarray], tree: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Derive the root histogram of the residuals left by ``tree`` from the histograms of its first ``levels``.

    The result is exact if every level is given. Without the last level it is an estimate: rows whose bin does not
    determine their child node are assigned the parent's value.
    """
    leaf_ids = tree["node"][tree["bin"] == LEAF]
    lower_levels = levels[min(int(leaf_ids[0]).bit_length(), len(levels)) - 1 :]
    keys, counts = map(
        np.concatenate,
        zip(*((cells["key"], cells["sums"].real) for cells in lower_levels)),
    )
    bins, (run_starts, lengths) = keys & _BIN_MASK, _runs(keys >> _BIN_BITS)
    nodes = tree.take(tree["node"].searchsorted(keys[run_starts] >> _BIN_BITS))
    is_leaf = nodes["bin"] == LEAF
    is_last_level = nodes["node"] >= 1 << len(levels) - 1
    values = (nodes["value"] * (is_leaf | is_last_level)).repeat(lengths)
    if (needs_estimate := is_last_level & ~is_leaf).any():
        features = starts.searchsorted(nodes["bin"], "right") - 1
        bin_start = starts[features].repeat(lengths)
        bin_end = (starts[features + 1] * needs_estimate).repeat(lengths)
        (routable,) = ((bins >= bin_start) & (bins < bin_end)).nonzero()
        idx = np.arange(len(nodes)).repeat(lengths)[routable]
        goes_right = np.where(
            features[idx] < NUM_CATEGORICAL_ROWS,
            bins[routable] == nodes["bin"][idx],
            bins[routable] > nodes["bin"][idx],
        )
        values[routable] = tree["value"][
            tree["node"].searchsorted(2 * nodes["node"])[idx] + goes_right
        ]
    root = levels[0].copy()
    root["sums"].imag -= np.bincount(bins, counts * values).take(
        root["key"] & _BIN_MASK
    )
    return root


def _evaluate_splits(
    histogram: np.ndarray, starts: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left sums, right sums and gain of a split at each histogram cell."""
    nodes = histogram["key"] >> _BIN_BITS
    sums = histogram["sums"].copy()
    features = starts.searchsorted(histogram["key"] & _BIN_MASK, "right") - 1
    run_starts, lengths = _runs(nodes * len(starts) + features)
    totals = np.add.reduceat(sums, run_starts).repeat(lengths)
    prefix_sums = sums.cumsum()
    feature_prefix_sums = prefix_sums - (
        prefix_sums[run_starts] - sums[run_starts]
    ).repeat(lengths)
    left = np.where(features < NUM_CATEGORICAL_ROWS, totals - sums, feature_prefix_sums)
    right = totals - left
    mean_diffs = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
        right.real, 1
    )
    return (
        left,
        right,
        mean_diffs**2
        * (left.real * right.real)
        * (np.minimum(left.real, right.real) >= min_leaf_rows),
    )


def _child_indices(tree: np.ndarray) -> np.ndarray:
    """Return the array indices of each node's left and right child, or -1 if pruned. A leaf is its own left child."""
    nodes = tree["node"].astype(np.int64)
    children = np.full((2, len(tree)), -1)
    children[0] = np.where(tree["bin"] == LEAF, np.arange(len(tree)), -1)
    children[nodes[1:] & 1, nodes.searchsorted(nodes[1:] >> 1)] = np.arange(
        1, len(tree)
    )
    return children


def _make_cells(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    cells = np.empty(len(keys), CELL_DTYPE)
    cells["key"], cells["sums"] = keys, sums
    return cells


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    (bounds,) = np.concatenate([_run_start_mask(values), [True]]).nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]
