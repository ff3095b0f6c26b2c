"""Regression trees as arrays, for use inside tasks.

Trees work on an *input matrix* with one row per model input and one column per listing. The row of a
categorical feature holds the slot of each listing's category, or -1, and so stands for a whole one-hot block:
the work per listing does not grow with the number of categories.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import CATEGORICAL_FEATURES

register_module_by_value(__name__)

NUM_CATEGORICAL_ROWS = len(CATEGORICAL_FEATURES)
LEAF = -1

# Trees are applied in groups whose sets of listings take about this much memory.
_WORKING_MEMORY_BYTES = 1 << 21

# Sets cost time per node, and a walk per level, so trees with more leaves than this are walked.
MOST_LEAF_SETS = 256


@dataclass(frozen=True)
class Trees:
    """The shapes of some trees: an entry per node, sorted by ``tree`` (from 0) and ``node`` (the root is 1).

    Inner node k leads to node 2k + 1 if the input in its ``row`` passes its ``split``, a category by being equal
    to it and a number by lying above it, and else to node 2k. The row of a leaf is :data:`LEAF`.
    """

    tree: np.ndarray
    node: np.ndarray
    row: np.ndarray
    split: np.ndarray

    @property
    def leaf_counts(self) -> np.ndarray:
        return (np.diff(self._starts) + 1) // 2

    def outputs(
        self, inputs: np.ndarray, leaf_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Tree by tree, what each listing gets, given the values of all leaves in order."""
        for first, leaves in zip(
            np.cumsum(self.leaf_counts) - self.leaf_counts, self.leaves(inputs)
        ):
            yield leaf_values[first:].take(leaves)

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, in which of its leaves, counted from 0, each listing ends.

        The listings in a node are held as a set of bits, which a split divides with two bitwise operations.
        """
        if self.leaf_counts.max() > MOST_LEAF_SETS:
            yield from self._walked_leaves(inputs)
            return
        passing = np.array(
            [
                np.packbits(_evaluate_split(inputs, row, split))
                for row, split in self._tests[0]
            ]
        )
        step = max(
            _WORKING_MEMORY_BYTES
            // (2 * self.leaf_counts.max() * passing.shape[1] + 1),
            1,
        )
        for first in range(0, len(self.leaf_counts), step):
            sets = self._leaf_sets(passing, self._starts[first : first + step + 1])
            for own in np.split(
                sets, np.cumsum(self.leaf_counts[first : first + step])[:-1]
            ):
                yield _find_set_indices(own, inputs.shape[1])

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.flatnonzero(np.append(self.node == 1, True))

    @cached_property
    def _left(self) -> np.ndarray:
        """The entry of each inner node's left child, which the right one follows."""
        keys = (self.tree.astype(np.int64) << 32) + self.node
        return np.searchsorted(keys, keys + self.node).astype(np.int32)

    @cached_property
    def _tests(self) -> tuple[list[tuple[int, float]], np.ndarray]:
        """The distinct pairs of row and split, and for each inner node the number of its pair."""
        tests = [(0, 0.0)]
        numbers = np.zeros(len(self.row), np.int32)
        for row in range(self.row.max() + 1):
            splits, places = np.unique(self.split[self.row == row], return_inverse=True)
            numbers[self.row == row] = len(tests) + places
            tests.extend((row, split) for split in splits.tolist())
        return tests, numbers

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per node: its row, the interval (low, high] that goes right, and its left child. A leaf leads to itself."""
        is_leaf = self.row == LEAF
        is_category = self.row < NUM_CATEGORICAL_ROWS
        low = np.where(is_leaf, np.inf, self.split - is_category / 2)
        high = np.where(is_category, self.split, np.inf)
        left = np.where(is_leaf, np.arange(len(is_leaf)), self._left)
        return np.maximum(self.row, 0).astype(np.intp), low, high, left

    def _walked_leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        row, low, high, left = self._steps
        cells = inputs.T.ravel()
        firsts = np.arange(inputs.shape[1]) * len(inputs)
        for start, end in pairwise(self._starts):
            at = np.full(len(firsts), start)
            for _ in range(int(self.node[end - 1]).bit_length() - 1):
                values = cells.take(firsts + row.take(at))
                at = left.take(at) + (
                    (values > low.take(at)) & (values <= high.take(at))
                )
            yield (np.cumsum(self.row[start:end] == LEAF) - 1).take(at - start)

    def _leaf_sets(self, passing: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The listings in each leaf of the trees that lie between the first and the last of ``starts``."""
        span = slice(starts[0], starts[-1])
        is_leaf = self.row[span] == LEAF
        lefts = self._left[span] - starts[0]
        tests = self._tests[1][span]
        leaf_numbers = np.cumsum(is_leaf) - 1
        sets = np.empty((is_leaf.sum(), passing.shape[1]), np.uint8)
        level = starts[:-1] - starts[0]
        inside = np.full((len(starts) - 1, passing.shape[1]), 0xFF, np.uint8)
        while len(level):
            ends = is_leaf[level]
            sets[leaf_numbers[level[ends]]] = inside[ends]
            level, inside = level[~ends], inside[~ends]
            right = inside & passing[tests[level]]
            level = np.concatenate([lefts[level], lefts[level] + 1])
            inside = np.concatenate([inside ^ right, right])
        return sets


def _evaluate_split(inputs: np.ndarray, row: int, split: float) -> np.ndarray:
    return inputs[row] == split if row < NUM_CATEGORICAL_ROWS else inputs[row] > split


def _find_set_indices(sets: np.ndarray, listings: int) -> np.ndarray:
    """Which of some disjoint sets each listing is in, found bit by bit by folding the upper half onto the lower."""
    numbers = np.zeros(listings, np.min_scalar_type(len(sets)))
    for bit in reversed(range((len(sets) - 1).bit_length())):
        sets, upper = sets[: 1 << bit], sets[1 << bit :]
        sets[: len(upper)] |= upper
        numbers += numbers + np.unpackbits(np.bitwise_or.reduce(upper), count=listings)
    return numbers
