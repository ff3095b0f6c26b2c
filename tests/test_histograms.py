import cProfile
import pstats
from collections import Counter

import numpy as np
import pytest

from homeworth.models import binning, histograms
from homeworth.models.histograms import (
    NODE_DTYPE,
    Block,
    prune_to_smaller_children,
    row_sums,
)
from homeworth.models.trees import NUM_CATEGORICAL_ROWS, LEAF

BIN_COUNTS = 300, 3, 4, 2, 20, 5, 40
BIN_OFFSETS = np.cumsum([0, *BIN_COUNTS])


def generate_block(num_rows: int) -> tuple[np.ndarray, list[np.ndarray], Block]:
    """Generate random bin codes and return the per-row codes in block order, the encoded columns and the block."""
    codes = np.random.default_rng(num_rows).integers(
        BIN_COUNTS, size=(num_rows, len(BIN_COUNTS)), dtype=np.uint16
    )
    row_order, encoded_columns, run_lengths = binning._run_length_encode(list(codes.T))
    return (
        codes[row_order],
        encoded_columns,
        Block(BIN_OFFSETS, encoded_columns, run_lengths),
    )


def build_full_tree(depth: int) -> np.ndarray:
    rng = np.random.default_rng(depth)
    tree = np.zeros(2 ** (depth + 1) - 1, NODE_DTYPE)
    features = rng.integers(len(BIN_COUNTS), size=len(tree))
    tree["node"] = tree["value"] = np.arange(len(tree)) + 1
    tree["bin"] = np.where(
        tree["node"] < 2**depth,
        rng.integers(BIN_OFFSETS[features], BIN_OFFSETS[features + 1]),
        LEAF,
    )
    tree["rows"] = rng.random(len(tree))
    return tree


def find_leaf_node(tree: np.ndarray, codes: np.ndarray) -> int:
    node = 1
    while (split_bin := tree["bin"][node - 1]) != LEAF:
        feature = np.searchsorted(BIN_OFFSETS, split_bin, "right") - 1
        row_bin = BIN_OFFSETS[feature] + codes[feature]
        node = 2 * node + int(
            row_bin == split_bin
            if feature < NUM_CATEGORICAL_ROWS
            else row_bin > split_bin
        )
    return node


def test_low_cardinality_features_are_run_length_encoded():
    _, encoded_columns, _ = generate_block(3_000)
    assert list(map(len, encoded_columns)) == [3_000, 120, 120, 120, 3_000, 120, 3_000]


@pytest.mark.parametrize("most_cells", [0, histograms.MOST_CELLS])
@pytest.mark.parametrize(
    ("rows", "depth"), [(1, 0), (64, 2), (65, 3), (3_000, 0), (3_000, 7)]
)
def test_block_leaves_and_histogram_match_row_by_row_traversal(
    monkeypatch, rows, depth, most_cells
):
    monkeypatch.setattr(histograms, "MOST_CELLS", most_cells)
    (codes, _, block), tree, expected = (
        generate_block(rows),
        build_full_tree(depth),
        Counter(),
    )
    leaf_ids = [find_leaf_node(tree, row_codes) for row_codes in codes]
    pruned_tree = prune_to_smaller_children(tree, depth)
    assert block.outputs(tree).tolist() == leaf_ids
    for row in np.flatnonzero(np.isin(leaf_ids, pruned_tree["node"])):
        for row_bin in BIN_OFFSETS[:-1] + codes[row]:
            expected[(leaf_ids[row] << 32) + row_bin] += complex(1, row)
    leaves, leaf_indices, row_indices = block.leaves(pruned_tree)
    actual = block.histogram(
        leaves, leaf_indices, row_indices, row_sums(1, row_indices)
    )
    assert expected and sorted(actual.tolist()) == sorted(expected.items())


def test_leaf_lookup_call_count_scales_with_depth_not_node_count():
    (_, _, block), tree = generate_block(3_000), build_full_tree(12)
    block.leaves(tree)
    with cProfile.Profile() as profile:
        leaves, _, _ = block.leaves(tree)
    assert len(leaves) > 100 and pstats.Stats(profile).total_calls < 25 * 12


def test_sibling_histograms_use_subtraction_without_merging_parents(monkeypatch):
    (_, _, block), tree = generate_block(3_000), build_full_tree(3)

    def compute_histogram(nodes: np.ndarray) -> np.ndarray:
        leaves, leaf_indices, row_indices = block.leaves(nodes)
        return histograms.merged(
            [
                block.histogram(
                    leaves, leaf_indices, row_indices, row_sums(1, row_indices)
                )
            ]
        )

    parent_tree = tree[:7].copy()
    parent_tree["bin"][3:] = LEAF
    parents = compute_histogram(parent_tree)
    smaller_children = compute_histogram(prune_to_smaller_children(tree, 3))
    all_children = compute_histogram(tree)
    monkeypatch.delattr(histograms, "merged")
    expected = all_children[
        np.isin(all_children["key"] >> 33, smaller_children["key"] >> 33)
    ]
    assert len(expected) > len(smaller_children) and np.array_equal(
        histograms.add_sibling_histograms(smaller_children, parents), expected
    )
