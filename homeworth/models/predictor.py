"""Vectorised model inference on Arrow batches of listings, run on the executors."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeworth.models.trees import NUM_CATEGORICAL_ROWS, LEAF, Trees
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

register_module_by_value(__name__)

# The input row after the categorical rows is all zeros. Slots whose value is always 0 map to it.
_ZERO_ROW_INDEX = NUM_CATEGORICAL_ROWS


class Predictor:
    """Batch predictor built from an intercept, weighted slots and tree nodes.

    Incomplete tables are tolerated: null weights, slot values that cannot be computed, and tree traversals that
    reach a missing node or slot all evaluate to 0.
    """

    def __init__(self, intercept: float, slots: pa.Table, nodes: pa.Table):
        self._intercept = intercept
        self._numbers = []
        weights = {feature: defaultdict(float) for feature in CATEGORICAL_FEATURES}
        codes = {feature: {} for feature in CATEGORICAL_FEATURES}
        slot_positions = {}
        # Trees split on only a few categories, so drop unused slots to avoid sending them to the executors.
        is_used = pc.or_(
            slots["weight"].is_valid(), pc.is_in(slots["slot"], nodes["slot"].unique())
        )
        for slot in slots.filter(is_used).sort_by("slot").to_pylist():
            feature, category = slot["feature"], slot["category"]
            if category is not None and feature in CATEGORICAL_FEATURES:
                weights[feature][category] += slot["weight"] or 0.0
                code = codes[feature].setdefault(category, len(codes[feature]))
                slot_positions[slot["slot"]] = (
                    CATEGORICAL_FEATURES.index(feature),
                    code,
                )
            elif category is None and feature in NUMERIC_FEATURES:
                statistics = np.array(
                    [slot["fill_value"], slot["mean"], slot["scale"] or None],
                    np.float64,
                )
                self._numbers.append((feature, *statistics, slot["weight"] or 0.0))
                slot_positions[slot["slot"]] = (_ZERO_ROW_INDEX + len(self._numbers), 0)
            else:
                slot_positions[slot["slot"]] = (_ZERO_ROW_INDEX, 0)
        self._categories = [
            (
                feature,
                pa.array(list(category_weights), pa.string()),
                np.array([*category_weights.values(), 0.0]),
            )
            for feature, category_weights in weights.items()
        ]
        self._tree_numbers = sorted(nodes["tree"].unique().to_pylist())
        self._trees = _read_trees(nodes, slot_positions) if nodes.num_rows else None

    def prices(self, listings: pa.RecordBatch) -> np.ndarray:
        """Predict the price of each listing. Categorical features must be non-null; numeric features may be null."""
        *_, (_, prices) = self.stages(listings)
        return prices

    def stages(
        self, listings: pa.RecordBatch
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield staged predictions as ``(tree_id, prices)``: first the linear part (id None), then after each tree.

        Every stage yields the same array, updated in place.
        """
        prices = np.full(listings.num_rows, float(self._intercept))
        inputs = []
        for feature, categories, weights in self._categories:
            codes = pc.index_in(listings[feature], categories).fill_null(-1).to_numpy()
            prices += weights[codes]
            inputs.append(codes)
        inputs.append(np.zeros(listings.num_rows))
        for feature, fill_value, mean, scale, weight in self._numbers:
            imputed = (
                listings[feature]
                .cast(pa.float64(), safe=False)
                .fill_null(fill_value)
                .to_numpy()
            )
            scaled = np.nan_to_num((imputed - mean) / scale)
            prices += weight * scaled
            inputs.append(scaled)
        yield None, prices
        if self._trees:
            trees, leaf_values = self._trees
            for tree_id, output in zip(
                self._tree_numbers,
                trees.outputs(np.array(inputs, np.float64), leaf_values),
            ):
                prices += output
                yield tree_id, prices


def _read_trees(
    nodes: pa.Table, slot_positions: dict[int, tuple[int, int]]
) -> tuple[Trees, np.ndarray]:
    """Build the trees and their leaf values. ``slot_positions`` maps each slot to its input row and category code."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    slot_idx = (
        pc.index_in(nodes["slot"], pa.array(list(slot_positions), pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    input_row, code = np.array([*slot_positions.values(), (LEAF, 0)], np.int32)[
        slot_idx
    ].T
    is_internal = nodes["leaf_value"].is_null().to_numpy() & (input_row != LEAF)

    # A null threshold always branches right. One-hot slots are 0 or 1, so only a threshold in [0, 1) splits them.
    threshold = np.nan_to_num(nodes["threshold"].to_numpy(), nan=-np.inf)
    is_categorical_split = (
        (input_row < NUM_CATEGORICAL_ROWS) & (threshold >= 0) & (threshold < 1)
    )
    input_row = np.where(
        is_categorical_split, input_row, np.maximum(input_row, _ZERO_ROW_INDEX)
    )
    split = np.where(is_categorical_split, code, threshold)

    # Traverse all trees breadth-first from their roots. A missing node becomes a leaf with value 0.
    tree_keys = np.unique(nodes["tree"].to_numpy(), return_inverse=True)[1] << 33
    stored_keys = tree_keys + nodes["node"].to_numpy()
    frontier = np.unique(tree_keys) + 1
    levels = []
    while len(frontier):
        node_idx = np.minimum(
            np.searchsorted(stored_keys, frontier), len(stored_keys) - 1
        )
        levels.append((frontier, node_idx))
        parents = frontier[(stored_keys[node_idx] == frontier) & is_internal[node_idx]]
        frontier = ((parents + parents % (1 << 33))[:, None] + (0, 1)).ravel()
    keys, node_idx = map(np.concatenate, zip(*levels))
    keys, node_idx = np.sort(keys), node_idx[np.argsort(keys)]
    exists = stored_keys[node_idx] == keys
    has_children = exists & is_internal[node_idx]
    tree_ids, node_ids = np.divmod(keys, 1 << 33)
    trees = Trees(
        tree_ids.astype(np.int32),
        node_ids.astype(np.uint32),
        np.where(has_children, input_row[node_idx], LEAF),
        split[node_idx],
    )
    return (
        trees,
        np.where(exists, nodes["leaf_value"].fill_null(0.0).to_numpy()[node_idx], 0.0)[
            ~has_children
        ],
    )
