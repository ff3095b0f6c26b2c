"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    trees: int = 100
    depth: int = 4
    rate: float = 0.15
    bins: int = 128
    l2: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row. Node ``k`` routes to ``2k + 1``, or to ``2k + 2`` above its threshold.

    A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray, rows_at_once: int = 2048) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is vectorised across trees, level by level."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        margins = np.empty(len(rows))
        for start in range(0, len(rows), rows_at_once):
            batch = rows[start : start + rows_at_once]
            node_ids = np.zeros((len(batch), num_trees), np.intp)
            for _ in range(num_internal.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, node_ids], axis=1
                )
                node_ids = (
                    2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
                )
            margins[start : start + rows_at_once] = self.leaves[
                tree_ids, node_ids - num_internal
            ].sum(axis=1)
        return _sigmoid(self.base + margins)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, options: BoostingOptions = BoostingOptions()
) -> FlatTrees:
    """Fit the trees by Newton boosting on log loss. With no training rows, the model always predicts 0.5."""
    num_internal = 2**options.depth - 1
    model = FlatTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((options.trees, num_internal), np.intp),
        thresholds=np.full((options.trees, num_internal), np.inf),
        leaves=np.zeros((options.trees, num_internal + 1)),
    )
    if not len(rows):
        return model
    edges = np.array([_compute_bin_edges(column, options.bins) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), model.base)
    row_ids = np.arange(len(rows))
    for tree in range(options.trees):
        predicted = _sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        node_ids = np.zeros(len(rows), np.intp)
        for level in range(options.depth):
            width = 2**level
            feature, split_bin = _find_best_splits(
                binned, node_ids, width, gradients, hessians, options
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], row_ids] > split_bin[node_ids]
            )
        leaf_sums = [
            np.bincount(node_ids, values, num_internal + 1)
            for values in (gradients, hessians)
        ]
        model.leaves[tree] = options.rate * leaf_sums[0] / (leaf_sums[1] + options.l2)
        margins += model.leaves[tree, node_ids]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values. The last edge is infinite."""
    distinct = np.append(np.unique(values).astype(float), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="inverted_cdf"
    )
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the highest bin sent left (the final bin if no split has positive gain)."""
    histogram_ids = node_ids * options.bins + binned

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(ids, values, num_nodes * options.bins).reshape(num_nodes, -1)
            for ids in histogram_ids
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + options.l2)

    left_grad = cumulative_histogram(gradients)
    left_hess = cumulative_histogram(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = leaf_score(left_grad, left_hess) + leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    is_valid = np.minimum(left_hess, total_hess - left_hess) >= options.min_leaf_weight
    gains = np.where(
        is_valid, split_score - leaf_score(total_grad, total_hess), 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), options.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, options.bins - 1)
