"""Tree ensemble learners. Every split is chosen from histograms over all training rows.

Fitted ensembles use the common model representation, so they are compared, stored and scored like any other model.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from homeworth.models.bagging import fit_bagged_trees
from homeworth.models.binning import Bins
from homeworth.models.boosting import fit_boosted_trees
from homeworth.models.model import NODES_SCHEMA, Model
from homeworth.models.training_set import LabelStats, TrainingSet
from homeworth.models.trees import LEAF
from homeworth.runtime.scratch import scratch_path
from homeworth.runtime.tasks import parallel_map, run_concurrently

# Spark ML scans every slot of every row for each tree and level. Groups with more cells (rows x slots) than this use
# :mod:`bagging` instead, which grows the same kind of trees from one bin per feature but draws different samples.
VECTOR_CELLS = 250_000

# A Spark ML forest is fitted as up to this many independent sub-forests whose jobs run concurrently. Each caches its own
# binned copy of the rows, so the forest is not split when the table alone already needs this many tasks.
FOREST_PARTS = 8

# Memory limit for the histograms a task builds in one pass. The shuffle can use the same amount again.
_HISTOGRAM_MB = 16


@dataclass(frozen=True)
class Forest:
    """Random forest that averages regression trees grown on bootstrap samples, considering all features at each split."""

    trees: int = 200
    depth: int = 12
    min_leaf_rows: int = 3
    bins: int = 256
    seed: int = 42

    def params(self) -> dict[str, object]:
        return asdict(self)

    def fit(self, training: TrainingSet) -> list[Model]:
        num_cells = [
            labels.rows * len(slots)
            for labels, slots in zip(training.labels, training.slots)
        ]
        small_groups = [
            group for group in training.groups if num_cells[group] <= VECTOR_CELLS
        ]
        large_groups = [
            group for group in training.groups if num_cells[group] > VECTOR_CELLS
        ]
        fit_funcs = partial(self._from_vectors, training, small_groups), partial(
            self._from_bins, training, large_groups
        )
        nodes_by_group = dict(
            zip(
                small_groups + large_groups,
                chain(*run_concurrently(training.spark, *fit_funcs)),
            )
        )
        return [
            self._averaged(nodes_by_group[group], training.labels[group])
            for group in training.groups
        ]

    def _from_bins(self, training: TrainingSet, groups: list[int]) -> list[pa.Table]:
        if not groups:
            return []
        blocks, bins = training.binned(self.bins)
        forests = fit_bagged_trees(
            blocks, bins, groups, self.trees, self.depth, self.min_leaf_rows, self.seed
        )
        for group, trees in zip(groups, forests):
            for tree in trees:
                tree["value"] += bins[group].origin
        return [
            _build_binned_node_table(trees, bins[group])
            for group, trees in zip(groups, forests)
        ]

    def _from_vectors(self, training: TrainingSet, groups: list[int]) -> list[pa.Table]:
        subforests = {group: self._parts(training, group) for group in groups}

        def fit_subforest(subforest: tuple[int, int, int]) -> pa.Table:
            group, start, end = subforest
            estimator = RandomForestRegressor(
                numTrees=end - start,
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf_rows,
                maxBins=self.bins,
                featureSubsetStrategy="all",
                maxMemoryInMB=_HISTOGRAM_MB,
                # Spark adds the partition index to the seed, so space the sub-forest seeds far apart.
                seed=self.seed + (start << 20),
            )
            fitted = estimator.fit(training.vectors(group, fits=len(subforests[group])))
            return build_node_table(training.spark, fitted, first_tree=start + 1)

        node_tables = iter(
            parallel_map(
                training.spark, fit_subforest, chain.from_iterable(subforests.values())
            )
        )
        return [
            pa.concat_tables(islice(node_tables, len(group_subforests)))
            for group_subforests in subforests.values()
        ]

    def _parts(self, training: TrainingSet, group: int) -> list[tuple[int, int, int]]:
        """Split a group's forest into sub-forests, returned as half-open ``(group, start, end)`` tree ranges."""
        num_subforests = max(FOREST_PARTS // training.fewest_tasks(group), 1)
        bounds = sorted(
            {self.trees * i // num_subforests for i in range(num_subforests + 1)}
        )
        return [(group, start, end) for start, end in pairwise(bounds)]

    def _averaged(self, nodes: pa.Table, labels: LabelStats) -> Model:
        # Clip leaf values to just inside the label range so that rounding errors cannot push their sum outside it.
        margin = self.trees * math.ulp(max(-labels.lowest, labels.highest)) * 2
        bounds = min(labels.lowest - labels.mean + margin, 0), max(
            labels.highest - labels.mean - margin, 0
        )
        leaf_values = (
            np.clip(nodes["leaf_value"].to_numpy() - labels.mean, *bounds) / self.trees
        )
        return Model(labels.mean, nodes=_with_leaf_values(nodes, leaf_values))


@dataclass(frozen=True)
class Boosting:
    """Squared-error gradient boosting. The first tree fits the labels; later trees fit the residuals, scaled by ``rate``."""

    rounds: int = 200
    rate: float = 0.1
    depth: int = 3
    bins: int = 256
    seed: int = 42

    def params(self) -> dict[str, object]:
        return asdict(self)

    def fit(self, training: TrainingSet) -> list[Model]:
        blocks, bins = training.binned(self.bins)
        ensembles = fit_boosted_trees(blocks, bins, self.rounds, self.rate, self.depth)
        for trees, group_bins in zip(ensembles, bins):
            trees[0]["value"] += group_bins.origin
        return [
            Model(0.0, nodes=_build_binned_node_table(trees, group_bins))
            for trees, group_bins in zip(ensembles, bins)
        ]


@dataclass(frozen=True)
class TruncatedBoosting:
    """Builds the model for ``learner`` by truncating a ``longer`` one fitted with the same training rows, depth and rate."""

    longer: Model
    learner: Boosting

    def params(self) -> dict[str, object]:
        return self.learner.params()

    def fit(self, training: TrainingSet) -> list[Model]:
        return [
            Model(
                self.longer.intercept,
                nodes=self.longer.nodes.filter(pc.field("tree") <= self.learner.rounds),
            )
        ]


def build_node_table(
    spark: SparkSession, fitted: RandomForestRegressionModel, first_tree: int = 1
) -> pa.Table:
    """Export the unweighted trees of an ensemble fitted on :meth:`Preprocessor.transform` vectors as a node table."""
    path = scratch_path(spark, "ensemble")
    fitted.save(path)
    columns = (
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
    )
    saved_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    table = saved_df.selectExpr(
        *columns, "get(split.leftCategoriesOrThreshold, 0)"
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, prediction, left, right, slot, threshold = (
        column.to_numpy() for column in table.columns
    )

    # Spark numbers nodes in traversal order. Convert to heap indexing, where node k has children 2k and 2k + 1.
    root = np.arange(len(node_id)) - node_id
    heap_index = np.ones(len(node_id), np.int32)
    frontier = np.flatnonzero(node_id == 0)
    while len(parents := frontier[left[frontier] >= 0]):
        frontier = np.concatenate(
            [root[parents] + left[parents], root[parents] + right[parents]]
        )
        heap_index[frontier] = np.concatenate(
            [2 * heap_index[parents], 2 * heap_index[parents] + 1]
        )
    is_leaf = left < 0
    node_columns = (
        pa.array(slot, mask=is_leaf),
        pa.array(threshold, mask=is_leaf),
        pa.array(prediction, mask=~is_leaf),
    )
    nodes = pa.table([tree_id + first_tree, heap_index, *node_columns], NODES_SCHEMA)
    return nodes.sort_by([("tree", "ascending"), ("node", "ascending")])


def _build_binned_node_table(trees: list[np.ndarray], bins: Bins) -> pa.Table:
    nodes = np.concatenate(trees)
    tree_ids = np.repeat(np.arange(len(trees)) + 1, list(map(len, trees)))
    is_leaf = nodes["bin"] == LEAF
    split_columns = [
        pa.array(column, mask=is_leaf) for column in bins.tests(nodes["bin"])
    ]
    return pa.table(
        [
            tree_ids,
            nodes["node"],
            *split_columns,
            pa.array(nodes["value"], mask=~is_leaf),
        ],
        NODES_SCHEMA,
    )


def _with_leaf_values(nodes: pa.Table, values: np.ndarray) -> pa.Table:
    is_internal = pc.is_null(nodes["leaf_value"]).to_numpy()
    return nodes.drop_columns("leaf_value").append_column(
        "leaf_value", pa.array(values, mask=is_internal)
    )
