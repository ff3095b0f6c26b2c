import numpy as np
import pytest
from pyspark.sql import functions as F

from homeworth.models import bagging, binning, ensembles, training_set, trees
from homeworth.models.comparison import fit_model
from homeworth.models.ensembles import Forest
from homeworth.models.training_set import TrainingSet
from homeworth.operators.features import (
    prepare_features,
    prepare_folds,
    prepare_groups,
    train_rows,
)
from homeworth.operators.groups import GROUP_COLUMN
from tests.helpers import generate_listings, collect_rows, table

FOREST = Forest(trees=3, depth=6)


@pytest.fixture(scope="module")
def listings(spark):
    return table(spark, "typed_listings", generate_listings(1_200))


def test_high_cardinality_forest_finds_optimal_splits_without_feature_vectors(
    listings, monkeypatch
):
    monkeypatch.delattr(TrainingSet, "vectors")
    labelled_df, preprocessor = prepare_features(
        listings.withColumn("floor_type", F.expr("string(listing_id % 400)"))
    )
    model = fit_model(labelled_df, preprocessor, "forest", FOREST).model
    rows = (
        preprocessor.transform(train_rows(labelled_df))
        .withColumn("hash", F.xxhash64("listing_id", "label"))
        .collect()
    )
    vectors = np.array([row.features.toArray() for row in rows])
    labels = np.array([row.label for row in rows])
    hashes = np.array([row.hash for row in rows]).view(np.uint64)
    candidate_splits = np.array(
        [column <= value for column in vectors.T for value in np.unique(column)]
    )
    weights_by_node = {}

    def compute_gains(weights: np.ndarray, left_mask: np.ndarray) -> np.ndarray:
        counts = left_mask @ weights
        sums = left_mask @ (weights * (labels - np.average(labels, weights=weights)))
        is_valid = np.minimum(counts, weights.sum() - counts) >= FOREST.min_leaf_rows
        return is_valid * sums**2 / np.maximum(counts * (weights.sum() - counts), 1)

    for node in collect_rows(model.nodes):
        weights_by_node[1] = bagging.bootstrap_counts(
            hashes, FOREST.seed, node["tree"] - 1
        ).astype(float)
        weights = weights_by_node[node["node"]]
        if node["leaf_value"] is None:
            left_mask = vectors[:, node["slot"]] <= node["threshold"]
            assert compute_gains(weights, left_mask) == pytest.approx(
                compute_gains(weights, candidate_splits).max()
            )
            weights_by_node[2 * node["node"]], weights_by_node[2 * node["node"] + 1] = (
                weights * left_mask,
                weights * ~left_mask,
            )
        else:
            mean = model.intercept + FOREST.trees * node["leaf_value"]
            assert mean == pytest.approx(np.average(labels, weights=weights))
            assert (
                node["node"] >= 2**FOREST.depth
                or compute_gains(weights, candidate_splits).max() < 1e-6
            )


def test_forest_is_independent_of_block_size_and_other_groups(listings, monkeypatch):
    monkeypatch.setattr(ensembles, "VECTOR_CELLS", 0)
    baseline_model = fit_model(*prepare_features(listings), "forest", FOREST).model
    monkeypatch.setattr(training_set, "BINNED_ROWS_PER_TASK", 700)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 100)
    monkeypatch.setattr(bagging, "TREES_AT_ONCE", 8)
    labelled_df, preprocessors = prepare_folds(listings, 5)
    assert (
        FOREST.fit(TrainingSet(train_rows(labelled_df), preprocessors))[0].nodes
        == baseline_model.nodes
    )


def test_bootstrap_samples_match_input_size_and_are_independent():
    hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    counts = np.array(
        [bagging.bootstrap_counts(hashes, 42, tree) for tree in range(50)]
    )
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert (counts == 0).mean(axis=1) == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(counts) == pytest.approx(np.eye(50), abs=0.03)


def test_deep_tree_traversal_matches_leaf_set_lookup(monkeypatch):
    rng, nodes = np.random.default_rng(3), []
    for tree, depth in enumerate([11, 0, 4]):
        queue = [1]
        for node in queue:
            is_internal = node < 2 ** depth and (node < 8 or rng.random() < 0.9)
            nodes.append(
                (
                    tree,
                    node,
                    rng.integers(8) if is_internal else trees.LEAF,
                    rng.integers(3),
                )
            )
            queue += [2 * node, 2 * node + 1] * is_internal
    ensemble = trees.Trees(*np.array(nodes).T)
    inputs = rng.integers(-1, 4, (8, 2_000)) * 1.0
    with monkeypatch.context() as patch:
        patch.delattr(trees.Trees, "_leaf_sets")
        traversal_leaves = list(ensemble.leaves(inputs))
    monkeypatch.setattr(trees, "MOST_LEAF_SETS", len(nodes))
    assert np.array_equal(traversal_leaves, list(ensemble.leaves(inputs)))


def test_levels_below_root_aggregate_at_most_half_of_sampled_rows(
    spark, listings, monkeypatch
):
    monkeypatch.setattr(ensembles, "VECTOR_CELLS", 0)
    labelled_df, preprocessor = prepare_features(listings)
    hashes = np.array(
        train_rows(labelled_df).select(F.xxhash64("listing_id", "label")).collect()
    ).view(np.uint64)
    sampled_count = sum(
        int(bagging.bootstrap_counts(hashes, FOREST.seed, tree).sum())
        for tree in range(FOREST.trees)
    )
    aggregated_count = spark.sparkContext.accumulator(0)
    original_row_sums = bagging.row_sums

    def spy_row_sums(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
        aggregated_count.add(int(weights.sum()))
        return original_row_sums(weights, targets)

    monkeypatch.setattr(bagging, "row_sums", spy_row_sums)
    fit_model(labelled_df, preprocessor, "forest", FOREST)
    assert (
        0
        < aggregated_count.value - sampled_count
        <= (FOREST.depth - 1) * sampled_count / 2
    )


def test_small_group_after_large_group_matches_standalone_fit(listings, monkeypatch):
    grouped_df = listings.withColumn(GROUP_COLUMN, F.expr("int(listing_id % 6 = 0)"))
    labelled_df, preprocessors = prepare_groups(grouped_df, 2)
    train_set = TrainingSet(train_rows(labelled_df), preprocessors)
    monkeypatch.setattr(
        ensembles, "VECTOR_CELLS", train_set.labels[1].rows * len(train_set.slots[1])
    )
    small_group = prepare_features(
        grouped_df.where(F.col(GROUP_COLUMN) == 1).drop(GROUP_COLUMN)
    )
    assert (
        FOREST.fit(train_set)[1].nodes
        == fit_model(*small_group, "forest", FOREST).model.nodes
    )


def test_block_histograms_are_merged_in_batches(spark, listings, monkeypatch):
    monkeypatch.setattr(ensembles, "VECTOR_CELLS", 0)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 20)
    merge_count = spark.sparkContext.accumulator(0)
    histogram_count = spark.sparkContext.accumulator(0)
    original_merge = bagging.merged

    def spy_merge(histograms: list[np.ndarray]) -> np.ndarray:
        merge_count.add(1)
        histogram_count.add(len(histograms))
        return original_merge(histograms)

    monkeypatch.setattr(bagging, "merged", spy_merge)
    fit_model(*prepare_features(listings), "forest", Forest(trees=1, depth=1))
    assert (
        histogram_count.value > 32
        and 1 < merge_count.value <= histogram_count.value / 8
    )
