import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from homeworth.models import least_squares, training_set
from homeworth.models.comparison import compare_models, fit_model
from homeworth.models.ensembles import Boosting, Forest, build_node_table
from homeworth.models.least_squares import Linear
from homeworth.models.model import Model
from homeworth.models.scorer import Scorer
from homeworth.models.training_set import TrainingSet
from homeworth.operators.features import FeatureOptions, prepare_features, train_rows
from homeworth.queries import training
from tests.helpers import (
    timestamp_at_day,
    generate_listings,
    get_physical_plan,
    collect_rows,
    table,
)

SMALL_LEARNERS = {
    "linear": Linear(),
    "forest": Forest(trees=10, depth=5),
    "boosting": Boosting(rounds=8),
}
ALLOW_EMPTY_FEATURES_OPTIONS = FeatureOptions(allow_empty_features=True)


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_features(table(spark, "typed_listings", generate_listings(1_200)))


def collect_train_matrix(labelled_df, preprocessor) -> tuple[np.ndarray, np.ndarray]:
    rows = (
        preprocessor.transform(train_rows(labelled_df)).orderBy("listing_id").collect()
    )
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )


def collect_train_predictions(scorer, labelled_df) -> np.ndarray:
    return np.array(
        [
            row.prediction
            for row in scorer.transform(train_rows(labelled_df))
            .orderBy("listing_id")
            .collect()
        ]
    )


def test_linear_model_matches_least_squares_with_collinear_features(spark):
    listings_df = table(spark, "typed_listings", generate_listings(600))
    collinear_df = listings_df.withColumns(
        {"floor_number": F.col("size") * 2, "construction_type": F.col("location")}
    )
    labelled_df, preprocessor = prepare_features(collinear_df)
    vectors, labels = collect_train_matrix(labelled_df, preprocessor)
    predictions = collect_train_predictions(
        fit_model(labelled_df, preprocessor, "linear", Linear()), labelled_df
    )
    assert predictions == pytest.approx(
        vectors @ np.linalg.lstsq(vectors, labels)[0], abs=0.01
    )


@pytest.mark.parametrize(
    ("limit", "message"),
    [("_STEPS_PER_TERM", "did not converge"), ("MAX_ENTRIES", "too large")],
)
def test_linear_solver_raises_when_iteration_or_size_limit_is_exceeded(
    prepared, monkeypatch, limit, message
):
    monkeypatch.setattr(least_squares, limit, 0)
    with pytest.raises(Exception, match=message):
        fit_model(*prepared, "linear", Linear())


def test_boosting_splits_minimize_residual_error_over_all_train_rows(
    prepared, monkeypatch
):
    monkeypatch.setattr(training_set, "ROWS_OF_ONE_TASK", 100)
    nodes = collect_rows(
        fit_model(
            *prepared, "boosting", Boosting(rounds=12, rate=0.1, depth=3)
        ).model.nodes
    )
    (vectors, residuals), node_masks = collect_train_matrix(*prepared), {1: True}
    assert {node["tree"] for node in nodes} == set(range(1, 13)) and max(
        node["node"] for node in nodes
    ) == 15

    def compute_split_sse(node_mask: np.ndarray, left_mask: np.ndarray) -> float:
        return sum(
            residuals[child_mask].var() * child_mask.sum()
            for child_mask in (node_mask & left_mask, node_mask & ~left_mask)
            if child_mask.any()
        )

    candidate_splits = [
        column <= value for column in vectors.T for value in np.unique(column)
    ]
    for node in nodes:
        node_mask = node_masks[node["node"]]
        if node["leaf_value"] is None:
            left_mask = vectors[:, node["slot"]] <= node["threshold"]
            assert compute_split_sse(node_mask, left_mask) == pytest.approx(
                min(
                    compute_split_sse(node_mask, candidate)
                    for candidate in candidate_splits
                )
            )
            node_masks[2 * node["node"]], node_masks[2 * node["node"] + 1] = (
                node_mask & left_mask,
                node_mask & ~left_mask,
            )
        else:
            learning_rate = 1 if node["tree"] == 1 else 0.1
            assert node["leaf_value"] == pytest.approx(
                learning_rate * residuals[node_mask].mean(), abs=1e-4
            )
            residuals[node_mask] -= node["leaf_value"]


def test_forest_learns_pattern_requiring_full_training_set(spark):
    prices = np.random.default_rng(1).integers(50_000, 250_000, 200)
    listings = [
        {"listing_id": i, "size": i % 200, "price": int(prices[i % 200])}
        for i in range(1_000)
    ]
    labelled_df, preprocessor = prepare_features(
        table(spark, "typed_listings", listings), ALLOW_EMPTY_FEATURES_OPTIONS
    )
    ((trial,),) = compare_models(labelled_df, [preprocessor], {"forest": Forest()})
    nodes = trial.scorer.model.nodes.to_pandas()
    assert nodes.groupby("tree")["leaf_value"].sum().nunique() == 200
    assert trial.mae < 0.5 * np.abs(prices - prices.mean()).mean()


@pytest.mark.parametrize("name", ["forest", "boosting"])
def test_tree_models_are_independent_of_partitioning(prepared, name):
    labelled_df, preprocessor = prepared
    model = fit_model(labelled_df, preprocessor, name, SMALL_LEARNERS[name]).model
    assert (
        fit_model(
            labelled_df.repartition(7), preprocessor, name, SMALL_LEARNERS[name]
        ).model
        == model
    )


def test_boosting_with_fewer_rounds_is_prefix_of_longer_model(prepared):
    short_model_nodes, long_model_nodes = (
        collect_rows(
            fit_model(*prepared, "boosting", Boosting(rounds=num_rounds)).model.nodes
        )
        for num_rounds in (4, 11)
    )
    assert short_model_nodes == [node for node in long_model_nodes if node["tree"] <= 4]


def test_training_set_materializes_all_vectors_once(prepared):
    train_df = train_rows(prepared[0])
    train_set = TrainingSet(train_df, [prepared[1]])
    assert (
        train_set.vectors(0) is train_set.vectors(0)
        and train_set.vectors(0).count() == train_df.count()
    )
    assert "Join" not in get_physical_plan(train_set.vectors(0))


@pytest.mark.parametrize(("tasks", "parts"), [(1, 8), (3, 2), (9, 1)])
def test_forest_caches_fewer_copies_of_larger_training_sets(
    prepared, monkeypatch, tasks, parts
):
    train_set = TrainingSet(train_rows(prepared[0]), [prepared[1]])
    original_fit = RandomForestRegressor.fit
    partition_counts = []

    def spy_fit(estimator, vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(
        training_set,
        "CELLS_PER_TASK",
        train_set.labels[0].rows * len(train_set.slots[0]) // tasks + 1,
    )
    (model,) = Forest(trees=10, depth=2).fit(train_set)
    assert partition_counts == [tasks] * parts and model.nodes[
        "tree"
    ].unique().to_pylist() == list(range(1, 11))


@pytest.mark.parametrize(
    "prices", [[5, 9], [7] * 30], ids=["one train row", "one price"]
)
def test_degenerate_training_sets_are_fitted_exactly(spark, prices):
    listings = [
        {"listing_id": i, "scraped_at": timestamp_at_day(0), "price": price, "size": i}
        for i, price in enumerate(prices)
    ]
    labelled_df, preprocessor = prepare_features(
        table(spark, "typed_listings", listings), ALLOW_EMPTY_FEATURES_OPTIONS
    )
    (trials,) = compare_models(labelled_df, [preprocessor], SMALL_LEARNERS)
    assert [trial.mae for trial in trials] == pytest.approx(
        [max(prices) - min(prices)] * 3, abs=1e-9
    )


@pytest.mark.parametrize(
    ("query", "error_share"),
    [
        (training.fit_linear_model, 0.6),
        (training.fit_random_forest, 0.65),
        (training.fit_gradient_boosting, 0.5),
        (training.fit_deep_boosting, 0.47),
    ],
)
def test_full_size_models_beat_mean_baseline_on_test_split(
    spark, dirty_dir, query, error_share
):
    predictions_pdf = query(spark, dirty_dir).toPandas()
    train_pdf = predictions_pdf[predictions_pdf["split"] == "train"]
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    assert (
        predictions_pdf["listing_id"].is_unique
        and np.isfinite(predictions_pdf["prediction"]).all()
    )
    assert ((train_pdf["label"] - train_pdf["prediction"]) ** 2).mean() < train_pdf[
        "label"
    ].var(ddof=0)
    baseline_mae = (test_pdf["label"] - train_pdf["label"].mean()).abs().mean()
    assert (
        test_pdf["label"] - test_pdf["prediction"]
    ).abs().mean() < error_share * baseline_mae


def test_forest_predictions_stay_within_label_range(spark):
    listings = [
        {"listing_id": i, "size": i % 2, "price": 100_001 + i % 2 * 7}
        for i in range(300)
    ]
    labelled_df, preprocessor = prepare_features(
        table(spark, "typed_listings", listings), ALLOW_EMPTY_FEATURES_OPTIONS
    )
    predictions = collect_train_predictions(
        fit_model(labelled_df, preprocessor, "forest", Forest()), labelled_df
    )
    assert (
        100_001 <= predictions.min() < 100_001.001
        and 100_007.999 < predictions.max() <= 100_008
    )


def test_node_table_predictions_match_mllib_ensemble(spark, prepared):
    labelled_df, preprocessor = prepared
    vectors_df = preprocessor.transform(labelled_df).coalesce(1).checkpoint()
    mllib_model = RandomForestRegressor(maxDepth=7, numTrees=3).fit(vectors_df)
    scorer = Scorer(
        preprocessor, Model(0.0, nodes=build_node_table(spark, mllib_model))
    )
    scored_rows = scorer.transform(
        mllib_model.transform(vectors_df), "summed"
    ).collect()
    assert [row.summed / 3 for row in scored_rows] == pytest.approx(
        [row.prediction for row in scored_rows]
    )
