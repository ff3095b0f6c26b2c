import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from homeworth.models import binning, boosting, training_set
from homeworth.models.comparison import fit_model
from homeworth.models.ensembles import Boosting
from homeworth.models.training_set import TrainingSet
from homeworth.operators.features import prepare_features, prepare_folds, train_rows
from tests.helpers import generate_listings, table


@pytest.fixture(scope="module")
def listings(spark):
    return table(spark, "typed_listings", generate_listings(1_200))


@pytest.fixture(scope="module")
def prepared(listings):
    return prepare_features(listings)


def test_boosting_matches_spark_ml_on_training_data_without_feature_vectors(
    prepared, monkeypatch
):
    labelled_df, preprocessor = prepared
    monkeypatch.delattr(TrainingSet, "vectors")
    scorer = fit_model(
        labelled_df, preprocessor, "boosting", Boosting(rounds=6, depth=4, bins=32)
    )
    vectors_df = (
        preprocessor.transform(train_rows(labelled_df)).coalesce(1).checkpoint()
    )
    spark_ml_model = GBTRegressor(maxIter=6, stepSize=0.05, maxDepth=4, maxBins=32).fit(
        vectors_df
    )
    predictions = scorer.transform(
        spark_ml_model.transform(vectors_df), "binned"
    ).collect()
    assert [row.binned for row in predictions] == pytest.approx(
        [row.prediction for row in predictions]
    )


def test_model_is_independent_of_block_size_partitioning_and_checkpointing(
    prepared, monkeypatch
):
    baseline_model = fit_model(*prepared, "boosting", Boosting(rounds=5)).model
    monkeypatch.setattr(training_set, "BINNED_ROWS_PER_TASK", 150)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 40)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    monkeypatch.setattr(boosting, "DIRECT_TASKS", 2)
    assert fit_model(*prepared, "boosting", Boosting(rounds=5)).model == baseline_model


def test_all_folds_share_one_job_per_level(spark, listings):
    labelled_df, preprocessors = prepare_folds(listings, 5)
    train_set = TrainingSet(train_rows(labelled_df), preprocessors)
    sc = spark.sparkContext
    train_set.binned(Boosting.bins)
    sc.setLocalProperty("spark.jobGroup.id", "folds")
    models = Boosting(rounds=4, depth=5).fit(train_set)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(models) == 5
        and 0 < len(sc.statusTracker().getJobIdsForGroup("folds")) <= 4 * 5
    )


@pytest.mark.parametrize(("sum_bits", "widest"), [(38, 4), (44, 8)])
def test_residuals_are_downcast_to_four_bytes_when_lossless(
    spark, prepared, monkeypatch, sum_bits, widest
):
    # Use fewer bits for the sums to simulate the coarser quantization of a large table.
    monkeypatch.setattr(binning, "_SUM_BITS", sum_bits)
    calls_by_itemsize = {size: spark.sparkContext.accumulator(0) for size in (4, 8)}
    original_row_sums = boosting.row_sums

    def spy_row_sums(weights: float, residuals: np.ndarray) -> np.ndarray:
        calls_by_itemsize[residuals.itemsize].add(1)
        return original_row_sums(weights, residuals)

    monkeypatch.setattr(boosting, "row_sums", spy_row_sums)
    downcast_model = fit_model(*prepared, "boosting", Boosting(rounds=4)).model
    assert (
        max(size for size, count in calls_by_itemsize.items() if count.value) == widest
    )
    monkeypatch.setattr(boosting, "_narrowed", np.asarray)
    assert fit_model(*prepared, "boosting", Boosting(rounds=4)).model == downcast_model


def test_speculative_splits_avoid_root_jobs_without_changing_model(
    spark, prepared, monkeypatch
):
    labelled_df, preprocessor = prepared
    train_set = TrainingSet(train_rows(labelled_df), [preprocessor])
    sc = spark.sparkContext
    train_set.binned(Boosting.bins)
    sc.setLocalProperty("spark.jobGroup.id", "guesses")
    speculative_models = Boosting(rounds=12, depth=3).fit(train_set)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 12 * 2 < len(sc.statusTracker().getJobIdsForGroup("guesses")) <= 12 * 2.5
    monkeypatch.setattr(boosting, "GUESSES", 0)
    assert Boosting(rounds=12, depth=3).fit(train_set) == speculative_models


def test_residuals_are_not_rewritten_after_every_tree(spark, prepared, monkeypatch):
    rewrite_count = spark.sparkContext.accumulator(0)
    original_after_trees = boosting._after_trees

    def spy_after_trees(*args) -> tuple:
        rewrite_count.add(1)
        return original_after_trees(*args)

    monkeypatch.setattr(boosting, "_after_trees", spy_after_trees)
    baseline_model = fit_model(*prepared, "boosting", Boosting(rounds=10)).model
    assert 0 < rewrite_count.value <= 3
    monkeypatch.setattr(boosting, "REWRITE_PASSES", 0)
    assert fit_model(*prepared, "boosting", Boosting(rounds=10)).model == baseline_model
