"""Model selection jobs: cross-validation, hyperparameter search and per-segment training."""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.models.comparison import (
    CATALOGUE,
    Catalogue,
    Trial,
    select_best_trial,
    compare_models,
    fit_model,
    fit_models,
)
from homeworth.models.ensembles import Boosting, TruncatedBoosting
from homeworth.models.scoring import BroadcastModels
from homeworth.models.statuses import LiveRuns
from homeworth.models.tracking import Run, RunLog
from homeworth.models.training_set import TrainingSet
from homeworth.operators.features import (
    FeatureOptions,
    filter_test_rows,
    prepare_features,
    prepare_folds,
    prepare_groups,
    train_rows,
)
from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.imputation import fill_categorical_nulls, filter_priced
from homeworth.operators.joins import fits_broadcast, lookup_join
from homeworth.operators.preprocessing import prepare_model_inputs
from homeworth.operators.splitting import split_at_random
from homeworth.plans.logged import logged
from homeworth.plans.train import TRIAL_SCHEMA, trial_to_run, trials_to_rows
from homeworth.runtime.frames import create_small_dataframe, ensure_parallelism
from homeworth.runtime.scratch import checkpoint_dataframe, scratch_path
from homeworth.runtime.tasks import run_concurrently
from homeworth.schema import FIELDS, get_row_key
from homeworth.sources.tables import overwrite_table

MIN_SEGMENT_ROWS = 100

# Number of segments trained concurrently. All of their models are held in memory at the same time.
SEGMENTS_PER_BATCH = 24


@logged
def cross_validate(
    listings: DataFrame,
    runs_path: str,
    folds: int = 5,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Evaluate every model on each fold, with the encoding, scaling and model fitted on the other folds.

    The folds are fitted concurrently. ``is_best`` marks the rows of the model with the lowest mean MAE
    across folds.
    """
    spark = listings.sparkSession
    run_log = RunLog(listings.sparkSession, runs_path)
    with LiveRuns(run_log.statuses, catalogue, folds) as live_runs:
        trials_by_fold = dict(
            enumerate(
                compare_models(
                    *prepare_folds(listings, folds), catalogue, live_runs.fitting
                ),
                1,
            )
        )
    runs = [
        [
            trial_to_run(
                trial, live_runs.run_ids[trial.model_name][fold - 1], fold=fold
            )
            for trial in trials
        ]
        for fold, trials in trials_by_fold.items()
    ]
    run_log.log_comparisons(dict(zip(live_runs.comparison_ids, runs)))
    mean_maes = {
        model_trials[0].model_name: fmean(trial.mae for trial in model_trials)
        for model_trials in zip(*trials_by_fold.values())
    }
    best_model_name = min(mean_maes, key=mean_maes.get)
    results = [
        (
            trial.model_name,
            fold,
            trial.test_rows,
            trial.mae,
            trial.rmse,
            trial.r2,
            trial.model_name == best_model_name,
        )
        for fold, trials in trials_by_fold.items()
        for trial in trials
    ]
    schema = "model_name string, fold int, test_rows bigint, mae double, rmse double, r2 double, is_best boolean"
    return create_small_dataframe(spark, results, schema)


@logged
def search_boosting(
    listings: DataFrame,
    runs_path: str,
    scorer_path: str,
    depths: Sequence[int] = (3, 5, 7),
    rounds: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Grid search depth and rounds on a validation split of the training data, then refit, test and save the best model.

    A model with fewer rounds is a prefix of one with more, so one fit per depth covers all round counts. The deepest
    model is the slowest to train, so it is refitted speculatively, in parallel with the search. That refit does not
    affect the search and is discarded if another depth is selected.
    """
    spark = listings.sparkSession
    run_log = RunLog(listings.sparkSession, runs_path)
    labelled_df, preprocessor = prepare_features(listings)
    inner_split_df = split_at_random(train_rows(labelled_df), get_row_key(labelled_df))
    training_set = TrainingSet(train_rows(inner_split_df), [preprocessor])
    run_names = {
        Boosting(rounds=num_rounds, depth=depth): f"boosting_{num_rounds}x{depth}"
        for num_rounds, depth in product(sorted(rounds), sorted(depths))
    }
    learners_by_depth = {
        str(depth): Boosting(max(rounds), depth=depth) for depth in sorted(depths)
    }
    refit_deepest = partial(
        fit_model,
        labelled_df,
        preprocessor,
        "boosting",
        learners_by_depth[str(max(depths))],
    )
    with LiveRuns(run_log.statuses, run_names.values()) as search_runs:
        (scorers,), deepest_scorer = run_concurrently(
            spark, partial(fit_models, training_set, learners_by_depth), refit_deepest
        )
        models = BroadcastModels(
            spark, ((int(scorer.model.name), scorer.predictor) for scorer in scorers)
        )
        errors_df = models.round_errors(
            prepare_model_inputs(
                ensure_parallelism(filter_test_rows(inner_split_df)), [preprocessor]
            )
        )
        metrics_by_params = {
            (row.tree, row.model_version): row
            for row in errors_df.where(F.col("tree").isin(*rounds)).collect()
        }
    metrics_by_learner = {
        learner: metrics_by_params[learner.rounds, learner.depth]
        for learner in run_names
    }
    best_learner = min(
        metrics_by_learner, key=lambda learner: metrics_by_learner[learner].mae
    )

    final_learner = (
        TruncatedBoosting(deepest_scorer.model, best_learner)
        if best_learner.depth == max(depths)
        else best_learner
    )
    with LiveRuns(run_log.statuses, ["boosting"]) as final_runs:
        ((final_trial,),) = compare_models(
            labelled_df, [preprocessor], {"boosting": final_learner}
        )
    final_trial.scorer.save(scorer_path)
    validation_runs = [
        Run(
            *search_runs.run_ids[name],
            name,
            {**learner.params(), "measured_on": "validation"},
            row.mae,
            row.rmse,
        )
        for (learner, name), row in zip(run_names.items(), metrics_by_learner.values())
    ]
    test_runs = [
        trial_to_run(final_trial, *final_runs.run_ids["boosting"], scorer_path)
    ]
    run_log.log_comparisons(
        {
            search_runs.comparison_ids[0]: validation_runs,
            final_runs.comparison_ids[0]: test_runs,
        }
    )

    validation_count = final_trial.train_rows - training_set.labels[0].rows
    results = [
        (
            learner.depth,
            learner.rounds,
            validation_count,
            row.mae,
            final_trial.mae if learner == best_learner else None,
            learner == best_learner,
        )
        for learner, row in metrics_by_learner.items()
    ]
    schema = "depth int, rounds int, validation_rows bigint, validation_mae double, test_mae double, is_best boolean"
    return create_small_dataframe(spark, results, schema)


@logged
def train_per_segment(
    listings: DataFrame,
    feature: str,
    scorers_path: str,
    runs_path: str,
    min_rows: int = MIN_SEGMENT_ROWS,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Train and compare the models for each category of ``feature`` with at least ``min_rows`` priced rows.

    Each segment has its own statistics, split and scorer (see :func:`segment_scorer_path`). Segments are prepared in
    shared scans and fitted concurrently, and a large segment is distributed across the cluster like a full table.
    """
    spark = listings.sparkSession
    run_log = RunLog(listings.sparkSession, runs_path)
    results = []

    def publish_segment(
        live_runs: LiveRuns, group: int, category: str, trials: list[Trial]
    ) -> tuple[int, list[Run]]:
        best_trial = select_best_trial(trials)
        path = segment_scorer_path(scorers_path, category)
        best_trial.scorer.save(path)
        return live_runs.comparison_ids[group], [
            trial_to_run(
                trial,
                live_runs.run_ids[trial.model_name][group],
                path if trial is best_trial else None,
                **{feature: category},
            )
            for trial in trials
        ]

    for categories, batch_df in _batch_segments(listings, feature, min_rows):
        prepared = prepare_groups(
            batch_df, len(categories), FeatureOptions(allow_empty_features=True)
        )
        with LiveRuns(run_log.statuses, catalogue, len(categories)) as live_runs:
            segment_results = list(
                zip(categories, compare_models(*prepared, catalogue, live_runs.fitting))
            )
        publish_tasks = [
            partial(publish_segment, live_runs, group, *result)
            for group, result in enumerate(segment_results)
        ]
        run_log.log_comparisons(dict(run_concurrently(spark, *publish_tasks)))
        results.extend(
            (category, *row)
            for category, trials in segment_results
            for row in trials_to_rows(trials)
        )
    return create_small_dataframe(spark, results, f"{feature} string, {TRIAL_SCHEMA}")


def segment_scorer_path(scorers_path: str, category: str) -> str:
    """Return the path of a segment's scorer. Categories are free text, so the directory name is a hash."""
    return f"{scorers_path}/{sha256(category.encode()).hexdigest()}"


def _batch_segments(
    listings: DataFrame, feature: str, min_rows: int
) -> list[tuple[list[str], DataFrame]]:
    """Split the categories with at least ``min_rows`` priced rows into batches of :data:`SEGMENTS_PER_BATCH`.

    Each batch holds its categories and their rows, with one group ID per category.
    """
    spark = listings.sparkSession
    priced_df = fill_categorical_nulls(filter_priced(listings), [feature]).select(
        *get_row_key(listings), *FIELDS
    )
    segments_df = checkpoint_dataframe(
        priced_df.groupBy(feature)
        .count()
        .where(F.col("count") >= min_rows)
        .drop("count")
    )
    if not fits_broadcast(segments_df):
        raise ValueError(
            f"{feature} has too many categories of {min_rows} rows to give each a model"
        )
    categories = sorted(category for (category,) in segments_df.collect())
    assignments = [
        (category, *divmod(index, SEGMENTS_PER_BATCH))
        for index, category in enumerate(categories)
    ]
    assignments_df = create_small_dataframe(
        spark, assignments, f"{feature} string, wave int, {GROUP_COLUMN} int"
    )
    grouped_df = lookup_join(priced_df, assignments_df, [feature], "inner", small=True)
    # Partition by batch ("wave") and group so that reads can use partition pruning.
    grouped_df = overwrite_table(
        grouped_df.hint("rebalance", "wave", GROUP_COLUMN),
        scratch_path(spark, "segments"),
        "wave",
        GROUP_COLUMN,
    )
    return [
        (
            categories[start : start + SEGMENTS_PER_BATCH],
            grouped_df.where(F.col("wave") == batch_id),
        )
        for batch_id, start in enumerate(range(0, len(categories), SEGMENTS_PER_BATCH))
    ]
