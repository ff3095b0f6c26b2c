"""Jobs that train price models and persist the results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeworth.models.comparison import (
    CATALOGUE,
    Catalogue,
    Trial,
    select_best_trial,
    compare_models,
    fit_model,
)
from homeworth.models.registry import Registry
from homeworth.models.scorer import SIGNATURE, Scorer
from homeworth.models.statuses import LiveRuns
from homeworth.models.tracking import Run, RunLog
from homeworth.models.training_set import Learner
from homeworth.operators.features import FeatureOptions, prepare_features, train_rows
from homeworth.operators.preprocessing import Preprocessor
from homeworth.operators.splitting import SEED, random_order
from homeworth.plans.features import read_features
from homeworth.plans.logged import logged, logger
from homeworth.runtime.frames import create_small_dataframe, ensure_parallelism
from homeworth.runtime.tasks import parallel_map, run_concurrently
from homeworth.schema import FEATURES, get_row_key
from homeworth.sources.files import Location, require_disjoint_paths

RUN_EXAMPLES = 2
REGISTRY_EXAMPLES = 5

TRIAL_SCHEMA = (
    "model_name string, model_order int, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double, is_best boolean"
)


@logged
def train_and_select(
    spark: SparkSession,
    features_path: str,
    preprocessor_path: str,
    model_path: str,
    scorer_path: str,
    runs_path: str,
    registry_path: str,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Compare the catalogue's models on stored features and publish the one with the lowest mean absolute error.

    The start and end of every run, including failed runs, are recorded in the run log. The best model is saved both
    standalone and as a scorer, and is registered as the next version. Returns one row of metrics per model.
    """
    for input_path in (features_path, preprocessor_path):
        require_disjoint_paths(
            spark, input_path, model_path, scorer_path, runs_path, registry_path
        )
    features_df = read_features(spark, features_path)
    preprocessor = Preprocessor.load(spark, preprocessor_path)
    run_log = RunLog(spark, runs_path)
    sample_examples = partial(example_rows, train_rows(features_df), REGISTRY_EXAMPLES)
    with LiveRuns(run_log.statuses, catalogue) as live_runs:
        run_comparison = partial(
            compare_models, features_df, [preprocessor], catalogue, live_runs.fitting
        )
        (trials,), examples = run_concurrently(spark, run_comparison, sample_examples)

    best_trial, (comparison_id,) = select_best_trial(trials), live_runs.comparison_ids
    runs = {
        name: trial_to_run(
            trial, *live_runs.run_ids[name], run_log.model_path(comparison_id, name)
        )
        for name, trial in zip(catalogue, trials)
    }

    def save_artifacts(trial: Trial) -> None:
        model_dir = Location(spark, runs[trial.model_name].model_path)
        trial.scorer.model.save(spark, model_dir.path)
        (model_dir / "signature.json").write_json(
            {**SIGNATURE, "examples": examples[:RUN_EXAMPLES]}
        )
        if trial is best_trial:
            trial.scorer.model.save(spark, model_path)
            trial.scorer.save(scorer_path)

    parallel_map(spark, save_artifacts, trials)
    run_log.log_comparisons({comparison_id: list(runs.values())})
    version = Registry(spark, registry_path).register(
        best_trial.scorer, comparison_id, runs[best_trial.model_name], examples
    )
    for trial in trials:
        logger.info(
            "%s: MAE %.0f, R2 %s",
            trial.model_name,
            trial.mae,
            trial.r2 and round(trial.r2, 3),
        )
    logger.info("Registered %s as version %d", best_trial.model_name, version)
    return create_small_dataframe(spark, trials_to_rows(trials), TRIAL_SCHEMA)


@logged
def fit_one_model(
    listings: DataFrame, name: str, learner: Learner, scorer_path: str
) -> DataFrame:
    """Fit and save a single model; return the row key, ``split``, ``label`` and the reloaded model's ``prediction``.

    Features that are entirely null are excluded.
    """
    labelled_df, preprocessor = prepare_features(
        listings, FeatureOptions(allow_empty_features=True)
    )
    fit_model(labelled_df, preprocessor, name, learner).save(scorer_path)
    predictions_df = Scorer.load(listings.sparkSession, scorer_path).transform(
        ensure_parallelism(labelled_df)
    )
    return predictions_df.select(
        *get_row_key(labelled_df), "split", "label", "prediction"
    )


def example_rows(rows: DataFrame, count: int) -> list[dict]:
    """Return a deterministic sample of input examples to store with a model."""
    sample = (
        rows.orderBy(*random_order(get_row_key(rows), SEED))
        .select(*FEATURES)
        .take(count)
    )
    return [row.asDict() for row in sample]


def trial_to_run(
    trial: Trial, run_id: int, model_path: str | None = None, **extra_params: object
) -> Run:
    params = {**trial.scorer.model.params, **extra_params}
    return Run(
        run_id, trial.model_name, params, trial.mae, trial.rmse, trial.r2, model_path
    )


def trials_to_rows(trials: Sequence[Trial]) -> list[tuple]:
    """Convert the trials of one comparison to rows matching :data:`TRIAL_SCHEMA`."""
    best_trial = select_best_trial(trials)
    return [
        (
            t.model_name,
            t.model_order,
            t.train_rows,
            t.test_rows,
            t.mae,
            t.rmse,
            t.r2,
            t is best_trial,
        )
        for t in trials
    ]
