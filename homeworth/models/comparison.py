"""Define, fit and compare the catalogue of price models."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame

from homeworth.models.ensembles import Boosting, Forest
from homeworth.models.least_squares import Linear
from homeworth.models.scorer import Scorer
from homeworth.models.scoring import BroadcastModels
from homeworth.models.training_set import Learner, TrainingSet
from homeworth.operators.features import filter_test_rows, train_rows
from homeworth.operators.metrics import compute_error_metrics
from homeworth.operators.preprocessing import Preprocessor, prepare_model_inputs
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.tasks import parallel_map

Catalogue = Mapping[str, Learner]

# Takes a model name and returns the context manager that wraps its fit.
ContextFactory = Callable[[str], AbstractContextManager]

# Order matters: ties go to the model listed first.
CATALOGUE: Catalogue = {
    "linear": Linear(),
    "forest": Forest(trees=200),
    "boosting": Boosting(rounds=200, rate=0.1, depth=3),
    "deep_boosting": Boosting(rounds=200, rate=0.1, depth=5),
}


@dataclass(frozen=True)
class Trial:
    """A fitted model with its catalogue position and test set metrics."""

    scorer: Scorer
    model_order: int
    train_rows: int
    test_rows: int
    mae: float
    rmse: float
    r2: float | None

    @property
    def model_name(self) -> str:
        return self.scorer.model.name


def fit_models(
    training: TrainingSet, catalogue: Catalogue, watch: ContextFactory = nullcontext
) -> list[tuple[Scorer, ...]]:
    """Fit all learners in the catalogue concurrently and return the scorers for each group."""

    def fit_learner(name: str) -> list[Scorer]:
        params = {key: str(value) for key, value in catalogue[name].params().items()}
        with watch(name):
            models = [
                replace(model, name=name, params=params)
                for model in catalogue[name].fit(training)
            ]
        return list(map(Scorer, training.preprocessors, models))

    return list(zip(*parallel_map(training.spark, fit_learner, catalogue)))


def fit_model(
    labelled: DataFrame, preprocessor: Preprocessor, name: str, learner: Learner
) -> Scorer:
    """Fit a single model on the training rows."""
    return fit_models(
        TrainingSet(train_rows(labelled), [preprocessor]), {name: learner}
    )[0][0]


def compare_models(
    labelled: DataFrame,
    preprocessors: Sequence[Preprocessor],
    catalogue: Catalogue = CATALOGUE,
    watch: ContextFactory = nullcontext,
) -> list[list[Trial]]:
    """Fit the catalogue on each group's training rows, then evaluate all models in one pass over the test rows."""
    training = TrainingSet(train_rows(labelled), preprocessors)
    scorers = list(chain.from_iterable(fit_models(training, catalogue, watch)))
    models = BroadcastModels(
        training.spark, enumerate(scorer.predictor for scorer in scorers)
    )
    ids_by_group = [
        range(offset, offset + len(catalogue))
        for offset in range(0, len(scorers), len(catalogue))
    ]
    predictions_df = models.predictions(
        prepare_model_inputs(
            ensure_parallelism(filter_test_rows(labelled)), preprocessors
        ),
        ids_by_group,
    )
    metric_rows = sorted(
        compute_error_metrics(predictions_df, ["model_version"]).collect()
    )
    if len(metric_rows) < len(scorers):
        raise ValueError("There are no test rows to compare the models on")

    def build_trial(model_id: int, model_order: int, num_train_rows: int) -> Trial:
        metrics = metric_rows[model_id]
        return Trial(
            scorers[model_id],
            model_order,
            num_train_rows,
            metrics.predictions,
            metrics.mae,
            metrics.rmse,
            metrics.r2,
        )

    return [
        [
            build_trial(model_id, model_order, label_stats.rows)
            for model_order, model_id in enumerate(model_ids, 1)
        ]
        for model_ids, label_stats in zip(ids_by_group, training.labels)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest mean absolute error."""
    return min(trials, key=lambda trial: (trial.mae, trial.model_order))
