"""Evaluation of the registered model versions on the same clean listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.models.registry import RegisteredModels
from homeworth.operators.metrics import compute_error_metrics
from homeworth.operators.outliers import add_label
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import checkpoint_dataframe
from homeworth.runtime.tasks import run_concurrently


def version_errors(listings: DataFrame, models: RegisteredModels) -> DataFrame:
    """Compute every version's errors against the capped prices in one pass. ``is_best`` flags the lowest ``mae``."""
    loaded_models, labelled_df = _load_models_and_label_listings(listings, models)
    metrics_df = checkpoint_dataframe(
        compute_error_metrics(loaded_models.predictions(labelled_df), ["model_version"])
    )
    best_version = metrics_df.agg(
        F.min_by("model_version", F.struct("mae", "model_version"))
    ).scalar()
    r2 = F.when(F.col("actual_varies"), F.col("r2")).alias("r2")
    return metrics_df.select(
        "model_version",
        "mae",
        "rmse",
        r2,
        (F.col("model_version") == best_version).alias("is_best"),
    )


def learning_curves(listings: DataFrame, models: RegisteredModels) -> DataFrame:
    """Compute each boosted version's errors after every tree, to help choose the number of boosting rounds."""
    trees_df = (
        models.nodes.select("model_version", "tree")
        .distinct()
        .join(models.versions, "model_version", "left_semi")
    )
    loaded_models, labelled_df = _load_models_and_label_listings(listings, models)
    return trees_df.join(
        loaded_models.round_errors(labelled_df), ["model_version", "tree"], "left"
    )


def _load_models_and_label_listings(
    listings: DataFrame, models: RegisteredModels
) -> list:
    return run_concurrently(
        listings.sparkSession,
        lambda: models.load(models.listed()),
        lambda: ensure_parallelism(add_label(listings)),
    )
