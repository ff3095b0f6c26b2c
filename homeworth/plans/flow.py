"""End-to-end pipeline from result pages to a registered model: extract, clean, build features, train."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from json import JSONDecodeError
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from homeworth.models.comparison import CATALOGUE, Catalogue
from homeworth.operators.features import FeatureOptions
from homeworth.plans.clean import clean_table
from homeworth.plans.extract import extract_feed
from homeworth.plans.features import build_features
from homeworth.plans.logged import logged, logger
from homeworth.plans.train import TRIAL_SCHEMA, train_and_select
from homeworth.sources.files import Location
from homeworth.sources.tables import overwrite_table

EXTRACTION_RETRIES = 2
RETRY_DELAY_SECONDS = 60.0


class FlowPaths:
    """Output paths of a flow, all under one root directory."""

    def __init__(self, root: str):
        self.root = root = root.rstrip("/")
        self.raw_feed = f"{root}/raw_feed"
        self.clean = f"{root}/clean"
        self.features = f"{root}/features"
        self.preprocessor = f"{root}/preprocessor"
        self.metrics = f"{root}/metrics"
        self.model = f"{root}/best_model"
        self.scorer = f"{root}/scorer"
        self.runs = f"{root}/runs"
        self.registry = f"{root}/registry"


@dataclass(frozen=True)
class Stage:
    """A job with its input path, its output paths and the serialised settings that affect its output."""

    name: str
    run: Callable[[], object]
    source: str
    outputs: tuple[str, ...]
    settings: str = ""


@logged
def run_flow(
    spark: SparkSession,
    root: str,
    pages_path: str | None = None,
    raw_path: str | None = None,
    skip_extraction: bool = False,
    resume: bool = False,
    tolerant: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
    options: FeatureOptions = FeatureOptions(),
    catalogue: Catalogue = CATALOGUE,
) -> dict[str, str]:
    """Run the stages in order, writing under ``root``, and return each stage's status (``ran`` or ``reused``).

    With ``skip_extraction``, the flow starts from existing raw listings, at ``raw_path`` or from an earlier run,
    and does not modify them. With ``resume``, the outputs of completed stages are reused. With ``tolerant``,
    listings are also recovered from pages with malformed HTML.
    """
    if not skip_extraction and (pages_path is None or raw_path is not None):
        raise ValueError(
            "Give pages_path to extract, or set skip_extraction to start from raw listings"
        )
    paths = FlowPaths(root)
    extraction_stages = (
        []
        if skip_extraction
        else [extraction_stage(spark, pages_path, paths, retry_delay, tolerant)]
    )
    stages = [
        *extraction_stages,
        cleaning_stage(spark, raw_path or paths.raw_feed, paths),
        feature_stage(spark, paths, options),
        training_stage(spark, paths, catalogue),
    ]
    return run_stages(spark, paths, stages, resume)


def extraction_stage(
    spark: SparkSession,
    pages_path: str,
    paths: FlowPaths,
    retry_delay: float = RETRY_DELAY_SECONDS,
    tolerant: bool = False,
) -> Stage:
    extract = partial(
        _run_with_retries,
        partial(extract_feed, spark, pages_path, paths.raw_feed, tolerant),
        retry_delay,
    )
    return Stage(
        "extract",
        extract,
        pages_path,
        (paths.raw_feed,),
        "tolerant" if tolerant else "",
    )


def cleaning_stage(spark: SparkSession, raw_path: str, paths: FlowPaths) -> Stage:
    return Stage(
        "clean",
        partial(clean_table, spark, raw_path, paths.clean),
        raw_path,
        (paths.clean,),
    )


def feature_stage(
    spark: SparkSession, paths: FlowPaths, options: FeatureOptions = FeatureOptions()
) -> Stage:
    build = partial(
        build_features, spark, paths.clean, paths.preprocessor, paths.features, options
    )
    return Stage(
        "features",
        build,
        paths.clean,
        (paths.features, paths.preprocessor),
        repr(options),
    )


def training_stage(
    spark: SparkSession, paths: FlowPaths, catalogue: Catalogue = CATALOGUE
) -> Stage:
    def train() -> None:
        inputs = (paths.features, paths.preprocessor)
        outputs = (paths.model, paths.scorer, paths.runs, paths.registry)
        overwrite_table(
            train_and_select(spark, *inputs, *outputs, catalogue).coalesce(1),
            paths.metrics,
        )

    settings = repr({name: learner.params() for name, learner in catalogue.items()})
    return Stage(
        "train",
        train,
        paths.features,
        (paths.metrics, paths.model, paths.scorer),
        settings,
    )


def run_stages(
    spark: SparkSession, paths: FlowPaths, stages: Sequence[Stage], resume: bool = False
) -> dict[str, str]:
    """Run ``stages`` in order, stopping at the first failure.

    When a stage completes, a marker file records its settings and the fingerprints of its input and outputs. On
    ``resume``, a stage is reused only if its marker still matches, so partial output, new input or changed
    settings all trigger a rerun.
    """
    statuses = {}
    for stage in stages:
        marker = Location(spark, paths.root) / "_stages" / f"{stage.name}.json"
        if (
            resume
            and "ran" not in statuses.values()
            and _read_stage_marker(marker) == _get_stage_state(spark, stage)
        ):
            statuses[stage.name] = "reused"
        else:
            marker.write_json({})
            stage.run()
            marker.write_json(_get_stage_state(spark, stage))
            statuses[stage.name] = "ran"
        logger.info("Stage %s: %s", stage.name, statuses[stage.name])
    return statuses


def read_metrics(spark: SparkSession, paths: FlowPaths) -> DataFrame:
    """Read the model comparison metrics from the flow's latest run."""
    return spark.read.schema(TRIAL_SCHEMA).parquet(paths.metrics)


def _get_stage_state(spark: SparkSession, stage: Stage) -> dict:
    fingerprints = [
        Location(spark, path).fingerprint() for path in (stage.source, *stage.outputs)
    ]
    return {"settings": stage.settings, "files": fingerprints}


def _read_stage_marker(marker: Location) -> dict | None:
    try:
        return marker.read_json()
    except (FileNotFoundError, JSONDecodeError):
        return None


def _run_with_retries(job: Callable[[], object], delay: float) -> object:
    for retry in range(1, EXTRACTION_RETRIES + 1):
        try:
            return job()
        except Exception:
            logger.warning("Retry %d of %d in %.0f s", retry, EXTRACTION_RETRIES, delay)
            sleep(delay)
    return job()
