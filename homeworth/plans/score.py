"""Jobs that price requests with a model that already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.models.registry import RegisteredModels
from homeworth.models.scorer import Scorer
from homeworth.operators.repeats import deduplicate_requests
from homeworth.plans.logged import logged
from homeworth.sources.files import require_disjoint_paths
from homeworth.sources.tables import overwrite_table


@logged
def score_requests(
    spark: SparkSession, scorer_path: str, requests_path: str, scored_path: str
) -> DataFrame:
    """Predict one price per request with a saved scorer and overwrite the scored table."""
    require_disjoint_paths(spark, requests_path, scored_path)
    scorer = Scorer.load(spark, scorer_path)
    requests = spark.read.parquet(requests_path)
    scorer.check(requests)
    scored_df = scorer.transform(deduplicate_requests(requests), "predicted_price")
    model_name = F.lit(scorer.model.name).alias("model_name")
    return overwrite_table(
        scored_df.select("request_id", model_name, "predicted_price"), scored_path
    )


@logged
def score_with_registry(
    models: RegisteredModels, requests: DataFrame, scored_path: str
) -> DataFrame:
    """Predict one price per request with the latest registered model version and overwrite the scored table."""
    scored_df = models.score_with_latest(deduplicate_requests(requests))
    return overwrite_table(
        scored_df.select("request_id", "model_version", "predicted_price"), scored_path
    )
