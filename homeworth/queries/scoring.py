"""Queries that score data with the registered model versions."""

from pyspark.sql import DataFrame, SparkSession

from homeworth.models.registry import RegisteredModels
from homeworth.operators.repeats import deduplicate_requests
from homeworth.plans.score import score_with_registry
from homeworth.queries.features import (
    DISTINCT_REQUESTS_SQL,
    LABELLED_LISTINGS_SQL,
    PRICED_LISTINGS_SQL,
)
from homeworth.reports.market import find_underpriced_listings
from homeworth.reports.valuation import compute_price_ranges
from homeworth.reports.versions import learning_curves, version_errors
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from homeworth.sources.tables import read_table

_LATEST_VERSION_SQL = "(SELECT max(model_version) FROM model_versions)"

_SLOT_VALUE_SQL = f"""
coalesce(CASE WHEN category IS NOT NULL
              THEN (CASE feature {" ".join(f"WHEN '{n}' THEN {n}" for n in CATEGORICAL_FEATURES)} END = category)::DOUBLE
              ELSE (CASE feature {" ".join(f"WHEN '{n}' THEN coalesce({n}, fill_value)" for n in NUMERIC_FEATURES)} END - mean)
                   / nullif(scale, 0) END, 0)
"""

# CTEs to append to a WITH RECURSIVE clause that already defines inputs(id, model_version, the seven features).
_MODEL_PRICES_SQL = f"""
walks AS (
    SELECT id, model_version, tree, 1::BIGINT AS node, {", ".join(FEATURES)}
    FROM inputs JOIN (SELECT DISTINCT model_version, tree FROM model_nodes) USING (model_version)
    UNION ALL
    SELECT id, model_version, tree, 2 * node + if({_SLOT_VALUE_SQL} <= threshold, 0, 1), {", ".join(FEATURES)}
    FROM walks JOIN model_nodes USING (model_version, tree, node) JOIN model_slots USING (model_version, slot)
    WHERE leaf_value IS NULL),
leaves AS (
    SELECT id, model_version, tree, coalesce(sum(leaf_value), 0) AS leaf
    FROM walks LEFT JOIN model_nodes USING (model_version, tree, node) GROUP BY ALL),
linear_parts AS (
    SELECT id, model_version, intercept + coalesce(sum(weight * {_SLOT_VALUE_SQL}), 0) AS linear_part
    FROM inputs JOIN model_versions USING (model_version)
    LEFT JOIN (FROM model_slots WHERE weight IS NOT NULL) USING (model_version)
    GROUP BY id, model_version, intercept),
prices AS (
    SELECT inputs.*, linear_part + coalesce(leaves, 0) AS predicted_price
    FROM inputs LEFT JOIN linear_parts USING (id, model_version)
    LEFT JOIN (SELECT id, model_version, sum(leaf) AS leaves FROM leaves GROUP BY ALL) USING (id, model_version))
"""

_LISTINGS_PER_VERSION_SQL = f"""
SELECT listing_id AS id, unnest((SELECT list(model_version) FROM model_versions)) AS model_version, *
FROM ({LABELLED_LISTINGS_SQL})
"""


def score_with_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the latest registered model version."""
    requests = read_table(spark, data_dir, "price_requests")
    return score_with_registry(
        RegisteredModels.read(spark, data_dir), requests, scratch_path(spark, "scored")
    )


TIMESTAMPED_LATEST_PRICES_SQL = f"""
WITH RECURSIVE
inputs AS (SELECT request_id AS id, {_LATEST_VERSION_SQL} AS model_version, * FROM ({DISTINCT_REQUESTS_SQL})),
{_MODEL_PRICES_SQL}
SELECT request_id, requested_at, model_version, predicted_price FROM prices WHERE model_version IS NOT NULL
"""

LATEST_PRICES_SQL = (
    f"SELECT * EXCLUDE (requested_at) FROM ({TIMESTAMPED_LATEST_PRICES_SQL})"
)


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical request with the model version that was current at request time."""
    requests = deduplicate_requests(
        read_table(spark, data_dir, "price_requests"), "requested_at"
    )
    scored = RegisteredModels.read(spark, data_dir).score_as_of(
        requests, "requested_at"
    )
    return scored.select("request_id", "model_version", "predicted_price")


PRICES_AS_OF_SQL = f"""
WITH RECURSIVE
inputs AS (
    SELECT request_id AS id, * FROM ({DISTINCT_REQUESTS_SQL})
    ASOF LEFT JOIN (SELECT registered_at, max(model_version) AS model_version FROM model_versions GROUP BY ALL)
    ON requested_at >= registered_at),
{_MODEL_PRICES_SQL}
SELECT request_id, model_version, predicted_price FROM prices
"""


def explain_request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each of the seven features' contribution to each request's predicted price under the latest model."""
    requests = deduplicate_requests(read_table(spark, data_dir, "price_requests"))
    # Each request is scored 128 times, so repartition across all cores even when the input is small.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    contributions = RegisteredModels.read(spark, data_dir).explain_with_latest(
        requests.repartition(num_partitions, "request_id")
    )
    return contributions.drop(*FEATURES)


def request_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the latest model and add a range covering 80% of comparable asking prices."""
    requests = read_table(spark, data_dir, "price_requests")
    listings = read_table(spark, data_dir, "typed_listings")
    return compute_price_ranges(
        requests, listings, RegisteredModels.read(spark, data_dir)
    )


PRICE_RANGES_SQL = f"""
WITH RECURSIVE
inputs AS (
    SELECT concat(listing_id, '/', request_id) AS id, {_LATEST_VERSION_SQL} AS model_version, *
    FROM (({PRICED_LISTINGS_SQL}) UNION ALL BY NAME ({DISTINCT_REQUESTS_SQL}))),
{_MODEL_PRICES_SQL},
reaches AS (
    SELECT property_type, quantile_cont(price / predicted_price, [0.1, 0.9]) AS reach
    FROM prices WHERE listing_id IS NOT NULL AND predicted_price > 0 GROUP BY ROLLUP (property_type))
SELECT request_id, model_version, predicted_price,
       if(predicted_price > 0, predicted_price * chosen[1], NULL) AS low_price,
       if(predicted_price > 0, predicted_price * chosen[2], NULL) AS high_price,
       if(reach IS NULL, 'all_listings', 'property_type') AS range_basis
FROM (SELECT *, coalesce(reach, (SELECT reach FROM reaches WHERE property_type IS NULL)) AS chosen
      FROM prices LEFT JOIN reaches USING (property_type))
WHERE request_id IS NOT NULL AND model_version IS NOT NULL
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered version on the same clean listings and flag the best one."""
    return version_errors(
        read_table(spark, data_dir, "typed_listings"),
        RegisteredModels.read(spark, data_dir),
    )


VERSION_ERRORS_SQL = f"""
WITH RECURSIVE inputs AS ({_LISTINGS_PER_VERSION_SQL}), {_MODEL_PRICES_SQL}
SELECT model_version, avg(abs(label - predicted_price)) AS mae, sqrt(avg((label - predicted_price) ^ 2)) AS rmse,
       if(min(label) < max(label), 1 - rmse ^ 2 / var_pop(label), NULL) AS r2,
       row_number() OVER (ORDER BY round(mae, 6), model_version) = 1 AS is_best
FROM prices
GROUP BY model_version
"""


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and RMSE of each registered boosted model after every boosting round."""
    return learning_curves(
        read_table(spark, data_dir, "typed_listings"),
        RegisteredModels.read(spark, data_dir),
    )


LEARNING_CURVES_SQL = f"""
WITH RECURSIVE inputs AS ({_LISTINGS_PER_VERSION_SQL}), {_MODEL_PRICES_SQL}
SELECT model_version, tree, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM (SELECT DISTINCT model_version, tree FROM model_nodes JOIN model_versions USING (model_version))
LEFT JOIN (
    SELECT model_version, tree,
           label - linear_part - sum(leaf) OVER (PARTITION BY id, model_version ORDER BY tree) AS miss
    FROM leaves JOIN linear_parts USING (id, model_version) JOIN inputs USING (id, model_version)
) USING (model_version, tree)
GROUP BY ALL
"""


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings per district that are priced furthest below the latest model's prediction."""
    return find_underpriced_listings(
        ensure_parallelism(read_table(spark, data_dir, "typed_listings")),
        RegisteredModels.read(spark, data_dir),
    )


UNDERPRICED_LISTINGS_SQL = f"""
WITH RECURSIVE
inputs AS (SELECT listing_id AS id, {_LATEST_VERSION_SQL} AS model_version, * FROM ({PRICED_LISTINGS_SQL})),
{_MODEL_PRICES_SQL}
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY round(price / predicted_price, 6), id))::INT AS place,
       listing_id, price, predicted_price
FROM prices
WHERE predicted_price > 0 AND price / predicted_price >= 0.5 AND price / predicted_price < 1
QUALIFY place <= 10
"""
