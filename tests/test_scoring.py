from collections import Counter
from functools import cache
from itertools import permutations
from math import factorial, nan

import pytest
from pyspark.sql import functions as F

from homeworth.models import registry, scoring
from homeworth.models.registry import RegisteredModels
from homeworth.reports.versions import learning_curves, version_errors
from homeworth.schema import FEATURES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    timestamp_at_day,
    generate_listings,
    get_physical_plan,
    table,
)

# Model edge cases: null weight, null mean, zero scale, an unknown feature, and missing nodes and slots.
SLOTS = [
    {"slot": 0, "feature": "location", "category": "Център", "weight": 100.0},
    {"slot": 1, "feature": "location", "category": "Unknown", "weight": 30.0},
    {"slot": 2, "feature": "property_type", "category": "Къща"},
    {"slot": 3, "feature": "floor_type", "weight": 5.0},
    {
        "slot": 4,
        "feature": "size",
        "fill_value": 70.0,
        "mean": 100.0,
        "scale": 20.0,
        "weight": 7.0,
    },
    {
        "slot": 5,
        "feature": "floor_number",
        "fill_value": 1.0,
        "scale": 2.0,
        "weight": 9.0,
    },
    {
        "slot": 6,
        "feature": "year_built",
        "fill_value": 1.0,
        "mean": 0.0,
        "scale": 0.0,
        "weight": 9.0,
    },
    {"slot": 7, "feature": "balcony", "category": "Unknown", "weight": 11.0},
]
TREES = {
    1: {1: (4, 0.0), 2: (0, 0.5), 3: (2, 0.5), 4: 1.0, 5: 2.0, 6: 4.0},
    2: {
        1: (0, None),
        2: 8.0,
        3: (1, 1.0),
        6: (1, -1.0),
        7: 16.0,
        12: 32.0,
        13: (5, 0.0),
        26: 64.0,
        27: 128.0,
    },
    4: {1: (2, 0.0), 2: (99, 0.5), 3: 256.0, 4: 512.0, 5: 512.0, 6: 512.0},
    5: {2: 1024.0},
    9: {1: 2048.0},
    10: {1: (4, nan), 2: 4096.0, 3: 8192.0},
}
NODES = [
    (
        {"tree": tree, "node": node, "leaf_value": node_spec}
        if isinstance(node_spec, float)
        else {
            "tree": tree,
            "node": node,
            "slot": node_spec[0],
            "threshold": node_spec[1],
        }
    )
    for tree, nodes in TREES.items()
    for node, node_spec in nodes.items()
]
# Model version -> (registration day, intercept, slots, nodes).
VERSIONS = {
    1: (30, 10.0, SLOTS, []),
    2: (90, 20.0, [], []),
    3: (60, 30.0, SLOTS[:5], NODES),
    4: (60, 40.0, SLOTS, NODES),
}

LISTINGS = [
    *generate_listings(150),
    {"listing_id": 150, "scraped_at": timestamp_at_day(60), "size": 100},
]
REQUESTS = [
    {
        "request_id": row["listing_id"],
        "requested_at": row["scraped_at"],
        **{name: row.get(name) for name in FEATURES},
    }
    for row in LISTINGS
]


@pytest.fixture(scope="module")
def models(spark):
    versions = [
        {
            "model_version": version,
            "registered_at": timestamp_at_day(day),
            "intercept": intercept,
        }
        for version, (day, intercept, _, _) in VERSIONS.items()
    ]
    slots, nodes = (
        [
            {"model_version": version, **row}
            for version, spec in VERSIONS.items()
            for row in spec[i]
        ]
        for i in (2, 3)
    )
    return RegisteredModels(
        table(spark, "model_versions", versions),
        table(spark, "model_slots", slots),
        table(spark, "model_nodes", nodes),
    )


def make_expected_prediction(request: dict, version: int | None) -> dict:
    price = version and brute_force.predict_price(*VERSIONS[version][1:], request)
    return {**request, "model_version": version, "predicted_price": price}


def test_latest_version_predictions_match_reference(spark, models):
    scored_df = models.score_with_latest(table(spark, "price_requests", REQUESTS))
    assert_same_rows(
        scored_df, [make_expected_prediction(request, 4) for request in REQUESTS]
    )


@pytest.mark.parametrize(
    "limit", [1, scoring.BUNDLE_BYTES], ids=["one by one", "together"]
)
def test_score_as_of_uses_version_active_at_request_time(
    spark, models, monkeypatch, limit
):
    monkeypatch.setattr(registry, "FETCH_BYTES", limit)
    monkeypatch.setattr(scoring, "BUNDLE_BYTES", limit)

    def get_active_version(request: dict) -> int | None:
        registered = [
            (day, version)
            for version, (day, *_) in VERSIONS.items()
            if timestamp_at_day(day) <= request["requested_at"]
        ]
        return max(registered, default=(0, None))[1]

    assert {get_active_version(request) for request in REQUESTS} == {None, 1, 2, 4}
    scored_df = models.score_as_of(
        table(spark, "price_requests", REQUESTS), "requested_at"
    )
    assert_same_rows(
        scored_df,
        [
            make_expected_prediction(request, get_active_version(request))
            for request in REQUESTS
        ],
    )


@pytest.mark.parametrize("report", [version_errors, learning_curves])
def test_reports_are_unchanged_when_models_span_multiple_broadcasts(
    spark, models, monkeypatch, report
):
    listings_df = table(spark, "typed_listings", LISTINGS)
    expected_df = report(listings_df, models)
    monkeypatch.setattr(scoring, "BUNDLE_BYTES", 0)
    assert_same_rows(report(listings_df, models), expected_df)


def test_load_rejects_model_exceeding_size_limit(models, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="Model 4 takes"):
        models.load(models.listed())


def test_plan_size_stays_bounded_with_thousands_of_versions(spark, monkeypatch):
    versions = [
        {"model_version": day, "registered_at": timestamp_at_day(day), "intercept": day}
        for day in range(2_000)
    ]
    tables = {"model_versions": versions, "model_slots": [], "model_nodes": []}
    large_registry = RegisteredModels(
        *(table(spark, name, rows) for name, rows in tables.items())
    )
    requests_df = table(
        spark,
        "price_requests",
        [
            {"request_id": day, "requested_at": timestamp_at_day(day)}
            for day in range(0, 2_000, 7)
        ],
    )
    scored_df = large_registry.score_as_of(requests_df, "requested_at")
    assert len(get_physical_plan(scored_df)) < 5_000
    assert all(
        row.request_id == row.model_version == row.predicted_price
        for row in scored_df.collect()
    )
    monkeypatch.setattr(registry, "MAX_VERSIONS", 1)
    assert (
        large_registry.score_with_latest(requests_df).first().predicted_price == 1_999
    )


def test_feature_effects_match_exact_shapley_values(spark, models):
    def compute_expected_explanation(request: dict) -> dict:
        @cache
        def predict(feature_subset: frozenset[str]) -> float:
            return brute_force.predict_price(
                *VERSIONS[4][1:], {name: request[name] for name in feature_subset}
            )

        effects = Counter()
        for permutation in permutations(FEATURES):
            for index, name in enumerate(permutation):
                marginal_contribution = predict(
                    frozenset(permutation[: index + 1])
                ) - predict(frozenset(permutation[:index]))
                effects[f"{name}_effect"] += marginal_contribution / factorial(
                    len(FEATURES)
                )
        return {
            **make_expected_prediction(request, 4),
            "base_price": predict(frozenset()),
            **effects,
        }

    requests = REQUESTS[-30:]
    actual_df = models.explain_with_latest(
        table(spark, "price_requests", requests * 10).coalesce(1)
    )
    assert_same_rows(actual_df, list(map(compute_expected_explanation, requests)) * 10)


def test_empty_registry_produces_no_predictions(spark, models):
    empty_registry = RegisteredModels(
        models.versions.where(F.lit(False)), models.slots, models.nodes
    )
    requests_df = table(spark, "price_requests", REQUESTS)
    for method in (
        RegisteredModels.score_with_latest,
        RegisteredModels.explain_with_latest,
    ):
        assert (
            method(empty_registry, requests_df).count() == 0
            and method(empty_registry, requests_df).dtypes
            == method(models, requests_df).dtypes
        )
    assert (
        version_errors(table(spark, "typed_listings", LISTINGS), empty_registry).count()
        == 0
    )
    assert_same_rows(
        empty_registry.score_as_of(requests_df, "requested_at"),
        [make_expected_prediction(request, None) for request in REQUESTS],
    )
