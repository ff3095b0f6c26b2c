import numpy as np
import pytest

from homeworth.functions.neighbours import find_nearest_pairs
from homeworth.operators import joins
from homeworth.reports import comparables
from homeworth.schema import NUMERIC_FEATURES
from tests.helpers import assert_same_rows, timestamp_at_day, table


def generate_homes(count: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    feature_rows = rng.integers([30, 0, 2000], [45, 3, 2006], (count, 3)).tolist()
    districts = rng.choice(["a", "b", "c"], count, p=[0.9, 0.095, 0.005]).tolist()
    return [
        {"location": district, **dict(zip(NUMERIC_FEATURES, values))}
        for district, values in zip(districts, feature_rows)
    ]


LISTINGS = [
    {**home, "listing_id": i, "price": i, "scraped_at": timestamp_at_day(i % 3)}
    for i, home in enumerate(generate_homes(600, 1))
]


def brute_force_nearest_listings(requests: list[dict]) -> list[dict]:
    scales = {
        name: np.std([listing[name] for listing in LISTINGS])
        for name in NUMERIC_FEATURES
    }
    results = []
    for request in requests:
        candidates = [
            (
                float(
                    np.linalg.norm(
                        [
                            (request[name] - listing[name]) / scales[name]
                            for name in NUMERIC_FEATURES
                        ]
                    )
                ),
                listing["listing_id"],
            )
            for listing in LISTINGS
            if listing["location"] == request["location"]
        ]
        candidates.sort(key=lambda pair: (round(pair[0], 6), -(pair[1] % 3), pair[1]))
        results += [
            {
                "request_id": request["request_id"],
                "place": rank,
                "listing_id": listing_id,
                "price": listing_id,
                "distance": distance,
            }
            for rank, (distance, listing_id) in enumerate(candidates[:5], 1)
        ]
    return results


def run_nearest_listings(spark, requests: list[dict], listings: list[dict] = LISTINGS):
    return comparables.find_nearest_listings(
        table(spark, "price_requests", requests),
        table(spark, "typed_listings", listings),
    )


def test_search_with_small_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(comparables, "TILE_ADS", 50)
    monkeypatch.setattr(comparables, "TILE_REQUESTS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    requests = [
        {**home, "request_id": i} for i, home in enumerate(generate_homes(200, 2))
    ]
    edge_cases = [
        {"size": 900},
        {"request_id": None, "year_built": 5},
        {"request_id": -1, "location": "c"},
    ]
    requests += [{**requests[0], **overrides} for overrides in edge_cases]
    assert_same_rows(
        run_nearest_listings(spark, requests), brute_force_nearest_listings(requests)
    )


def test_outlier_requests_rank_only_nearest_candidates(spark, monkeypatch):
    original_top_per_group = comparables.top_per_group
    ranked_row_counts = []

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(comparables, "top_per_group", spy_top_per_group)
    requests = [
        {**home, "request_id": i, "size": 100 + i}
        for i, home in enumerate(generate_homes(100, 3))
    ]
    assert_same_rows(
        run_nearest_listings(spark, requests), brute_force_nearest_listings(requests)
    )
    assert max(ranked_row_counts) < 10 * len(requests)


def test_empty_listings_return_no_rows(spark):
    assert run_nearest_listings(spark, [{"request_id": 1}], []).count() == 0


def test_find_nearest_pairs_returns_exact_neighbours_including_ties():
    rng = np.random.default_rng(4)
    scales = np.array([3.0, 0.5, 7.0])
    queries = rng.integers(-9, 30, (300, 3)) * 1.0
    points = rng.integers(0, 20, (3_000, 3)) * 1.0
    distances = np.linalg.norm((queries[:, None] - points) / scales, axis=2)
    query_indices, point_indices, *_ = find_nearest_pairs(
        queries, points, scales, np.full(300, np.inf), 5, 1e-6
    )
    assert sorted(zip(query_indices, point_indices)) == list(
        zip(*np.nonzero(distances <= np.sort(distances)[:, 4:5] + 1e-6))
    )
