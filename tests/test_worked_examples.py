"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date
from math import inf, nan, sqrt

import pytest

from homeworth.models.registry import RegisteredModels
from homeworth.queries import cleaning, features, market, runs, scoring
from homeworth.reports.valuation import compute_price_ranges
from homeworth.sources.tables import read_table
from tests.helpers import assert_same_rows, timestamp_at_day, write_parquet

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def assert_result_equals(result_df, *expected_rows: tuple) -> None:
    assert_same_rows(result_df, rows(" ".join(result_df.columns), *expected_rows))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables: list[dict]):
        for table_name, table_rows in tables.items():
            write_parquet(tmp_path, table_name, table_rows)
        return query(spark, str(tmp_path))

    return run_query


# The latest model version predicts a price of 100 per square metre.
MODEL_TABLES = {
    "model_versions": rows("model_version intercept", (1, 5.0), (2, 0.0)),
    "model_slots": rows(
        "model_version slot feature fill_value mean scale weight",
        (2, 0, "size", 1.0, 0.0, 1.0, 100.0),
    ),
    "model_nodes": [],
}

# Comparison 1 is a tie, comparison 2 has a clear winner and extends into February, and comparison 3 has a failed run.
RUN_TABLES = {
    "model_runs": rows(
        "run_id comparison_id model_name model_order status started_at",
        (2, 1, "linear", 1, "FINISHED", timestamp_at_day(0)),
        (1, 1, "forest", 2, "FINISHED", timestamp_at_day(0)),
        (3, 2, "linear", 1, "FINISHED", timestamp_at_day(30.9)),
        (4, 2, "forest", 2, "FINISHED", timestamp_at_day(31.1)),
        (5, 3, "linear", 1, "FINISHED", timestamp_at_day(40)),
        (6, 3, "forest", 2, "FAILED", timestamp_at_day(40)),
    ),
    "holdout_predictions": rows(
        "run_id listing_id actual predicted",
        *[(2, 1, 10.0, 12.0), (2, 1, 10.0, 12.0), (2, 2, 30.0, 26.0), (2, 3, 5.0, nan)],
        *[(1, 1, 10.0, 13.0), (1, 2, 30.0, 27.0), (1, 3, 5.0, inf)],
        *[
            (3, 9, 20.0, 30.0),
            (4, 9, 20.0, 18.6),
            (5, 1, 10.0, 10.0),
            (6, 1, 10.0, 99.0),
        ],
    ),
}


def test_cleaning_loss_report_groups_by_utc_month(run):
    prices = [
        (timestamp_at_day(0), "1 000 €"),
        (timestamp_at_day(1), "N/A"),
        (timestamp_at_day(2), ""),
        (timestamp_at_day(3), "По договаряне"),
        (timestamp_at_day(30.99), "9" * 20),
        (timestamp_at_day(31), None),
    ]
    result_df = run(
        cleaning.cleaning_loss_report, raw_listings=rows("scraped_at price", *prices)
    )
    assert_result_equals(
        result_df.where("field = 'price'"),
        (JANUARY, "price", 2, 2, 1),
        (FEBRUARY, "price", 1, 0, 0),
    )
    assert result_df.count() == 16


def test_unparsed_values_breaks_ties_by_code_point_and_keeps_top_twenty(run):
    floors = ["сутерен", "сутерен", "b", "B", "Партер", "NaN", "3-ти"]
    raw_listings = [{"floor_number": floor} for floor in floors] + [
        {"size": "x" * length} for length in range(1, 23)
    ]
    expected_size_rows = [("size", length, "x" * length, 1) for length in range(1, 21)]
    result_df = run(cleaning.unparsed_values, raw_listings=raw_listings)
    assert_result_equals(
        result_df,
        ("floor_number", 1, "сутерен", 2),
        ("floor_number", 2, "B", 1),
        ("floor_number", 3, "b", 1),
        *expected_size_rows,
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(run):
    listings = rows(
        "price size floor_number",
        (-2, 1, -1),
        (2, 2, 2),
        (3, 3, 3),
        (4, 4, 4),
        (8, None, 7),
        (None, 99, 99),
    )
    assert_result_equals(
        run(features.outlier_fences, typed_listings=listings),
        ("price", 2.0, 4.0, -1.0, 7.0, 1, 1),
        ("size", 1.75, 3.25, -0.5, 5.5, 0, 0),
        ("floor_number", 2.0, 4.0, -1.0, 7.0, 0, 0),
        ("year_built", None, None, None, None, 0, 0),
    )


def test_unseen_category_sets_no_one_hot_slot(run):
    listings = rows(
        "price location size floor_number",
        (1, "b", 10, 3),
        (1, "a", 30, 3),
        (None, "new", 99, 9),
    )
    requests = rows(
        "request_id location size floor_number",
        (1, "b", 40, 5),
        (1, "b", 40, 5),
        (2, "new", None, None),
    )
    common_slots = [
        (2, "property_type", 1.0),
        (3, "construction_type", 1.0),
        (4, "floor_type", 1.0),
        (7, "year_built", None),
    ]
    assert_result_equals(
        run(features.encode_requests, typed_listings=listings, price_requests=requests),
        *[(1, 1, "location", 1.0), (1, 5, "size", 2.0), (1, 6, "floor_number", 2.0)],
        *[(2, 5, "size", 0.0), (2, 6, "floor_number", 0.0)],
        *[(request_id, *slot) for request_id in (1, 2) for slot in common_slots],
    )


def test_categories_only_in_unpriced_listings_count_as_unseen(run):
    listings = rows("price location", (1, "a"), (1, ""), (None, "b"))
    request_data = [
        (1, timestamp_at_day(1), "b"),
        (1, timestamp_at_day(1), "b"),
        (2, timestamp_at_day(5), "b"),
        (3, timestamp_at_day(2), "A"),
        (4, timestamp_at_day(3), None),
    ]
    requests = rows("request_id requested_at location", *request_data)
    result_df = run(
        features.unseen_categories, typed_listings=listings, price_requests=requests
    )
    assert_result_equals(
        result_df,
        ("location", "b", 2, 0.5, timestamp_at_day(1), timestamp_at_day(5)),
        ("location", "A", 1, 0.25, timestamp_at_day(2), timestamp_at_day(2)),
    )


def test_feature_drift_covers_numeric_and_categorical_features(run):
    listings = rows("price location size", (1, "a", 10), (1, "b", 30))
    request_data = [
        (1, timestamp_at_day(0), "a", 30),
        (1, timestamp_at_day(0), "a", 30),
        (2, timestamp_at_day(1), "c", 60),
        (3, timestamp_at_day(31), "c", None),
    ]
    result_df = run(
        features.feature_drift,
        typed_listings=listings,
        price_requests=rows("request_id requested_at location size", *request_data),
    )
    assert_result_equals(
        result_df.where("feature IN ('location', 'size', 'floor_type')"),
        *[
            (JANUARY, "location", 2, 0.5),
            (JANUARY, "size", 2, 2.5),
            (JANUARY, "floor_type", 2, 0.0),
        ],
        *[
            (FEBRUARY, "location", 1, 1.0),
            (FEBRUARY, "size", 1, None),
            (FEBRUARY, "floor_type", 1, 0.0),
        ],
    )


def test_district_price_summary_parses_raw_listings(run):
    raw_listings = rows(
        "location property_type price size",
        ("Център, Град", "Къща с двор", "1 000 €", "10 кв.м"),
        (" Център ", "Къща", "3000", "0"),
        ("Център", "Къща", "9 000", "30.9"),
        ("Център", "Къща", "N/A", "5"),
        (", Град", None, "", "5"),
    )
    assert_result_equals(
        run(market.district_price_summary, raw_listings=raw_listings),
        ("Център", "Къща", 4, 3, 2000.0, 3000.0, 6000.0, 200.0),
        ("Unknown", "Unknown", 1, 0, None, None, None, None),
    )


def test_month_over_month_ratio_is_null_after_missing_month(run):
    listing_data = [
        (timestamp_at_day(0), 100, 1),
        (timestamp_at_day(30.99), 600, 2),
        (timestamp_at_day(31), 300, 1),
        (timestamp_at_day(65), 0, 1),
        (timestamp_at_day(66), 5, 0),
        (timestamp_at_day(95), 50, 1),
    ]
    assert_result_equals(
        run(
            market.monthly_price_trend,
            typed_listings=rows("scraped_at price size", *listing_data),
        ),
        ("Unknown", JANUARY, 2, 200.0, None),
        ("Unknown", FEBRUARY, 1, 300.0, 1.5),
        ("Unknown", APRIL, 1, 50.0, None),
    )


def test_comparable_listings_breaks_ties_by_recency_and_has_no_distance_limit(run):
    listing_data = [
        (
            listing_id,
            timestamp_at_day(listing_id % 3),
            7,
            "a",
            10 if listing_id < 6 else 30,
        )
        for listing_id in range(11)
    ]
    listings = rows(
        "listing_id scraped_at price location size",
        *listing_data,
        (11, timestamp_at_day(0), 8, "", 30),
        (12, timestamp_at_day(9), None, "a", 20),
    )
    requests = rows(
        "request_id location size",
        (1, "a", None),
        (1, "a", None),
        (2, None, 10**9 + 30),
        (3, "new", 10),
    )
    expected_neighbours = [
        (1, rank, listing_id, 7, 1.0)
        for rank, listing_id in enumerate([2, 5, 8, 1, 4], 1)
    ]
    assert_result_equals(
        run(
            market.comparable_listings, typed_listings=listings, price_requests=requests
        ),
        *expected_neighbours,
        (2, 1, 11, 8, 1e8),
    )


def test_run_summary_rounds_metrics_and_breaks_ties_by_model_order(run):
    assert_result_equals(
        run(runs.run_summary, **RUN_TABLES),
        *[(1, 2, "linear", 3.0, 0.9, True), (1, 1, "forest", 3.0, 0.91, False)],
        *[(2, 3, "linear", 10.0, None, False), (2, 4, "forest", 1.0, None, True)],
        *[(3, 5, "linear", 0.0, None, False), (3, 6, "forest", None, None, False)],
    )


def test_leaderboard_counts_complete_comparisons_by_start_month(run):
    result_df = run(runs.model_leaderboard, **RUN_TABLES)
    assert_result_equals(
        result_df,
        (JANUARY, "linear", 2, 1, 1.5, 6.5, 4.3),
        (JANUARY, "forest", 2, 1, 1.5, 2.2, 0.0),
    )


def test_errors_by_segment_assigns_unmatched_listings_to_unknown(run):
    result_df = run(
        runs.errors_by_segment,
        **RUN_TABLES,
        typed_listings=rows("listing_id location", (1, "a"), (2, "")),
    )
    assert_result_equals(
        result_df.where("feature = 'location'").drop("feature"),
        ("linear", "a", 2, 10.0, 11.0, 1.0, sqrt(2)),
        ("linear", "Unknown", 2, 25.0, 28.0, 7.0, sqrt(58)),
        ("forest", "a", 1, 10.0, 13.0, 3.0, 3.0),
        ("forest", "Unknown", 2, 25.0, 22.8, 2.2, sqrt(5.48)),
    )


def test_top_ten_errors_break_ties_by_listing_id_and_keep_unmatched_listings(run):
    prediction_data = (
        [(1, listing_id, 10.0, 12.0) for listing_id in range(12)]
        + [(1, 20, 10.0, 3.0)] * 2
        + [(1, 21, 10.0, inf)]
    )
    result_df = run(
        runs.largest_errors,
        holdout_predictions=rows(
            "run_id listing_id actual predicted", *prediction_data
        ),
        typed_listings=rows(
            "listing_id location property_type size price", (20, "", "Къща", 50, 11)
        ),
    )
    expected_tied_rows = [
        (1, listing_id + 2, listing_id, 10.0, 12.0, 2.0, None, None, None, None)
        for listing_id in range(9)
    ]
    assert_result_equals(
        result_df, (1, 1, 20, 10.0, 3.0, 7.0, "", "Къща", 50, 11), *expected_tied_rows
    )


def test_underpriced_listings_includes_half_estimate_and_excludes_full_estimate(run):
    listing_data = [
        (1, 100, 1),
        (2, 49, 1),
        (3, 160, 2),
        (4, 80, 1),
        (5, 50, 1),
        (6, -80, -1),
        (7, None, 1),
    ]
    result_df = run(
        scoring.underpriced_listings,
        **MODEL_TABLES,
        typed_listings=rows("listing_id price size", *listing_data),
    )
    assert_result_equals(
        result_df,
        ("Unknown", 1, 5, 50, 100.0),
        ("Unknown", 2, 3, 160, 200.0),
        ("Unknown", 3, 4, 80, 100.0),
    )


def test_price_range_uses_property_type_with_at_least_twenty_listings(
    spark, run, tmp_path
):
    listings = rows(
        "property_type price size",
        *[("a", 100 + 10 * i, 1) for i in range(20)],
        ("b", 300, 1),
    )
    requests = rows(
        "request_id property_type size", (1, "a", 2), (2, "new", 1), (3, "b", 0)
    )
    assert_result_equals(
        run(
            scoring.request_price_ranges,
            **MODEL_TABLES,
            typed_listings=listings,
            price_requests=requests,
        ),
        (1, 2, 200.0, 238.0, 542.0, "property_type"),
        (2, 2, 100.0, 120.0, 280.0, "all_listings"),
        (3, 2, 0.0, None, None, "property_type"),
    )
    input_dfs = (
        read_table(spark, str(tmp_path), table_name)
        for table_name in ("price_requests", "typed_listings")
    )
    higher_threshold_df = compute_price_ranges(
        *input_dfs, RegisteredModels.read(spark, str(tmp_path)), min_listings=21
    )
    assert_result_equals(
        higher_threshold_df.where("request_id = 1"),
        (1, 2, 200.0, 240.0, 560.0, "all_listings"),
    )
