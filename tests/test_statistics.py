import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from homeworth.operators.groups import GROUP_COLUMN
from homeworth.operators.imputation import impute
from homeworth.operators.metrics import compute_error_metrics, filter_valid_predictions
from homeworth.operators.outliers import Quartiles, cap_at_fences, quartiles
from homeworth.operators.quantiles import count_values, quantiles_by_key
from homeworth.operators.selection import select_ranks
from homeworth.queries.features import approx_outlier_fences
from homeworth.queries.market import approx_district_quantiles
from homeworth.reports.distributions import describe_columns
from homeworth.reports.market import fit_size_regressions
from homeworth.runtime.frames import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows, read_parquet_rows, table

INT64_STRATEGY = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-3, 3)
    | st.integers(10**18, 10**18 + 5)
)


def make_listings_df(spark, **columns):
    return table(
        spark,
        "typed_listings",
        [dict(zip(columns, values)) for values in zip(*columns.values())],
    )


def assert_within_rank_error(
    estimate: float, values: list, probability: float, relative_error: float
) -> None:
    ranks = (
        math.floor((probability - relative_error) * len(values)),
        math.ceil((probability + relative_error) * len(values)) + 1,
    )
    lower_bound, upper_bound = (
        sorted(values)[min(max(rank, 1), len(values)) - 1] for rank in ranks
    )
    assert lower_bound <= estimate <= upper_bound


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(INT64_STRATEGY | st.none(), max_size=30), min_size=2, max_size=3)
)
@example([[-(2**63), 2**63 - 1, 2**63 - 2, 2**63 - 2**20, 2**63 - 2**40, None], []])
def test_select_ranks_returns_all_order_statistics_per_group(spark, groups):
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    df = create_small_dataframe(spark, rows, f"{GROUP_COLUMN} int, value bigint")
    results = select_ranks(
        df, ["value"], lambda _, count: range(1, count + 1), len(groups)
    )
    for group_result, values in zip(results, groups, strict=True):
        sorted_values = sorted(value for value in values if value is not None)
        assert [
            bucket.low for bucket in group_result["value"].at_rank.values()
        ] == sorted_values


def test_quartiles_are_interpolated(spark):
    actual = quartiles(make_listings_df(spark, price=[1, 2, 3, 4]), ["price", "size"])
    assert actual == {
        "price": Quartiles(1.75, 2.5, 3.25),
        "size": Quartiles(None, None, None),
    }


def test_outlier_capping_preserves_rows_and_nulls(spark):
    capped_df = cap_at_fences(
        make_listings_df(spark, price=[1, 2, 3, 4, 1000, None]), ["price"]
    )
    assert [row.price for row in capped_df.collect()] == [1, 2, 3, 4, 7, None]


def test_missing_values_are_imputed_with_exact_median_or_unknown(spark):
    imputed_rows = collect_rows(
        impute(
            make_listings_df(
                spark, size=[1, 2, 3, 10, None], location=["a", " ", "A", "", None]
            )
        )
    )
    assert [row["size"] for row in imputed_rows] == [1, 2, 3, 10, 2.5]
    assert [row["location"] for row in imputed_rows] == [
        "a",
        " ",
        "A",
        "Unknown",
        "Unknown",
    ]
    assert {row["year_built"] for row in imputed_rows} == {None}


def test_column_statistics_handle_int64_limits(spark):
    (stats,) = describe_columns(
        make_listings_df(spark, price=[2**63 - 1, 2**63 - 1, -(2**63), None]), ["price"]
    ).collect()
    assert stats[1:5] == (3, 1, -(2**63), 2**63 - 1)
    assert stats[5:] == pytest.approx((2**63, 2**63 / 3, 2**63 * math.sqrt(8) / 3))


def test_quantiles_by_key_handles_hot_key_and_edge_case_values(spark):
    rng = np.random.default_rng(3)
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }
    values_by_key = {
        "hot": [*rng.normal(1e6, 300, 5_000).round().tolist(), *[1e6] * 2_000, None],
        "signs": [-1e18, -0.5, -0.0, 0.0, 1e-9, 3.0, 1e300],
        "single": [7.0],
    }
    rows = [
        (key, value)
        for key, values in {**values_by_key, "none": [None, None]}.items()
        for value in values
    ]
    counts_df = count_values(
        create_small_dataframe(spark, rows, "key string, value double"),
        ["key"],
        "value",
    )
    expected = [
        {
            "key": "none",
            "rows": 2,
            "values": 0,
            **dict.fromkeys(["min", "max", *probabilities]),
        }
    ]
    for key, values in values_by_key.items():
        non_null_values = [value for value in values if value is not None]
        expected_quantiles = {
            name: float(np.quantile(non_null_values, probability))
            for name, probability in {**probabilities, "min": 0, "max": 1}.items()
        }
        expected.append(
            {
                "key": key,
                "rows": len(values),
                "values": len(non_null_values),
                **expected_quantiles,
            }
        )
    assert_same_rows(quantiles_by_key(counts_df, ["key"], probabilities), expected)


def test_approx_outlier_fences_are_within_rank_error(spark, dirty_dir):
    priced_listings = [
        row
        for row in read_parquet_rows(dirty_dir, "typed_listings")
        if row["price"] is not None
    ]
    results = approx_outlier_fences(spark, dirty_dir).collect()
    assert len(results) == 4
    for stats in results:
        values = [
            row[stats.column_name]
            for row in priced_listings
            if row[stats.column_name] is not None
        ]
        assert stats.value_count == len(values)
        for estimate, probability in (
            (stats.q1, 0.25),
            (stats.median, 0.5),
            (stats.q3, 0.75),
        ):
            assert_within_rank_error(estimate, values, probability, 0.001)
        assert (
            stats.q1 - stats.lower_fence
            == stats.upper_fence - stats.q3
            == 1.5 * (stats.q3 - stats.q1)
        )


def test_approx_district_quantiles_are_within_rank_error(spark, dirty_dir):
    unit_prices_by_district = {}
    for row in read_parquet_rows(dirty_dir, "typed_listings"):
        if (row["price"] or 0) > 0 and (row["size"] or 0) > 0:
            unit_prices_by_district.setdefault(row["location"] or "Unknown", []).append(
                row["price"] / row["size"]
            )
    results = approx_district_quantiles(spark, dirty_dir).collect()
    assert {stats.location: stats.listings for stats in results} == {
        district: len(prices) for district, prices in unit_prices_by_district.items()
    }
    for stats in results:
        for estimate, probability in (
            (stats.p10, 0.1),
            (stats.p50, 0.5),
            (stats.p90, 0.9),
        ):
            assert_within_rank_error(
                estimate, unit_prices_by_district[stats.location], probability, 0.01
            )


def test_size_regressions_handle_zero_variance_districts(spark):
    listings_df = make_listings_df(
        spark,
        location=[*"aabbcc"],
        size=[1, 3, 1, 3, 2, 2],
        price=[10, 14, 12, 12, 10, 14],
    )
    expected = [("a", 2, 2, 8, 1), ("b", 2, 0, 12, None), ("c", 2, None, None, None)]
    assert sorted(fit_size_regressions(listings_df).collect()) == expected


def test_error_metrics_for_typical_and_degenerate_runs(spark):
    pairs_by_run = {
        1: [
            (1, 2),
            (3, 3),
            (5, 2),
            (7, None),
            (7, math.nan),
            (7, math.inf),
            (-math.inf, 7),
        ],
        2: [(4, 6)],
        3: [(0.1, 0.1)] * 3,
        4: [(5, 4), (5, 6)],
    }
    predictions = [
        {
            "run_id": run_id,
            "listing_id": listing_id,
            "actual": actual,
            "predicted": predicted,
        }
        for run_id, pairs in pairs_by_run.items()
        for listing_id, (actual, predicted) in enumerate(pairs)
    ]
    metrics_df = compute_error_metrics(
        filter_valid_predictions(
            table(spark, "holdout_predictions", predictions + predictions[:2])
        ),
        ["run_id"],
    )
    columns = ("run_id", "predictions", "mae", "rmse", "r2")
    expected = [
        (1, 3, 4 / 3, math.sqrt(10 / 3), -0.25),
        (2, 1, 2.0, 2.0, None),
        (3, 3, 0.0, 0.0, 1.0),
        (4, 2, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(
        metrics_df.select(*columns), [dict(zip(columns, row)) for row in expected]
    )


def test_mae_is_identical_regardless_of_row_order(spark):
    rng = np.random.default_rng(4)
    errors = rng.lognormal(10, 2, 3_000)
    rows = [
        (run_id, 0.0, error)
        for run_id in range(6)
        for error in rng.permutation(errors).tolist()
    ]
    predictions_df = create_small_dataframe(
        spark, rows, "run int, actual double, predicted double"
    ).repartition(7)
    (mae,) = {
        row.mae for row in compute_error_metrics(predictions_df, ["run"]).collect()
    }
    assert mae == pytest.approx(errors.mean())
