"""Check each query that has a reference SQL statement against the result of running that SQL in DuckDB."""

import duckdb
import pytest

from homeworth.queries import cleaning, features, market, pages, runs, scoring, streams
from homeworth.schema import TABLE_SCHEMAS
from homeworth.sources.tables import table_path
from tests.helpers import assert_same_rows, write_parquet, read_parquet_rows

SQL_BY_QUERY = {
    pages.upsert_latest_pages: pages.LATEST_PAGES_SQL,
    cleaning.clean_listings_job: cleaning.CLEAN_LISTINGS_SQL,
    cleaning.reload_clean_csv: cleaning.CLEAN_LISTINGS_SQL,
    cleaning.cleaning_loss_report: cleaning.CLEANING_LOSSES_SQL,
    cleaning.unparsed_values: cleaning.UNPARSED_VALUES_SQL,
    cleaning.suspect_number_audit: cleaning.SUSPECT_NUMBERS_SQL,
    cleaning.refresh_search_snapshots: cleaning.CURRENT_ADS_SQL,
    features.column_statistics: features.COLUMN_STATISTICS_SQL,
    features.outlier_fences: features.OUTLIER_FENCES_SQL,
    features.impute_missing_values: features.IMPUTED_LISTINGS_SQL,
    features.cap_outliers: features.CAPPED_LISTINGS_SQL,
    features.fit_preprocessor: features.PREPROCESSOR_SLOTS_SQL,
    features.encode_requests: features.ENCODED_REQUESTS_SQL,
    features.prepare_features_by_time: features.FEATURES_BY_TIME_SQL,
    features.unseen_categories: features.UNSEEN_CATEGORIES_SQL,
    features.feature_drift: features.FEATURE_DRIFT_SQL,
    market.district_price_summary: market.DISTRICT_PRICES_SQL,
    market.monthly_price_trend: market.PRICE_TREND_SQL,
    market.district_size_regressions: market.SIZE_REGRESSION_SQL,
    market.comparable_listings: market.NEAREST_LISTINGS_SQL,
    runs.evaluate_models: runs.RUN_METRICS_SQL,
    runs.track_runs_job: runs.RUN_RECORDS_SQL,
    runs.run_status_job: runs.RUN_STATUSES_SQL,
    runs.register_best_models_job: runs.REGISTERED_VERSIONS_SQL,
    runs.run_summary: runs.RUN_SUMMARY_SQL,
    runs.model_leaderboard: runs.LEADERBOARD_SQL,
    runs.errors_by_segment: runs.SEGMENT_ERRORS_SQL,
    runs.largest_errors: runs.LARGEST_ERRORS_SQL,
    scoring.score_with_latest_version: scoring.LATEST_PRICES_SQL,
    scoring.score_requests_as_of: scoring.PRICES_AS_OF_SQL,
    scoring.request_price_ranges: scoring.PRICE_RANGES_SQL,
    scoring.compare_model_versions: scoring.VERSION_ERRORS_SQL,
    scoring.boosting_round_errors: scoring.LEARNING_CURVES_SQL,
    scoring.underpriced_listings: scoring.UNDERPRICED_LISTINGS_SQL,
    streams.stream_clean_listings: cleaning.TIMESTAMPED_CLEAN_LISTINGS_SQL,
    streams.stream_score_requests: scoring.TIMESTAMPED_LATEST_PRICES_SQL,
    streams.stream_daily_prices: streams.DAILY_PRICES_SQL,
    streams.stream_model_errors: streams.DAILY_ERRORS_SQL,
    streams.stream_preprocessor_state: streams.PREPROCESSOR_STATE_SQL,
    streams.stream_crawl_health: streams.CRAWL_HEALTH_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory, small_dir):
    """Return a data directory in which all tables are empty except the model registry tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        is_model_table = name in ("model_versions", "model_slots", "model_nodes")
        write_parquet(
            data_dir, name, read_parquet_rows(small_dir, name) if is_model_table else []
        )
    return str(data_dir)


def run_duckdb_sql(statement: str, data_dir: str):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


@parametrize_queries
def test_query_matches_reference_sql(spark, dirty_dir, query):
    expected = run_duckdb_sql(SQL_BY_QUERY[query], dirty_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, dirty_dir), expected)


@parametrize_queries
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_same_rows(
        query(spark, empty_dir), run_duckdb_sql(SQL_BY_QUERY[query], empty_dir)
    )
