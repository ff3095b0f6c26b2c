"""Field names and the declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

FIELDS = (
    "location",
    "price",
    "property_type",
    "size",
    "construction_type",
    "year_built",
    "floor_number",
    "floor_type",
)

# Model inputs, in the order in which they appear in a feature vector.
CATEGORICAL_FEATURES = ("location", "property_type", "construction_type", "floor_type")
NUMERIC_FEATURES = ("size", "floor_number", "year_built")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

NUMERIC_FIELDS = (*NUMERIC_FEATURES, "price")
UNKNOWN = "Unknown"

# Listings have no natural key, so a row is identified by its position in the source.
CARD_KEY = ("page_id", "layout", "card_number")
ROW_KEYS = (("listing_id",), ("row_id",), CARD_KEY, ("file_name", "record_number"))

RAW_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
CLEAN_FIELDS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in NUMERIC_FIELDS else 'string'}" for name in FIELDS
)
PARAMS_TYPE = "array<struct<name: string, value: string>>"

_FETCH_SCHEMA = "page_id bigint, crawl_id bigint, url string, fetched_at timestamp, http_status int, html string"

TABLE_SCHEMAS = {
    "crawls": "crawl_id bigint, started_at timestamp, base_url string, region_id string, location_ids string",
    "result_pages": _FETCH_SCHEMA,
    "damaged_pages": _FETCH_SCHEMA,
    "feed_files": "file_id bigint, file_name string, written_at timestamp, content string",
    "raw_listings": f"row_id bigint, crawl_id bigint, scraped_at timestamp, {RAW_FIELDS_SCHEMA}",
    "typed_listings": f"listing_id bigint, scraped_at timestamp, {CLEAN_FIELDS_SCHEMA}",
    "price_requests": (
        "request_id bigint, requested_at timestamp, location string, property_type string, size bigint, "
        "construction_type string, year_built bigint, floor_number bigint, floor_type string"
    ),
    "model_runs": (
        "run_id bigint, comparison_id bigint, model_name string, model_order int, status string, "
        f"started_at timestamp, ended_at timestamp, params {PARAMS_TYPE}"
    ),
    "holdout_predictions": "run_id bigint, listing_id bigint, logged_at timestamp, actual double, predicted double",
    "model_versions": "model_version bigint, model_name string, registered_at timestamp, intercept double",
    "model_slots": (
        "model_version bigint, slot int, feature string, category string, "
        "fill_value double, mean double, scale double, weight double"
    ),
    "model_nodes": "model_version bigint, tree int, node int, slot int, threshold double, leaf_value double",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"Missing columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )


def get_row_key(df: DataFrame) -> tuple[str, ...]:
    """Return the key columns that identify a row of a listing table."""
    for key in ROW_KEYS:
        if set(key) <= set(df.columns):
            return key
    raise ValueError(f"The listings need one of these keys: {ROW_KEYS}")
