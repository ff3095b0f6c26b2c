"""Helpers for building small test tables and comparing results."""

import datetime
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeworth.schema import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def timestamp_at_day(days: float) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(days=days)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(spark, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_parquet(
    output_dir, table_name: str, rows: Iterable[dict], file_name: str | None = None
) -> str:
    """Write rows of an input table to a single Parquet file and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = str(output_dir / f"{file_name or table_name}.parquet")
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring row and column order. Floats are compared within `tolerance`."""
    actual, expected = (
        sorted(map(_normalize_row, collect_rows(result)), key=_row_sort_key)
        for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        floats_within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row.get(name) is not None
            and math.isclose(
                value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
            )
        }
        assert {**actual_row, **floats_within_tolerance} == expected_row


def generate_listings(count: int, seed: int = 0) -> list[dict]:
    """Generate synthetic cleaned listings priced by size, district and property type, with some nulls and outliers."""
    rng = np.random.default_rng(seed)
    unit_price_by_district = {
        "Център": 2500,
        "център": 2400,
        "Лозница": 1700,
        "Zaton": 900,
        "😀": 1200,
        "ﬁ": 1300,
        "": 1500,
    }

    def make_listing(listing_id: int) -> dict:
        location = str(rng.choice(list(unit_price_by_district)))
        property_type = str(rng.choice(["Двустаен", "Къща", "Ателие"]))
        size = int(rng.integers(25, 200))
        price = int(
            size * unit_price_by_district[location]
            + 30_000 * (property_type == "Къща")
            + rng.normal(0, 5_000)
        )
        fields = {
            "location": location,
            "price": int(rng.choice([price, 1, 10**18], p=[0.98, 0.01, 0.01])),
            "property_type": property_type,
            "size": size,
            "construction_type": str(rng.choice(["Тухла", "Панел", "Unknown"])),
            "year_built": int(rng.integers(1950, 2026)),
            "floor_number": int(rng.integers(-1, 12)),
            "floor_type": (
                f"рядък {listing_id}" if listing_id % 40 == 0 else "Непоследен"
            ),
        }
        fields_with_nulls = {
            name: value if rng.random() > 0.05 else None
            for name, value in fields.items()
        }
        return {
            "listing_id": listing_id,
            "scraped_at": timestamp_at_day(int(rng.integers(0, 120))),
            **fields_with_nulls,
        }

    return [make_listing(listing_id) for listing_id in range(count)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_row(row: dict) -> dict:
    return {
        name: (
            value.replace(tzinfo=value.tzinfo or datetime.UTC)
            .astimezone(datetime.UTC)
            .isoformat()
            if isinstance(value, datetime.datetime)
            else value
        )
        for name, value in sorted(row.items())
    }


def _row_sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]
