import logging
import random

import pytest
from pyspark.sql import functions as F

from homeworth.functions import text
from homeworth.operators.cleaning import clean_listings
from homeworth.plans.clean import clean_table
from homeworth.queries.cleaning import approx_distinct_values
from homeworth.reports.data_quality import find_suspect_numbers
from homeworth.runtime.frames import create_small_dataframe
from homeworth.schema import FIELDS
from homeworth.sources.listings import read_clean_listings
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    write_parquet,
    read_parquet_rows,
    table,
)

CLEANING_CASES = {
    "location": {
        "Лозница, Град": "Лозница",
        "\xa0Център\xa0\xa0, Град": "Център",
        ", x": None,
        "a b ": "a b",
    },
    "price": {
        "100 000 €": 100_000,
        "1 234,50 €": 123_450,
        "По договаряне": None,
        "-5": 5,
        "1.#IND": None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0" * 30 + "7": 7,
    },
    "property_type": {
        "Двустаен\xa0апартамент": "Двустаен",
        "  Къща x": "Къща",
        "   ": None,
        "a\u200bb c": "a\u200bb",
    },
    "size": {
        "85 кв.м": 85,
        "1 200 кв.м": 1,
        "85.5": 85,
        "-3": 3,
        "няма": None,
        "007": 7,
        "٣٥ m": None,
        "8٥ 9": None,
    },
    "construction_type": {
        " Тухла ": " Тухла ",
        "N/A": None,
        "none": "none",
        "": None,
        " ": " ",
    },
    "year_built": {
        "2005 г.": 2005,
        "20055": 2005,
        "199": None,
        "в строеж 2026, 2027": 2026,
    },
    "floor_number": {
        "Партер": 0,
        "Партер ": None,
        "3-ти": 3,
        "5-6": 5,
        "ет.-2": -2,
        "сутерен": None,
        "- 1": 1,
    },
}

TEXT_FUNCTION_CASES = {
    "before_first": (
        lambda col: text.before_first(col, ","),
        {"a,b,c": "a", "a": "a", ",a": ""},
    ),
    "strip_unicode": (
        text.strip_unicode,
        {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b", "\u200ba": "\u200ba"},
    ),
    "keep_digits": (text.keep_digits, {"1a 2٣": "12", "a": ""}),
    "first_token": (
        text.first_token,
        {**{f"{space}a{space}b": "a" for space in text.WHITE_SPACE}, "": None},
    ),
    "first_match": (
        lambda col: text.first_match(col, "[0-9]+"),
        {"a12b3": "12", "a": ""},
    ),
    "map_exact": (
        lambda col: text.map_exact(col, "a", "b"),
        {"a": "b", "aa": "aa", "A": "A"},
    ),
    "to_bigint_or_null": (text.to_bigint_or_null, {"-7": -7, "": None, "9" * 19: None}),
    "null_if_missing": (
        text.null_if_missing,
        {**dict.fromkeys(text.MISSING_TOKENS), "NA ": "NA "},
    ),
}


@pytest.mark.parametrize("name", TEXT_FUNCTION_CASES)
def test_text_functions(spark, name):
    function, cases = TEXT_FUNCTION_CASES[name]
    input_df = create_small_dataframe(
        spark, [(value,) for value in (*cases, None)], "cell string"
    )
    assert dict(input_df.select("cell", function(F.col("cell"))).collect()) == {
        **cases,
        None: None,
    }


@pytest.mark.parametrize("field", CLEANING_CASES)
def test_cleans_known_values(spark, field):
    raw_df = table(
        spark, "raw_listings", [{field: value} for value in CLEANING_CASES[field]]
    ).withColumn("raw", F.col(field))
    assert (
        dict(clean_listings(raw_df).select("raw", field).collect())
        == CLEANING_CASES[field]
    )


def test_cleaning_fuzzed_text_matches_python_reference(spark):
    # The values are synthetic and deliberately malformed.
    fragments = [
        *"0123456789-,. \n\xa0\x1f\x85\u2003\u200b٣५𝟗²аЯ😀",
        "Партер",
        "N/A",
        "2005",
        "99999999999",
    ]
    rng = random.Random(1)
    raw_rows = [
        {
            "row_id": row_id,
            **{
                field: "".join(rng.choices(fragments, k=rng.randrange(7)))
                for field in FIELDS
            },
        }
        for row_id in range(5_000)
    ]
    cleaned_df = clean_listings(table(spark, "raw_listings", raw_rows)).select(
        "row_id", *FIELDS
    )
    assert_same_rows(cleaned_df, map(brute_force.clean, raw_rows))


def test_job_overwrites_output_and_csv_export_preserves_types(spark, tmp_path, caplog):
    raw_rows = [
        {"row_id": 1, "price": "5 €", "floor_type": ' a "b",\r\nc\\ '},
        {"row_id": 2, "location": "Център, Град"},
    ]
    clean_path = str(tmp_path / "new" / "clean")
    csv_path = str(tmp_path / "csv")
    clean_table(
        spark,
        write_parquet(tmp_path / "old", "raw_listings", [{"row_id": 9}]),
        clean_path,
        csv_path,
    )
    with caplog.at_level(logging.INFO, "homeworth"):
        output_df = clean_table(
            spark,
            write_parquet(tmp_path / "raw", "raw_listings", raw_rows),
            clean_path,
            csv_path,
        )
    assert "price bigint" in caplog.text
    assert_same_rows(
        output_df.select("row_id", *FIELDS), map(brute_force.clean, raw_rows)
    )
    csv_df = read_clean_listings(spark, csv_path)
    assert csv_df.dtypes == output_df.dtypes
    assert_same_rows(csv_df, output_df)


def test_job_logs_and_raises_on_missing_columns(spark, tmp_path, caplog):
    with pytest.raises(ValueError, match="Missing columns: price"):
        clean_table(
            spark,
            write_parquet(tmp_path, "price_requests", []),
            str(tmp_path / "clean"),
        )
    assert "clean_table failed" in caplog.text


def test_job_refuses_to_overwrite_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        clean_table(spark, write_parquet(tmp_path, "raw_listings", []), str(tmp_path))


def test_flags_suspect_numbers(spark):
    cases = {
        ("price", "1\xa0234 500 €"): set(),
        ("price", "1 234,50 €"): {"price_decimals"},
        ("price", "1.234 EUR"): set(),
        ("price", "1  234 eur"): {"price_several_numbers", "price_not_euro"},
        ("price", "5 €\n6 €"): {"price_several_numbers"},
        ("size", "ок. 1\xa0200"): {"size_thousands"},
        ("size", "85, 1 200"): set(),
        ("size", "1 2000"): set(),
        ("year_built", "12 20055"): {"year_too_long"},
        ("year_built", "2005 20055"): set(),
    }
    raw_df = table(
        spark,
        "raw_listings",
        [
            {"row_id": row_id, field: value}
            for row_id, (field, value) in enumerate(cases)
        ],
    )
    expected = [
        {"row_id": row_id, "reason": reason, "raw_value": value}
        for row_id, ((_, value), reasons) in enumerate(cases.items())
        for reason in reasons
    ]
    assert_same_rows(find_suspect_numbers(raw_df), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, dirty_dir):
    raw_rows = read_parquet_rows(dirty_dir, "raw_listings")
    rows_by_metric = {
        "raw_distinct": raw_rows,
        "clean_distinct": list(map(brute_force.clean, raw_rows)),
    }
    field_stats = collect_rows(approx_distinct_values(spark, dirty_dir))
    assert [stats["field"] for stats in field_stats] == list(FIELDS)
    for stats in field_stats:
        assert stats["raw_values"] == sum(
            row[stats["field"]] is not None for row in raw_rows
        )
        for metric, rows in rows_by_metric.items():
            assert stats[metric] == pytest.approx(
                len({row[stats["field"]] for row in rows} - {None}), rel=0.05, abs=2
            )


def test_empty_input_has_zero_distinct_counts(spark, tmp_path):
    write_parquet(tmp_path, "raw_listings", [])
    assert [
        row[1:] for row in approx_distinct_values(spark, str(tmp_path)).collect()
    ] == [(0, 0, 0)] * len(FIELDS)
