"""Jobs that ingest, validate and clean raw listings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.cleaning import clean_listings, without_missing_tokens
from homeworth.operators.feed_records import (
    accepted_records,
    parse_feed_records,
    build_file_report,
    rejected_records,
    materialise_by_validity,
)
from homeworth.operators.joins import lookup_join
from homeworth.plans.logged import logged, log_column_types
from homeworth.runtime.frames import ensure_parallelism
from homeworth.runtime.tasks import run_concurrently
from homeworth.sources.csv_tables import write_csv
from homeworth.sources.feeds import FILE_COLUMNS, empty_feed_files, read_feed_files
from homeworth.sources.files import require_disjoint_paths
from homeworth.sources.listings import read_raw_listings
from homeworth.sources.tables import overwrite_table


@logged
def clean_table(
    spark: SparkSession, raw_path: str, clean_path: str, csv_path: str | None = None
) -> DataFrame:
    """Clean the raw listings and overwrite the clean table, optionally exporting it as CSV."""
    require_disjoint_paths(spark, raw_path, clean_path, csv_path or clean_path)
    clean_df = overwrite_table(
        clean_listings(ensure_parallelism(read_raw_listings(spark, raw_path))),
        clean_path,
    )
    return _publish_csv(clean_df, csv_path)


@logged
def load_feeds(
    spark: SparkSession, folder: str, raw_path: str, rejects_path: str
) -> DataFrame:
    """Overwrite the raw table from a folder of CSV feeds, quarantining invalid records in ``rejects_path``."""
    return _ingest_feed_files(
        spark, folder, raw_path, rejects_path, without_missing_tokens
    )


@logged
def clean_feeds(
    spark: SparkSession,
    folder: str,
    clean_path: str,
    rejects_path: str,
    csv_path: str | None = None,
) -> DataFrame:
    """Load a folder of CSV feeds directly into the clean table, quarantining invalid records in ``rejects_path``."""
    require_disjoint_paths(spark, folder, csv_path or clean_path)
    return _publish_csv(
        _ingest_feed_files(spark, folder, clean_path, rejects_path, clean_listings),
        csv_path,
    )


@logged
def validate_feeds(
    files: DataFrame, report_path: str, set_aside_path: str
) -> DataFrame:
    """Write a validation report with one row per feed file, and quarantine a copy of the invalid files."""
    report_df = overwrite_table(
        build_file_report(parse_feed_records(files)), report_path
    )
    # A struct makes the join key null-safe, so files without an ID also match.
    file_key = F.struct(*FILE_COLUMNS).alias("file")
    invalid_df = report_df.where(F.col("verdict") != "ok").select(
        file_key, "verdict", "missing_columns"
    )
    overwrite_table(
        lookup_join(files.select("*", file_key), invalid_df, ["file"], "inner").drop(
            "file"
        ),
        set_aside_path,
    )
    return report_df


def validate_folder(
    spark: SparkSession, folder: str, report_path: str, set_aside_path: str
) -> DataFrame:
    """Validate a folder of CSV feeds: write a per-file report and quarantine a copy of the invalid files."""
    require_disjoint_paths(spark, folder, report_path, set_aside_path)
    return validate_feeds(
        _read_all_feed_files(spark, folder), report_path, set_aside_path
    )


def _read_all_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_files(spark, folder).unionByName(empty_feed_files(spark, folder))


def _ingest_feed_files(
    spark: SparkSession,
    folder: str,
    table_path: str,
    rejects_path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    require_disjoint_paths(spark, folder, table_path, rejects_path)
    records_df = materialise_by_validity(
        parse_feed_records(_read_all_feed_files(spark, folder))
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(transform(accepted_records(records_df)), table_path),
        lambda: overwrite_table(rejected_records(records_df), rejects_path),
    )
    return output_df


def _publish_csv(clean_df: DataFrame, csv_path: str | None) -> DataFrame:
    if csv_path:
        write_csv(clean_df, csv_path)
    log_column_types(clean_df)
    return clean_df
