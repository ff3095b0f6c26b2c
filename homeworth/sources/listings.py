"""Read listing tables stored as Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.operators.feed_records import accepted_records, parse_feed_records
from homeworth.schema import FIELDS, NUMERIC_FIELDS, require_columns
from homeworth.sources.csv_tables import read_csv
from homeworth.sources.feeds import read_feed_files
from homeworth.sources.files import Location
from homeworth.sources.tables import SCHEMA_FILE


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from Parquet, a CSV table written by this library, or any CSV files with the eight listing fields.

    Rows from external CSV files are identified by file name and record number.
    """
    location = Location(spark, path)
    if (first_file := location.first_file()) is None:
        raise FileNotFoundError(f"There are no listings at {path}")
    if not first_file.path.lower().endswith(".csv"):
        listings_df = spark.read.parquet(path)
    elif not location.is_file() and (location / SCHEMA_FILE).exists():
        listings_df = read_csv(spark, path)
    else:
        listings_df = accepted_records(
            parse_feed_records(read_feed_files(spark, path))
        ).drop("file_id")
    require_columns(listings_df, FIELDS)
    return listings_df


def read_clean_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned listings from Parquet or CSV, casting numeric fields stored as strings back to bigint."""
    listings_df = read_raw_listings(spark, path)
    columns_to_cast = [
        name
        for name, dtype in listings_df.dtypes
        if name in NUMERIC_FIELDS and dtype == "string"
    ]
    return listings_df.withColumns(
        {name: F.col(name).try_cast("bigint") for name in columns_to_cast}
    )
