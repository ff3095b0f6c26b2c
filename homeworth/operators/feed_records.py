"""Parse and validate feed file records, producing raw listings, rejected records and a per-file report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.csv_text import split_cells, unquoted
from homeworth.runtime.frames import add_columns_without_inlining
from homeworth.runtime.scratch import scratch_path
from homeworth.schema import FIELDS
from homeworth.sources.feeds import FILE_COLUMNS, split_records
from homeworth.sources.tables import overwrite_table


def parse_feed_records(files: DataFrame) -> DataFrame:
    """Split feed files into records, each with its ``cells`` and the column ``names`` from its file's header.

    Adds the file's ``verdict`` and ``missing_columns``, and a rejection ``reason`` for an invalid file or record.
    """
    missing_fields_sql = ", ".join(
        f"if(array_contains(names, '{field}'), NULL, '{field}')" for field in FIELDS
    )
    verdict_sql = "CASE WHEN names IS NULL THEN 'empty' WHEN missing_columns != '' THEN 'bad_header' ELSE 'ok' END"
    reason_sql = "CASE WHEN verdict != 'ok' THEN verdict WHEN size(cells) > size(names) THEN 'long_record' END"
    return (
        add_columns_without_inlining(
            split_records(files),
            cells=split_cells(F.col("record")),
            missing_columns=F.expr(f"concat_ws(',', {missing_fields_sql})"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
        .withColumn("reason", F.expr(reason_sql))
    )


def materialise_by_validity(records: DataFrame) -> DataFrame:
    """Parse the records once and store valid and rejected ones separately, for jobs that need both."""
    parsed_df = _add_fields_column(records).selectExpr(
        *FILE_COLUMNS,
        "record_number",
        "if(reason IS NULL, fields, NULL) AS fields",
        "if(reason IS NULL, NULL, record) AS record",
        "reason",
    )
    return overwrite_table(
        parsed_df, scratch_path(records.sparkSession, "records"), "reason"
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return valid records as raw listings, mapping columns by header name. Short records are padded with nulls."""
    valid_df = records.where("record_number > 0 AND reason IS NULL")
    field_exprs = [f"fields[{index}] AS {field}" for index, field in enumerate(FIELDS)]
    mapped_df = (
        valid_df if "fields" in valid_df.columns else _add_fields_column(valid_df)
    )
    return mapped_df.selectExpr(*FILE_COLUMNS, "record_number", *field_exprs)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records verbatim, with the reason: ``empty``, ``bad_header`` (whole files) or ``long_record``."""
    return records.where("reason IS NOT NULL").select(
        *FILE_COLUMNS, "record_number", "reason", "record"
    )


def build_file_report(records: DataFrame) -> DataFrame:
    """Report each file's verdict, missing header columns, and counts of total, short and long records."""
    return records.groupBy(*FILE_COLUMNS, "verdict", "missing_columns").agg(
        F.expr("count_if(record_number > 0) AS record_count"),
        F.expr("count_if(size(cells) < size(names)) AS short_records"),
        F.expr("count_if(size(cells) > size(names)) AS long_records"),
    )


def _add_fields_column(records: DataFrame) -> DataFrame:
    def get_cell(field: Column) -> Column:
        return F.get("cells", F.array_position("names", field).cast("int") - 1)

    # One expression per field, combined with cleaning, would make codegen exceed the JVM's method size limit.
    return records.withColumn(
        "fields", F.transform(F.transform(F.lit(list(FIELDS)), get_cell), unquoted)
    )
