"""Helpers for deduplicating, joining and filtering documents by ``doc_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import checkpoint_dataframe, materialise


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping the row with the longest text. Rows with a null id are dropped.

    Duplicates are detected from the id column alone. Only their rows are shuffled, and only once regardless of how
    often the result is read, so a single duplicate does not trigger a shuffle of the whole corpus.
    """
    rows = documents.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        rows.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = materialise(duplicate_ids)
    sort_key = F.struct(F.length(text_or_empty("row.text")), F.md5(F.to_json("row")))
    deduped = (
        beside(rows, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return exclude_ids(rows, duplicate_ids).union(
        checkpoint_dataframe(deduped.select("row.*"))
    )


def unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def beside(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised table with one row per ``doc_id``.

    The document's columns are nested in a ``row`` struct to avoid column name collisions.
    """
    nested = documents.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(nested, lookup_df, ["doc_id"], how, spread_by=["doc_id"])


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the materialised table ``ids``."""
    return beside(documents, ids.select("doc_id"), "left_anti").select("row.*")
