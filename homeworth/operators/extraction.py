"""Extract raw listings from stored result pages. Every step operates on a single page, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.cards import page_cards
from homeworth.functions.layouts import LAYOUTS, Layout
from homeworth.functions.markup import extract_link_href
from homeworth.functions.text import null_if_empty, strip_unicode
from homeworth.functions.urls import resolve_url
from homeworth.runtime.frames import ensure_parallelism
from homeworth.schema import FIELDS


def fetch_succeeded() -> Column:
    """Return whether a fetch got a 2xx status, or null if it timed out."""
    return F.col("http_status").between(200, 299)


def extract_cards(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("page_id",),
    layouts: Sequence[Layout] = LAYOUTS,
    tolerant: bool = False,
) -> DataFrame:
    """Return one row per card of each successful fetch: ``keep_columns``, layout, card number and the eight fields.

    Fields are trimmed, and missing ones are ``''``. Listings are not deduplicated: one shown twice yields two rows.

    ``tolerant`` parsing stops a misplaced end tag from closing a card, and adds ``damage``: null for a well-formed
    page, otherwise a list drawn from ``cut_inside_tag``, ``misnested_tags``, ``stray_end_tag`` and ``unclosed_tags``.
    """
    cards = (
        ensure_parallelism(pages.where(fetch_succeeded()).select(*keep_columns, "html"))
        .select(*keep_columns, F.inline(page_cards(F.col("html"), layouts, tolerant)))
        .withColumns(
            {name: strip_unicode(F.coalesce(name, F.lit(""))) for name in FIELDS}
        )
    )
    return (
        cards.withColumn("damage", null_if_empty(F.col("damage")))
        if tolerant
        else cards.drop("damage")
    )


def salvage_cards(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("page_id",),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Extract cards from only the pages with malformed HTML, using tolerant parsing."""
    return extract_cards(pages, keep_columns, layouts, tolerant=True).where(
        F.col("damage").isNotNull()
    )


def extract_next_links(
    pages: DataFrame, keep_columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return ``keep_columns``, ``url`` and the absolute ``next_url`` (null if absent) for each successful fetch."""
    link = null_if_empty(strip_unicode(extract_link_href(F.col("html"), "next")))
    return (
        ensure_parallelism(
            pages.where(fetch_succeeded()).select(*keep_columns, "url", "html")
        )
        .select(*keep_columns, "url", link.alias("link"))
        .select(
            *keep_columns,
            "url",
            resolve_url(F.col("url"), F.col("link")).alias("next_url")
        )
    )
