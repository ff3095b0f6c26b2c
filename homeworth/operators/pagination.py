"""Replay crawls from stored pages by following next-page links from the start URL. Nothing is fetched."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.functions.layouts import LAYOUTS, Layout
from homeworth.functions.urls import is_on_site
from homeworth.operators.extraction import extract_cards, extract_next_links
from homeworth.operators.joins import lookup_join
from homeworth.operators.ranking import add_row_numbers_by_group
from homeworth.runtime.scratch import checkpoint_dataframe, materialise
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import FIELDS

register_module_by_value(__name__)

# Crawls with up to this many URLs are collected into one row and traversed in a UDF; larger ones use iterative joins.
SHORT_CRAWL_PAGES = 50_000


def build_start_url() -> Column:
    """Build the start URL of a search from the crawl's settings."""
    return F.concat(
        "base_url",
        F.lit("?region_id="),
        "region_id",
        F.lit("&location_ids="),
        "location_ids",
    )


def follow_links(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages each crawl visited: ``crawl_id``, ``step``, ``page_id`` and ``url``.

    Each URL resolves to its earliest successful fetch in the crawl. A chain can be any length; it ends at
    a page without a next link, or at a link that is off-site, was never fetched or was already visited.
    """
    graph = _build_link_graph(crawls, pages)
    long_crawls = (
        graph.groupBy("crawl_id")
        .count()
        .where(F.col("count") > SHORT_CRAWL_PAGES)
        .select("crawl_id")
    )
    if long_crawls.isEmpty():
        steps = _traverse_per_crawl(graph)
    else:
        long_crawls = checkpoint_dataframe(long_crawls)
        steps = _traverse_per_crawl(
            lookup_join(graph, long_crawls, ["crawl_id"], "left_anti")
        ).unionByName(
            _traverse_by_pointer_jumping(
                lookup_join(graph, long_crawls, ["crawl_id"], "left_semi")
            )
        )
    return steps.join(graph, "page_id").select("crawl_id", "step", "page_id", "url")


def build_crawl_feeds(
    crawls: DataFrame, pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the cards of visited pages, numbered within each crawl by step, layout and position on the page."""
    # Extract cards before the join: a few unvisited pages are parsed unnecessarily, but the HTML is never shuffled.
    cards = extract_cards(pages, layouts=layouts).join(
        follow_links(crawls, pages).drop("url"), "page_id"
    )
    layout_order = F.array_position(
        F.lit([layout.name for layout in layouts]), F.col("layout")
    )
    numbered_cards = add_row_numbers_by_group(
        cards, ["crawl_id"], ["step", layout_order, "card_number"], "item_number"
    )
    return numbered_cards.select(
        "crawl_id", "item_number", "page_id", "layout", *FIELDS
    )


def _build_link_graph(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Build and checkpoint one row per crawl and URL: the page, a start flag, and the next page on the same site."""
    first_fetches = checkpoint_dataframe(
        extract_next_links(pages, ["crawl_id", "page_id", "fetched_at"])
        .groupBy("crawl_id", "url")
        .agg(F.min(F.struct("fetched_at", "page_id", "next_url")).alias("first"))
        .select("crawl_id", "url", "first.page_id", "first.next_url")
    )
    nodes = lookup_join(
        first_fetches,
        crawls.select("crawl_id", build_start_url().alias("start")),
        ["crawl_id"],
        "inner",
    ).select(
        "crawl_id",
        "url",
        "page_id",
        F.when(is_on_site(F.col("next_url"), F.col("start")), F.col("next_url")).alias(
            "next_url"
        ),
        (F.col("url") == F.col("start")).alias("is_start"),
    )
    targets = first_fetches.selectExpr(
        "crawl_id", "url AS next_url", "page_id AS next_page_id"
    )
    return checkpoint_dataframe(
        nodes.join(targets, ["crawl_id", "next_url"], "left").drop("next_url")
    )


def _traverse_per_crawl(graph: DataFrame) -> DataFrame:
    link = F.struct("page_id", "next_page_id", "is_start")
    links = graph.groupBy("crawl_id").agg(F.collect_list(link).alias("links"))
    visits = links.select(
        F.posexplode(F.arrow_udf(_build_page_chains, "array<bigint>")("links")).alias(
            "index", "page_id"
        )
    )
    return visits.select("page_id", (F.col("index") + 1).alias("step"))


def _build_page_chains(crawls: pa.Array) -> pa.Array:
    def build_chain(links: list[dict]) -> list[int]:
        unvisited = {link["page_id"]: link["next_page_id"] for link in links}
        visited = []
        page_id = next((link["page_id"] for link in links if link["is_start"]), None)
        while page_id in unvisited:
            visited.append(page_id)
            page_id = unvisited.pop(page_id)
        return visited

    return pa.array(
        [build_chain(links.as_py()) for links in crawls], pa.list_(pa.int64())
    )


def _traverse_by_pointer_jumping(graph: DataFrame) -> DataFrame:
    """Traverse by pointer jumping: each iteration doubles both the visited prefix of every chain and the jump length.

    Intermediate results are materialised as tables. A checkpoint would retain Spark's size estimate, which each
    iteration squares.
    """
    visited = materialise(
        graph.where("is_start").select("page_id", F.lit(1).alias("step"))
    )
    jumps = materialise(
        graph.where(F.col("next_page_id").isNotNull()).select("page_id", "next_page_id")
    )
    jump_length = 1
    while not visited.where(F.col("step") == jump_length).isEmpty():
        next_visits = visited.join(jumps, "page_id").select(
            "next_page_id", F.col("step") + jump_length
        )
        visited = materialise(
            visited.union(next_visits)
            .groupBy("page_id")
            .agg(F.min("step").alias("step"))
        )
        next_jumps = jumps.select(F.col("page_id").alias("via"), "next_page_id")
        jumps = materialise(
            lookup_join(
                jumps.toDF("page_id", "via"), next_jumps, ["via"], "inner"
            ).drop("via")
        )
        jump_length *= 2
    return visited
