"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never collected:
each node's minimum neighbour is aggregated and joined back to the edges in a way that lets Spark split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm.skew import hide_partitioning, with_group_aggregates
from homeworth.runtime.scratch import materialise


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``pairs`` has two columns of the same orderable type. Edge direction, self-loops, duplicate edges and edges with a
    null endpoint are ignored.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    edges = pairs.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.where(
        (F.col("least") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(hide_partitioning(min_neighbours), "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, "node", F.min("root").alias("least"))
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()
