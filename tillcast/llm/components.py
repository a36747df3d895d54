"""Distributed connected components for graphs that need not fit in one task or machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import Store
from tillcast.operators.skew import salted_join


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root `node` of the edges (`a`, `b`) to `root`, its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. The number of rounds is logarithmic in the longest path. Neighbours are pre-aggregated
    to their minimum before the shuffle, and a salted join handles skew from high-degree nodes.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges = store(edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        large_star_df = _add_min_neighbour(_symmetrize_edges(edges)).filter(
            "other > node"
        )
        large_star_df = store(
            large_star_df.selectExpr(
                "other AS node", "least(node, low) AS other"
            ).distinct()
        )
        relinked_node = F.when(F.col("other") == F.col("low"), F.col("node")).otherwise(
            F.col("other")
        )
        small_star_df = _add_min_neighbour(large_star_df).select(
            relinked_node.alias("node"), F.col("low").alias("other")
        )
        edges = store(small_star_df.distinct())
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `low`, the smallest neighbour of `node`, to each edge."""
    min_neighbours_df = edges.groupBy("node").agg(F.min("other").alias("low"))
    return salted_join(edges, min_neighbours_df, "node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats_df = edges_by_node.agg(
        F.min("other").alias("low"), F.count("*").alias("n")
    )
    return node_stats_df.filter("low < node AND n > 1").count() == 0
