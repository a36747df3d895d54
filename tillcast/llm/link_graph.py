"""Personalised PageRank for skewed graphs, where hub nodes may have a large share of all edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import Store
from tillcast.operators.skew import ROWS_PER_SHARE, salted_join


def personalised_page_rank(
    edges: DataFrame,
    seeds: DataFrame,
    store: Store,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return a `score` for each `node` reached from the seeds via distinct `source`, `target` edges.

    Each seed `node` starts with a mass of 1, so scores do not shrink as the graph grows. In each
    iteration, every node splits `damping` times the mass it just received among its targets. A
    node's score is the total mass it received. Iteration stops once every node receives less than
    `tolerance`, which damping guarantees. To mitigate skew, a hub's edges are salted once and its
    mass is replicated for each salt value.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the walk ends only with a damping below 1 and a positive tolerance"
        )
    n_salts = F.ceil(F.col("degree") / ROWS_PER_SHARE)
    out_degrees = store(edges.groupBy("source").agg(F.count("*").alias("degree")))
    salted_edges = store(
        salted_join(edges, out_degrees, "source", "target").select(
            "source", F.pmod(F.xxhash64("target"), n_salts).alias("lane"), "target"
        )
    )
    frontiers = [seeds.select("node", F.lit(1.0).alias("mass"))]
    while (
        len(frontiers) == 1
        or not frontiers[-1].filter(F.col("mass") >= tolerance).isEmpty()
    ):
        source_nodes = (
            frontiers[-1]
            .withColumnRenamed("node", "source")
            .join(out_degrees, "source")
        )
        contributions = source_nodes.select(
            "source",
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
            (damping * F.col("mass") / F.col("degree")).alias("share"),
        )
        by_target = salted_edges.join(contributions, ["source", "lane"]).groupBy(
            F.col("target").alias("node")
        )
        frontiers.append(store(by_target.agg(F.sum("share").alias("mass"))))
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("node")
        .agg(F.sum("mass").alias("score"))
    )
