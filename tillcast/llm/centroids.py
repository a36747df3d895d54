"""K-means clustering of embeddings. Integer arithmetic makes results independent of partitioning."""

from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import scratch_tables
from tillcast.llm.va_file import CELL_BITS, VaFile
from tillcast.sources.tables import load_settings, create_small_df
from tillcast.sources.workspace import checkpoint_reliably

N_CLUSTERS = 40
ITERATIONS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2

# Every task holds a lookup table with one interval per dimension, cell and centroid.
MAX_TABLE_INTERVALS = 1 << 24

ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
CENTROIDS_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class ClusteringResult(NamedTuple):
    """Per-vector `cluster` and squared `distance`; per-cluster `centroid`, `size` and `inertia`."""

    assignments: DataFrame
    centroids: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
    cell_bits: int = CELL_BITS,
) -> ClusteringResult:
    """Cluster (`vec_id`, `embedding`) rows using Lloyd's algorithm over a VA-file.

    Each component x is quantized to floor(`scale` * x). The initial centroids are the vectors with
    the lowest SHA-256 of `<seed>:<vec_id>`, in hash order. Each iteration assigns every vector to
    its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floor
    of its cluster's mean. Empty clusters keep their centroid. A final assignment pass follows.
    `cell_bits` affects performance only.

    Vectors are never shuffled. Assignment uses their VA-file cells, and a full vector is needed
    only if its distance intervals overlap or it changes cluster. Only deltas to the cluster sums
    are collected to the driver.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Values large enough to overflow a 64-bit distance raise an error. Duplicate rows all
    count. During initialization, null ids sort last and duplicate ids are ordered by vector. Fewer
    vectors than `n_clusters` yield fewer clusters, and empty input yields none. Other columns are
    dropped.
    """
    if min(n_clusters, dimensions) < 1 or iterations < 0:
        raise ValueError(
            "n_clusters and dimensions must be positive, and iterations not negative"
        )
    if n_clusters > _max_clusters(dimensions, cell_bits):
        raise ValueError(
            "the lookup table would be too large; take fewer clusters or cell_bits"
        )
    spark = embeddings.sparkSession
    vectors_df = quantize_embeddings(embeddings, dimensions, scale)
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        vectors_df.orderBy(sample_hash.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .collect()
    )
    if not initial_rows:
        return ClusteringResult(
            create_small_df(spark, [], ASSIGNMENTS_SCHEMA),
            create_small_df(spark, [], CENTROIDS_SCHEMA),
        )

    with scratch_tables(spark) as store:
        va_file = VaFile(vectors_df, store, cell_bits)
        centroids = _run_lloyd_iterations(
            va_file,
            np.array([row.vector for row in initial_rows], np.int64),
            iterations,
        )
        assignments_df = _compute_assignments(va_file, centroids)

    cluster_stats = (
        assignments_df.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    cluster_stats = {
        cluster: {"size": size, "inertia": inertia}
        for cluster, size, inertia in cluster_stats
    }
    empty_stats = {"size": 0, "inertia": 0}
    rows = [
        row | cluster_stats.get(row["cluster"], empty_stats)
        for row in _to_centroid_rows(centroids)
    ]
    return ClusteringResult(
        assignments_df, create_small_df(spark, rows, CENTROIDS_SCHEMA)
    )


def assign_to_clusters(
    embeddings: DataFrame,
    centroids: DataFrame,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Assign new embeddings to existing `centroids` without updating the centroids.

    Returns the exact nearest `cluster` and squared `distance` for each `vec_id`, even for vectors
    far from the training data. `dimensions` and `scale` must match those used for clustering.
    Ties, invalid embeddings, duplicate rows and other columns are handled as in
    `cluster_embeddings`. Empty input returns an empty DataFrame, while vectors with no centroids
    raise an error.
    """
    spark = embeddings.sparkSession
    vectors_df = quantize_embeddings(embeddings, dimensions, scale)
    if vectors_df.isEmpty():
        return create_small_df(spark, [], ASSIGNMENTS_SCHEMA)
    centroid_table = centroids.select("cluster", "centroid")
    centroid_table = load_settings(
        centroid_table, "centroids", _max_clusters(dimensions, cell_bits)
    )
    cluster_ids, centroid_vectors = (
        centroid_table.sort_by("cluster").to_pydict().values()
    )
    if cluster_ids != list(range(len(cluster_ids))) or {
        len(vector or ()) for vector in centroid_vectors
    } != {dimensions}:
        raise ValueError(
            f"centroids must be numbered from 0 and have {dimensions} components"
        )
    with scratch_tables(spark) as store:
        return _compute_assignments(
            VaFile(vectors_df, store, cell_bits), np.array(centroid_vectors, np.int64)
        )


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return `vec_id` and a scaled integer `vector` for each finite embedding of correct length."""
    # Distances and lookup bounds stay below 12 * dimensions * limit ** 2.
    limit = isqrt(2**63 // (12 * dimensions))
    overflow_error = F.raise_error(
        F.lit(f"a scaled component exceeds {limit}; take a smaller scale")
    )
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(
        components,
        lambda x: F.when(F.abs(scale * x) < limit, F.floor(scale * x)).otherwise(
            overflow_error
        ),
    )
    return embeddings.filter((F.size(components) == dimensions) & is_finite).select(
        F.col("vec_id").cast("bigint"), vector.cast("array<int>").alias("vector")
    )


def _max_clusters(dimensions: int, cell_bits: int) -> int:
    return MAX_TABLE_INTERVALS // (dimensions << cell_bits)


def _to_centroid_rows(centroids: np.ndarray) -> list[dict]:
    return [
        {"cluster": i, "centroid": centroid}
        for i, centroid in enumerate(centroids.tolist())
    ]


def _compute_assignments(va_file: VaFile, centroids: np.ndarray) -> DataFrame:
    """Compute each vector's nearest centroid and distance, checkpointed to outlive the VA-file."""
    centroids_df = F.broadcast(
        create_small_df(
            va_file.rows.sparkSession, _to_centroid_rows(centroids), CENTROIDS_SCHEMA
        )
    )
    assigned_df = _add_nearest_centroid(
        va_file, va_file.rows, centroids, "cluster"
    ).join(centroids_df, "cluster", "left")
    squared_diffs_sql = "zip_with(vector, centroid, (x, c) -> (x - c) * (x - c))"
    distance_sql = f"aggregate({squared_diffs_sql}, 0L, (total, square) -> total + square) AS distance"
    return checkpoint_reliably(
        assigned_df.selectExpr("vec_id", "cluster", distance_sql)
    )


def _run_lloyd_iterations(
    va_file: VaFile, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Return the centroids after up to `iterations` updates. The last `sums` column holds counts."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    prev_centroids = None
    for _ in range(iterations):
        for cluster, dim, delta in _changes(
            va_file, prev_centroids, centroids
        ).collect():
            sums[cluster, dim] += delta
        sizes = sums[:, -1:]
        prev_centroids = centroids
        centroids = np.where(sizes, sums[:, :-1] // sizes.clip(1), centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _changes(
    va_file: VaFile, prev_centroids: np.ndarray | None, centroids: np.ndarray
) -> DataFrame:
    """Compute the per-dimension deltas to the cluster sums from vectors that change cluster.

    The previous assignment is recomputed, which is cheaper than storing it for every vector.
    """
    assigned_df = _add_nearest_centroid(va_file, va_file.rows, centroids, "joins")
    if prev_centroids is None:
        moves_df = assigned_df.selectExpr("vector", "joins AS cluster", "1 AS sign")
    else:
        signed_moves_sql = "array(named_struct('cluster', joins, 'sign', 1), (leaves AS cluster, -1 AS sign))"
        assigned_df = _add_nearest_centroid(
            va_file, assigned_df, prev_centroids, "leaves"
        )
        moves_df = assigned_df.selectExpr(
            "vector", f"inline(IF(joins = leaves, NULL, {signed_moves_sql}))"
        )
    terms_df = moves_df.selectExpr(
        "cluster", "sign", "posexplode(array_append(vector, 1)) AS (place, x)"
    )
    return terms_df.groupBy("cluster", "place").agg(F.sum(F.col("sign") * F.col("x")))


def _add_nearest_centroid(
    va_file: VaFile, df: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    candidates_df = df.withColumn("candidates", va_file.candidates(centroids))
    return candidates_df.withColumn(
        output_col, va_file.nearest(centroids, "candidates")
    ).drop("candidates")
