"""Compare VA-file k-means with a naive Lloyd's algorithm. Test vectors are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.made_up import table, add_conflicting_columns
from tillcast.llm.centroids import (
    assign_to_clusters,
    cluster_embeddings,
    quantize_embeddings,
)
from tillcast.llm.jobs import embedding_clusters
from tillcast.llm.tables import SCHEMAS, read_table, scratch_tables
from tillcast.llm.va_file import VaFile


def embeddings(spark, vectors, ids=None):
    return table(spark, SCHEMAS["embeddings"], zip(ids or range(len(vectors)), vectors))


def make_blobs(n: int, dimensions: int, noise: float) -> list[list[float]]:
    rng = np.random.default_rng(n)
    centres = rng.normal(0, 0.3, (5, dimensions))
    return (centres[np.arange(n) % 5] + rng.normal(0, noise, (n, dimensions))).tolist()


def compute_squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centroids) ** 2).sum(axis=-1)


def kmeans_reference(
    vectors_by_id: dict, n_clusters: int, iterations: int = 5
) -> tuple[list[tuple], np.ndarray]:
    """Run brute-force k-means and return the (id, cluster, distance) tuples and the centroids."""
    ids = sorted(
        vectors_by_id, key=lambda vec_id: sha256(f"2:{vec_id}".encode()).hexdigest()
    )
    vectors = np.floor(
        256 * np.array([vectors_by_id[vec_id] for vec_id in ids])
    ).astype(np.int64)
    centroids = vectors[:n_clusters].copy()
    for _ in range(iterations):
        nearest = compute_squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    distances = compute_squared_distances(vectors, centroids)
    return (
        sorted(
            zip(ids, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())
        ),
        centroids,
    )


@pytest.mark.parametrize("cell_bits", [1, 3, 8])
def test_clustering_matches_reference_for_any_cell_size(spark, cell_bits):
    vectors = [*make_blobs(200, 7, 0.2), *[[0.25] * 7] * 100, [900.0] * 7]
    result = cluster_embeddings(
        embeddings(spark, vectors), 9, dimensions=7, cell_bits=cell_bits
    )
    expected, centroids = kmeans_reference(dict(enumerate(vectors)), 9)
    assert sorted(map(tuple, result.assignments.collect())) == expected
    for row in result.centroids.collect():
        distances = [
            distance for _, cluster, distance in expected if cluster == row.cluster
        ]
        assert tuple(row)[1:] == (
            centroids[row.cluster].tolist(),
            len(distances),
            sum(distances),
        )


def test_bounds_contain_exact_distances_and_avoid_most_vector_reads(spark):
    vectors = quantize_embeddings(embeddings(spark, make_blobs(300, 16, 0.2)), 16, 256)
    with scratch_tables(spark) as store:
        va_file = VaFile(vectors, store, bits=4)
        stored_rows = va_file.rows.orderBy("vec_id").collect()
        full_vectors = np.array([row.vector for row in stored_rows])
        centroids = full_vectors[:6]
        candidates_df = va_file.rows.withColumn("rivals", va_file.candidates(centroids))
        # Null out vectors whose distance bounds do not overlap, so reading one would fail.
        masked_df = candidates_df.withColumn(
            "vector", F.when(F.size("rivals") > 1, F.col("vector"))
        )
        actual = sorted(
            masked_df.withColumn("best", va_file.nearest(centroids, "rivals")).collect()
        )

    assert {len(row.cells) for row in stored_rows} == {8}
    cells = va_file.grid.decode(
        np.array([list(row.cells) for row in stored_rows], np.uint8)
    )
    bounds = va_file.grid.lookup_table(centroids)[np.arange(16), cells].sum(axis=1)
    exact = compute_squared_distances(
        full_vectors, centroids
    ) - compute_squared_distances(
        full_vectors, centroids.sum(axis=0, keepdims=True) // 6
    )
    assert (bounds[:, 0] <= exact).all() and (exact <= bounds[:, 1]).all()
    assert [row.best for row in actual] == exact.argmin(axis=1).tolist()
    assert 0 < sum(row.vector is not None for row in actual) < len(actual) / 2


def test_handles_ties_empty_clusters_and_negative_means(spark):
    # Duplicate ids are ordered by vector, so the initial centroids are -4, -4 and 0.
    df = embeddings(
        spark, [[-4.0], [-3.5], [0.0], [5.0], [-2.0], [-3.0]], [1, 1, 1, *[None] * 3]
    )
    result = cluster_embeddings(df, 3, iterations=1, dimensions=1, scale=1)
    assert sorted(map(tuple, result.centroids.collect())) == [
        (0, [-4], 4, 5),
        (1, [-4], 0, 0),
        (2, [2], 2, 13),
    ]


def test_handles_invalid_vectors_column_conflicts_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    df = add_conflicting_columns(
        embeddings(spark, [*invalid_vectors, [0.5, 0.5]]),
        "vector cells cluster distance",
    )
    result = cluster_embeddings(df, dimensions=2)
    assert list(map(tuple, result.assignments.collect())) == [(7, 0, 0)]
    for vectors in (invalid_vectors, []):
        result = cluster_embeddings(embeddings(spark, vectors), dimensions=2)
        assert result.assignments.collect() == result.centroids.collect() == []
    with pytest.raises(PySparkException, match="smaller scale"):
        cluster_embeddings(embeddings(spark, [[1e30, 0.0]]), dimensions=2)
    with pytest.raises(ValueError, match="lookup table"):
        cluster_embeddings(df, n_clusters=10**6)


def test_assigns_new_vectors_to_nearest_stored_centroid_at_any_distance(spark):
    centroids = np.array([[0, 0], [512, 0], [512, 0], [-90_000, 7]])
    centroids_df = table(
        spark, "cluster int, centroid array<bigint>", enumerate(centroids.tolist())
    )
    vectors = [*make_blobs(60, 2, 2.0), [1.0, 0.0], [1.0, 0.0], [-200.0, 5_000.0]]
    new_df = add_conflicting_columns(
        embeddings(spark, [*vectors, None, [1.0]]), "cluster centroid distance"
    )
    exact = compute_squared_distances(
        np.floor(256 * np.array(vectors)).astype(np.int64), centroids
    )
    expected = list(zip(range(len(vectors)), exact.argmin(axis=1), exact.min(axis=1)))
    assert (
        sorted(map(tuple, assign_to_clusters(new_df, centroids_df, 2).collect()))
        == expected
    )

    assert assign_to_clusters(embeddings(spark, []), centroids_df, 2).collect() == []
    for invalid_df in (
        centroids_df.filter("cluster != 1"),
        centroids_df.limit(0),
        centroids_df.union(centroids_df),
    ):
        with pytest.raises(ValueError, match="numbered from 0"):
            assign_to_clusters(new_df, invalid_df, 2)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    assignments, centroids = kmeans_reference(
        dict(read_table(spark, sample_dir, "embeddings").collect()), 40
    )
    inertia = np.bincount(
        [row[1] for row in assignments], [row[2] for row in assignments]
    ).astype(int)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertia[row[1]], inertia.sum(), digests[row[1]]) for row in assignments
    ]
    assert (
        sorted(map(tuple, embedding_clusters(spark, sample_dir).collect())) == expected
    )
