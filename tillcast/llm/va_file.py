"""A vector-approximation file (Weber et al., 1998) for nearest-centroid search.

Each dimension is quantised into a few cells, and a vector is approximated by its cell indices. A
lookup table stores, per dimension and cell, the minimum and maximum contribution to the distance
from each centroid. Summing these gives lower and upper distance bounds. The full vector is needed
only when the bounds leave more than one candidate centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import make_list_array, offsets, offsets_to_segment_ids
from tillcast.llm.tables import Store

CELL_BITS = 6

# Vectors are processed in blocks whose intermediate arrays have about this many elements.
BLOCK_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Grid:
    """A quantisation grid. Cell `c` of dimension `d` covers `[edges[d, c], edges[d, c + 1])`."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, vectors: DataFrame, bits: int) -> "Grid":
        """Fit a grid that covers all vectors, with narrower cells where the data is densest.

        For a normally distributed component, expected cell width is minimised by equal-probability
        cells under twice its variance. Other distributions loosen the bounds but keep them valid.
        """
        components = vectors.select(F.posexplode("vector").alias("dimension", "x"))
        agg_exprs = F.min("x"), F.max("x") + 1, F.avg("x"), F.sqrt(2 * F.var_pop("x"))
        quantiles = np.array(
            [NormalDist().inv_cdf(c / 2**bits) for c in range(1, 2**bits)]
        )
        edges = [
            [low, *np.ceil(mean + scale * quantiles).clip(low, high), high]
            for _, low, high, mean, scale in sorted(
                components.groupBy("dimension").agg(*agg_exprs).collect()
            )
        ]
        return cls(np.array(edges, np.int64).reshape(-1, 2**bits + 1), bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise vectors to cell indices, packed into bytes using `bits` bits per dimension."""
        inner_edges = self.edges[:, 1:-1]
        cells = [
            np.searchsorted(dim_edges, x, side="right")
            for dim_edges, x in zip(inner_edges, vectors.T)
        ]
        cells = np.array(cells, np.uint8).T[..., None]
        unpacked = np.unpackbits(cells, axis=-1, count=self.bits, bitorder="little")
        return np.packbits(
            unpacked.reshape(len(vectors), len(inner_edges) * self.bits), axis=1
        )

    def decode(self, packed: np.ndarray) -> np.ndarray:
        """Unpack encoded vectors into a (vector, dimension) array of cell indices."""
        unpacked = np.unpackbits(packed, axis=1, count=len(self.edges) * self.bits)
        bits_by_dimension = unpacked.reshape(len(packed), len(self.edges), self.bits)
        return np.packbits(bits_by_dimension, axis=-1, bitorder="little")[..., 0]

    def lookup_table(self, centroids: np.ndarray) -> np.ndarray:
        """Return partial distance bounds, indexed by (dimension, cell, lower/upper, centroid).

        Squared distances are taken relative to the vector's squared distance to the mean centroid.
        This preserves their order and cancels most of the quantisation error. The remaining term
        is linear in the component, so its extrema lie at the cell endpoints.
        """
        centre = centroids.sum(axis=0) // len(centroids)
        endpoints = np.stack([self.edges[:, :-1], self.edges[:, 1:] - 1], axis=-1)
        x = (endpoints - centre[:, None, None])[..., None]
        c = (centroids - centre).T[:, None, None, :]
        return np.sort(c * (c - 2 * x), axis=2)


class VaFile:
    """A table of rows with an integer `vector` and its quantised approximation, `cells`.

    Both columns are in the same table, so fetching a full vector needs no join or shuffle.
    """

    def __init__(self, vectors: DataFrame, store: Store, bits: int = CELL_BITS):
        if not 1 <= bits <= 8:
            raise ValueError("a cell number takes 1 to 8 bits")
        self.grid = grid = Grid.fit(vectors, bits)

        @F.arrow_udf("binary")
        def quantise(batch: pa.Array) -> pa.Array:
            packed = grid.encode(_to_matrix(batch, len(grid.edges)))
            arrow_type = pa.binary(packed.shape[1])
            buffer = pa.py_buffer(packed.tobytes())
            return pa.Array.from_buffers(arrow_type, len(packed), [None, buffer]).cast(
                pa.binary()
            )

        self.rows = store(vectors.withColumn("cells", quantise("vector")))

    def candidates(self, centroids: np.ndarray) -> Column:
        """Return centroids whose lower bound is at most the smallest upper bound.

        Only the `cells` column is read.
        """
        grid = self.grid

        @F.arrow_udf("array<int>")
        def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = grid.lookup_table(centroids)
            for packed in _split_batches(
                batches, max(2 * len(centroids), 8 * len(table))
            ):
                packed_bytes = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
                cells = grid.decode(packed_bytes.reshape(len(packed), -1))
                lower, upper = sum(
                    dim_bounds[cell] for dim_bounds, cell in zip(table, cells.T)
                ).swapaxes(0, 1)
                is_candidate = lower <= upper.min(axis=1, keepdims=True)
                yield make_list_array(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    offsets(is_candidate.sum(axis=1)),
                )

        return find_candidates("cells")

    def nearest(self, centroids: np.ndarray, candidates: Column | str) -> Column:
        """Return the index of each row's nearest centroid, breaking ties by lowest index.

        A single candidate is returned directly. Otherwise the full vector is fetched and exact
        distances are computed to the candidates only.
        """

        @F.arrow_udf("int")
        def find_exact_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in _split_batches(batches, centroids.size):
                ambiguous_rows = block.drop_null()
                candidate_lists, vectors = ambiguous_rows.flatten()
                row_offsets = offsets(candidate_lists.value_lengths().to_numpy())
                row_idx = offsets_to_segment_ids(row_offsets)
                centroid_idx = candidate_lists.flatten().to_numpy()
                diffs = (
                    _to_matrix(vectors, centroids.shape[1])[row_idx]
                    - centroids[centroid_idx]
                )
                distance_order = np.lexsort(
                    (np.einsum("ij,ij->i", diffs, diffs), row_idx)
                )
                nearest_idx = np.zeros(len(block), np.int32)
                nearest_idx[np.asarray(block.is_valid())] = centroid_idx[
                    distance_order[row_offsets[:-1]]
                ]
                yield pa.array(nearest_idx)

        is_ambiguous = F.size(candidates) > 1
        exact_nearest = find_exact_nearest(
            F.when(is_ambiguous, F.struct(candidates, "vector"))
        )
        return F.when(is_ambiguous, exact_nearest).otherwise(F.get(candidates, 0))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _split_batches(
    batches: Iterator[pa.Array], elements_per_row: int
) -> Iterator[pa.Array]:
    block_size = max(BLOCK_ELEMENTS // elements_per_row, 1)
    for batch in batches:
        yield from (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        )
