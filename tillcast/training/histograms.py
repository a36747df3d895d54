"""Histogram-based regression tree training over cached blocks of examples.

Each tree level takes one pass. Histograms are built only for the smaller child of each split; the
sibling's is derived by subtraction from the parent. Only the histograms leave the executors.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import RDD

from tillcast.rules import INPUT_WIDTH

LAG_WIDTH = INPUT_WIDTH - 1

# Maximum number of bin combinations for features bundled into one joint histogram.
JOINT_BINS = 256

# Above this many partitions, histograms are merged in an extra stage before being collected.
MAX_COLLECTED_PARTITIONS = 64


class Block(NamedTuple):
    """A compact block of examples, each stored as a flag and a start offset into shared `lags`.

    Consecutive days share all but one lag, so this is about 1/20 the size of the dense inputs.
    """

    flags: np.ndarray
    lags: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, inputs: np.ndarray, labels: np.ndarray) -> "Block":
        """Build a block from rows in any order. Non-consecutive rows store their lags in full."""
        lags = inputs[:, 1:]
        is_new = np.ones(lags.shape, bool)
        is_new[1:, :-2] = (lags[1:, :-2] != lags[:-1, 2:]).any(axis=1, keepdims=True)
        starts = (
            np.cumsum(np.where(is_new[:, 0], LAG_WIDTH, 2), dtype=np.int32) - LAG_WIDTH
        )
        return cls(inputs[:, 0].copy(), lags[is_new], starts, labels)

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate unweighted blocks, deduplicating lags shared by adjacent blocks."""
        flags, lags, starts, labels, _ = zip(*blocks)
        overlap = LAG_WIDTH - 2
        skips = [
            0,
            *(
                overlap * np.array_equal(a[-overlap:], b[:overlap])
                for a, b in pairwise(lags)
            ),
        ]
        lags = [block_lags[skip:] for block_lags, skip in zip(lags, skips)]
        offsets = (np.cumsum([0, *map(len, lags[:-1])]) - skips).tolist()
        starts = [
            block_starts + offset for block_starts, offset in zip(starts, offsets)
        ]
        return cls(*map(np.concatenate, (flags, lags, starts, labels)))

    def only(self, rows: np.ndarray) -> "Block":
        return Block(self.flags[rows], self.lags, self.starts[rows], self.labels[rows])

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        lags = sliding_window_view(self.lags, LAG_WIDTH)[self.starts[rows]]
        return np.column_stack([self.flags[rows], lags])

    def read(self, features: np.ndarray) -> np.ndarray:
        """Return the value of feature `features[i]` for each example `i`."""
        return np.where(
            features > 0, self.lags.take(self.starts + features - 1), self.flags
        )


class Node(NamedTuple):
    """A tree node. A tree is a list of nodes with the root first; leaves have `feature` -1."""

    leaf_value: float
    feature: int = -1
    threshold: float = 0.0
    left_child: int = -1
    right_child: int = -1


class Grid(NamedTuple):
    """Candidate split `thresholds` per feature, and their sorted union in `marks`."""

    thresholds: list[np.ndarray]
    marks: np.ndarray

    @classmethod
    def of(
        cls, inputs: np.ndarray, weights: np.ndarray, total: float, n_bins: int
    ) -> "Grid":
        """Build weighted quantile bins from a sample whose expected total weight is `total`."""
        thresholds = [
            _compute_thresholds(values, weights, total, n_bins) for values in inputs.T
        ]
        return cls(thresholds, np.unique(np.concatenate(thresholds)))

    def ranked(self, block: Block) -> Block:
        """Rank-encode a block, replacing each feature value with the number of `marks` below it."""
        dtype = np.min_scalar_type(len(self.marks))
        flags, lags = (
            np.searchsorted(self.marks, values).astype(dtype) for values in block[:2]
        )
        return block._replace(flags=flags, lags=lags)

    def for_ranks(self, tree: Sequence[Node]) -> list[Node]:
        """Convert the tree's thresholds to ranks so it can be applied to `ranked` blocks."""
        ranks = np.searchsorted(self.marks, [node.threshold for node in tree]).tolist()
        return [node._replace(threshold=rank) for node, rank in zip(tree, ranks)]


def leaves(tree: Sequence[Node], block: Block) -> np.ndarray:
    """Return the leaf node index for each example."""
    _, features, thresholds, *children = map(np.array, zip(*tree))
    children = np.where(features < 0, np.arange(len(tree)), children).T.ravel()
    idx, level = np.zeros(len(block.labels), np.intp), [tree[0]]
    while level := [
        tree[child] for node in level if node.feature >= 0 for child in node[-2:]
    ]:
        idx = children.take(
            idx + idx + (block.read(features.take(idx)) > thresholds.take(idx))
        )
    return idx


def left_over(tree: Sequence[Node], weight: float, block: Block) -> Block:
    """Return the block with its labels replaced by the weighted tree's residuals."""
    outputs = weight * np.array([node.leaf_value for node in tree])
    return block._replace(labels=block.labels - outputs.take(leaves(tree, block)))


def grow_tree(
    blocks: RDD, grid: Grid, max_depth: int, min_leaf_rows: int
) -> list[Node]:
    """Grow a tree on `ranked` blocks, greedily choosing splits that minimise squared error."""
    tree, n_stages = [Node(0.0)], (
        1 if blocks.getNumPartitions() <= MAX_COLLECTED_PARTITIONS else 2
    )

    def aggregate_histograms(nodes: Sequence[int]) -> np.ndarray:
        histograms = blocks.mapPartitions(
            partial(_build_histograms, grid, grid.for_ranks(tree), nodes)
        )
        return histograms.treeReduce(np.add, n_stages)

    def make_leaf(totals: np.ndarray) -> Node:
        return Node(float(totals[2] / totals[1]))

    level = {0: aggregate_histograms([0])[0]}
    tree[0] = make_leaf(level[0][:, 0].sum(axis=1))
    for depth in range(1, max_depth + 1):
        siblings = {}
        for node_id, hist in level.items():
            if split := _find_best_split(hist, min_leaf_rows):
                feature, bin_index, left, right = split
                children = [len(tree), len(tree) + 1]
                threshold = float(grid.thresholds[feature][bin_index])
                tree[node_id] = Node(
                    tree[node_id].leaf_value, feature, threshold, *children
                )
                tree += [make_leaf(left), make_leaf(right)]
                if max(left[0], right[0]) >= 2 * min_leaf_rows:
                    smaller, larger = (
                        children if left[0] <= right[0] else children[::-1]
                    )
                    siblings[smaller] = larger, hist
        if depth == max_depth or not siblings:
            break
        level = dict(zip(siblings, aggregate_histograms(list(siblings))))
        level |= {
            larger: hist - level[smaller]
            for smaller, (larger, hist) in siblings.items()
        }
    return tree


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float, n_bins: int
) -> np.ndarray:
    """Choose split thresholds from the midpoints between distinct values.

    Zero is assigned the expected `total` weight minus the weight of the non-zero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := total - weights.sum()) > 100 * len(values) * np.finfo(float).eps:
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    values, inverse = np.unique(values, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    bin_weight = total / n_bins
    targets = np.cumsum(np.full(int(cum_weights[-1] / bin_weight) + 1, bin_weight))
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, targets, "right"
    )
    # When several quantile targets fall on one frequent value, shift the extras to the next values.
    offsets = np.arange(len(targets))
    indices = np.maximum.accumulate(nearest - offsets) + offsets
    return midpoints[indices[indices < len(midpoints)]]


def _build_histograms(
    grid: Grid, tree: Sequence[Node], nodes: Sequence[int], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield the count, weight sum and weighted label sum per leaf in `nodes`, feature and bin."""
    split_ranks = [
        np.searchsorted(grid.marks, thresholds) for thresholds in grid.thresholds
    ]
    all_ranks = np.arange(1 + len(grid.marks))
    rank_to_bin = [
        np.searchsorted(edges, all_ranks).astype(np.int32) for edges in split_ranks
    ]
    node_to_slot = np.full(len(tree), -1, np.int32)
    node_to_slot[nodes] = range(len(nodes))

    bundles = _bundle_features([1 + len(edges) for edges in split_ranks])
    joint_hists = [
        np.zeros((3, len(nodes) * prod(bundle.values()))) for bundle in bundles
    ]
    for block in blocks:
        slots = node_to_slot.take(leaves(tree, block))
        rows = np.flatnonzero(slots >= 0)
        slots = slots[rows]
        starts = block.starts[rows].astype(np.intp)
        labels = block.labels[rows]
        weights = None if block.weights is None else block.weights[rows]
        labels = labels if weights is None else labels * weights
        for bundle, hist in zip(bundles, joint_hists):
            bin_ids = slots.copy()
            for feature, n_bins in bundle.items():
                ranks = (
                    block.lags[feature - 1 :].take(starts)
                    if feature
                    else block.flags[rows]
                )
                bin_ids *= n_bins
                if n_bins == 2:
                    bin_ids += ranks > split_ranks[feature].item()
                else:
                    bin_ids += rank_to_bin[feature].take(ranks, mode="clip")
            sum_by_bin = partial(
                np.bincount, bin_ids.astype(np.intp), minlength=hist.shape[1]
            )
            counts = sum_by_bin()
            hist += (
                counts,
                counts if weights is None else sum_by_bin(weights),
                sum_by_bin(labels),
            )

    histograms = np.zeros((3, len(nodes), INPUT_WIDTH, 1 + max(map(len, split_ranks))))
    for bundle, hist in zip(bundles, joint_hists):
        for feature, n_bins in bundle.items():
            hist = hist.reshape(3, len(nodes), n_bins, -1)
            histograms[:, :, feature, :n_bins], hist = hist.sum(axis=3), hist.sum(
                axis=2
            )
    yield histograms.swapaxes(0, 1)


def _bundle_features(n_bins: Sequence[int]) -> list[dict[int, int]]:
    """Group features into bundles that share a joint histogram, e.g. eight binary flags.

    Each bundle maps feature index to bin count.
    """
    bundles = []
    for feature in np.argsort(n_bins, kind="stable").tolist():
        if not bundles or prod(bundles[-1].values()) * n_bins[feature] > JOINT_BINS:
            bundles.append({})
        bundles[-1][feature] = n_bins[feature]
    return bundles


def _find_best_split(hist: np.ndarray, min_leaf_rows: int) -> tuple | None:
    """Return the highest-gain split as (feature, last left bin, left totals, right totals).

    Ties go to the first candidate. Return None if no valid split has any gain.
    """
    left = np.cumsum(np.where(hist[0] > 0, hist, 0), axis=2)
    right = left[..., -1:] - left
    features, bins = np.nonzero(np.minimum(left[0], right[0]) >= max(min_leaf_rows, 1))
    left = left[:, features, bins]
    right = right[:, features, bins]
    means = left[2] / left[1], right[2] / right[1]
    gains = (
        (means[0] - means[1]) ** 2 * left[1] * right[1] * ~np.isclose(*means, 1e-12, 0)
    )
    if not gains.any():
        return None
    best = np.argmax(gains >= (1 - 1e-12) * gains.max())
    return int(features[best]), int(bins[best]), left[:, best], right[:, best]
