"""Prediction and feature attribution for an ensemble of regression trees."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from math import comb

import numpy as np
import pandas as pd

from tillcast.rules import INPUT_WIDTH

# Tree traversals per vectorized block, small enough for the node indices to fit in the CPU cache.
TRAVERSALS_PER_BLOCK = 12_000


@dataclass(frozen=True)
class TreeEnsemble:
    """Regression trees stored in flat node arrays.

    Each leaf is its own child, so all traversals can run for the same number of iterations.
    """

    roots: np.ndarray
    root_of: np.ndarray
    is_leaf: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "TreeEnsemble":
        """Build an ensemble from `tree_nodes` rows, raising ValueError if they are malformed."""
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        index = pd.MultiIndex.from_frame(nodes[["tree", "node"]])
        if nodes.empty or index.has_duplicates or nodes.feature.max() >= INPUT_WIDTH:
            raise ValueError(
                "tree_nodes is empty, repeats a node or names an unknown feature"
            )

        def get_node_indices(node_ids):
            return index.get_indexer(pd.MultiIndex.from_arrays([nodes.tree, node_ids]))

        is_leaf = nodes.feature.to_numpy() < 0
        root_of = get_node_indices(np.zeros(len(nodes), int))
        children = np.column_stack(
            [get_node_indices(nodes.left_child), get_node_indices(nodes.right_child)]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        if min(root_of.min(), children.min()) < 0:
            raise ValueError("tree_nodes lacks a root or a child")
        roots = np.unique(root_of)
        return cls(
            roots=roots,
            root_of=root_of,
            is_leaf=is_leaf,
            feature=np.where(is_leaf, 0, nodes.feature).astype(np.intp),
            threshold=nodes.threshold.to_numpy(float),
            children=children,
            value=(nodes.weight * nodes.leaf_value).to_numpy(float),
            depth=_compute_max_depth(roots, is_leaf, children),
        )

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return the ensemble truncated to its first `n_trees` boosting iterations."""
        return replace(self, roots=self.roots[:n_trees])

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the leaf values reached by each input."""
        outputs = np.empty(len(inputs))
        for block in _block_slices(len(inputs), len(self.roots)):
            outputs[block] = self._walk(
                self.roots, _make_feature_reader(inputs[block])
            ).sum(axis=-1)
        return outputs

    def blanking_shifts(
        self, inputs: np.ndarray, fill_values: np.ndarray
    ) -> np.ndarray:
        """Return the change in prediction per input and feature when that feature is ablated.

        Each feature in turn is replaced with its entry in `fill_values`. Only the trees that split
        on that feature are traversed again.
        """
        roots, ablated = self._features_by_tree
        deltas = np.zeros(inputs.shape)
        for block in _block_slices(len(inputs), len(roots)):
            read_features = _make_feature_reader(inputs[block])
            before = self._walk(self.roots, read_features)[
                ..., np.searchsorted(self.roots, roots)
            ]
            after = self._walk(
                roots,
                lambda f: np.where(
                    f == ablated, fill_values[ablated], read_features(f)
                ),
            )
            deltas[block] = (after - before) @ np.eye(INPUT_WIDTH)[ablated]
        return deltas

    def shapley_values(self, inputs: np.ndarray, baselines: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values for each input relative to its baseline.

        A leaf is reached when some features come from the input and others from the baseline. Its
        value is added to the former and subtracted from the latter, weighted by the probability
        that the feature is pivotal in a random permutation (Lundberg et al., 2020).
        """
        attributions = np.zeros(inputs.shape)
        counts = range(min(self.depth, INPUT_WIDTH) + 1)
        binomials = np.array([[comb(a + b, a) for b in counts] for a in counts], float)
        for block in _block_slices(
            len(inputs), len(self.roots) * 2 ** (self.depth // 2)
        ):
            for rows, leaves, sources in self._mixed_walks(
                inputs[block], baselines[block]
            ):
                from_input = sources > 0
                from_baseline = sources < 0
                n_input = from_input.sum(axis=1)
                n_baseline = from_baseline.sum(axis=1)
                weighted_value = self.value[leaves] / binomials[n_input, n_baseline]
                input_contrib = (
                    from_input * (weighted_value / np.maximum(n_input, 1))[:, None]
                )
                baseline_contrib = (
                    from_baseline
                    * (weighted_value / np.maximum(n_baseline, 1))[:, None]
                )
                flat_indices = (
                    rows[:, None] * INPUT_WIDTH + np.arange(INPUT_WIDTH)
                ).ravel()
                totals = np.bincount(
                    flat_indices,
                    (input_contrib - baseline_contrib).ravel(),
                    attributions[block].size,
                )
                attributions[block] += totals.reshape(-1, INPUT_WIDTH)
        return attributions

    @cached_property
    def _features_by_tree(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (tree root, split feature) pairs, as two parallel arrays."""
        is_split = ~self.is_leaf & np.isin(self.root_of, self.roots)
        pairs = np.unique(self.root_of[is_split] * INPUT_WIDTH + self.feature[is_split])
        return np.divmod(pairs, INPUT_WIDTH)

    def _walk(
        self, nodes: np.ndarray, read_features: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Traverse the trees from `nodes` and return the leaf values reached.

        `read_features` maps feature indices to feature values.
        """
        for _ in range(self.depth):
            goes_right = read_features(
                _take_clipped(self.feature, nodes)
            ) > _take_clipped(self.threshold, nodes)
            nodes = _take_clipped(self.children, nodes + nodes + goes_right)
        return _take_clipped(self.value, nodes)

    def _mixed_walks(self, inputs: np.ndarray, baselines: np.ndarray):
        """Yield, level by level, the leaves reachable by mixing input and baseline features.

        A traversal forks when the input and baseline take different branches on a feature whose
        source is not yet fixed. `sources` then records it: 1 for the input, -1 for the baseline.
        """
        rows = np.repeat(np.arange(len(inputs)), len(self.roots))
        nodes = np.tile(self.roots, len(inputs))
        sources = np.zeros((len(rows), INPUT_WIDTH), np.int8)
        while len(rows):
            at_leaf = self.is_leaf[nodes]
            yield rows[at_leaf], nodes[at_leaf], sources[at_leaf]
            rows = rows[~at_leaf]
            nodes = nodes[~at_leaf]
            sources = sources[~at_leaf]

            feature = self.feature[nodes]
            input_branch = (inputs[rows, feature] > self.threshold[nodes]).astype(int)
            baseline_branch = (baselines[rows, feature] > self.threshold[nodes]).astype(
                int
            )
            source = sources[np.arange(len(rows)), feature]
            forks = np.flatnonzero((source == 0) & (input_branch != baseline_branch))
            forked_sources = sources[forks]
            forked_sources[np.arange(len(forks)), feature[forks]] = -1
            sources[forks, feature[forks]] = 1

            next_nodes = self.children[
                nodes, np.where(source < 0, baseline_branch, input_branch)
            ]
            nodes = np.concatenate(
                [next_nodes, self.children[nodes[forks], baseline_branch[forks]]]
            )
            rows = np.concatenate([rows, rows[forks]])
            sources = np.concatenate([sources, forked_sources])


def _compute_max_depth(
    roots: np.ndarray, is_leaf: np.ndarray, children: np.ndarray
) -> int:
    level = roots
    for depth in range(len(is_leaf)):
        if is_leaf[level].all():
            return depth
        level = np.unique(children[level[~is_leaf[level]]])
    raise ValueError("tree_nodes holds a cycle")


def _block_slices(n_inputs: int, traversals_per_input: int) -> list[slice]:
    size = max(1, TRAVERSALS_PER_BLOCK // max(1, traversals_per_input))
    return [slice(start, start + size) for start in range(0, n_inputs, size)]


def _make_feature_reader(inputs: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps feature indices (one row per input) to feature values."""
    values = inputs.ravel()
    row_offsets = INPUT_WIDTH * np.arange(len(inputs))[:, None]
    return lambda features: _take_clipped(values, row_offsets + features)


def _take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are validated when the trees are loaded; another bounds check would double the cost.
    return values.take(indices, mode="clip")
