"""A prefix tree for batched similarity search over one block of globally ordered sets."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillcast.llm.batches import offsets_to_segment_ids

# Probe sets are batched so that the element-by-probe weight matrix has at most this many cells.
MAX_CELLS = 4_000_000


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout. Set `s` spans element indices `bounds[s]:bounds[s + 1]`.

    Elements that occur in only one set are not stored, but still count towards its size.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    frequencies: np.ndarray
    ids: np.ndarray
    weights: np.ndarray


@dataclass
class Node:
    """A trie node for the sets that share a prefix up to the end of `edge`.

    `min_size` and `max_slack` are pruning bounds over the sets in the subtree. A set's slack is
    the threshold expression, (100 + percent) * overlap - percent * size, where overlap is the
    total weight of the set's elements from this edge onwards.
    """

    edge: np.ndarray
    min_size: int
    max_slack: int
    ending_here: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class SetTrie:
    """An index for finding sets whose Jaccard similarity to a probe set is at least `percent`."""

    def __init__(self, sets: WeightedSets, percent: int):
        self.percent, self.sizes = percent, sets.sizes
        self.ids, first_idx, inverse_idx = np.unique(
            sets.ids, return_index=True, return_inverse=True
        )
        frequency_order = np.argsort(sets.frequencies[first_idx], kind="stable")
        self.ranks = np.argsort(frequency_order)
        self.weights = sets.weights[first_idx[frequency_order]]
        self.root = self._build(np.split(self.ranks[inverse_idx], sets.bounds[1:-1]))

    def search(
        self, probes: WeightedSets
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, matching probe indices, overlaps) for each indexed set with a match."""
        positions = np.minimum(np.searchsorted(self.ids, probes.ids), len(self.ids) - 1)
        is_indexed = self.ids[positions] == probes.ids
        ranks = self.ranks[positions[is_indexed]]
        probe_idx = offsets_to_segment_ids(probes.bounds)[is_indexed]
        batch_size = max(MAX_CELLS // len(self.ids), 1)
        for start in range(0, len(probes.sizes), batch_size):
            probe_sizes = probes.sizes[start : start + batch_size]
            batch_slice = slice(
                *np.searchsorted(probe_idx, [start, start + batch_size])
            )
            probe_weights = np.zeros((len(self.ids), len(probe_sizes)), np.int32)
            probe_weights[ranks[batch_slice], probe_idx[batch_slice] - start] = (
                self.weights[ranks[batch_slice]]
            )
            for set_idx, matches, overlaps in self._traverse(
                probe_weights, probe_sizes
            ):
                yield set_idx, start + matches, overlaps

    def _build(self, paths: list[np.ndarray]) -> Node:
        total_weights = np.array([self.weights[path].sum() for path in paths])
        slacks = (100 + self.percent) * total_weights - self.percent * self.sizes
        roots: list[Node] = []
        sorted_indices = sorted(range(len(paths)), key=lambda i: paths[i].tolist())
        stack = [(roots, sorted_indices, 0)]
        while stack:
            siblings, set_indices, depth = stack.pop()
            first = paths[set_indices[0]]
            last = paths[set_indices[-1]]
            min_length = min(len(first), len(last))
            end = np.append(first[:min_length] != last[:min_length], True).argmax()
            prefix_slack = (100 + self.percent) * self.weights[first[:depth]].sum()
            node = Node(
                first[depth:end],
                self.sizes[set_indices].min(),
                slacks[set_indices].max() - prefix_slack,
            )
            siblings.append(node)
            for next_element, branch in groupby(
                set_indices, lambda i: paths[i][end : end + 1].tolist()
            ):
                if next_element:
                    stack.append((node.children, list(branch), end))
                else:
                    node.ending_here = list(branch)
        return roots[0]

    def _traverse(
        self, probe_weights: np.ndarray, probe_sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the trie depth-first, accumulating each probe's overlap with the shared prefix.

        A probe is pruned from a subtree when it cannot reach the threshold, even if the rest of
        the probe, or the rest of the best-case set in the subtree, were to overlap completely.
        """
        overlap_factor = 100 + self.percent
        percent = self.percent
        suffix_weights = np.cumsum(probe_weights[::-1], axis=0, dtype=np.int32)[::-1]
        stack = [
            (
                self.root,
                np.arange(len(probe_sizes)),
                np.zeros(len(probe_sizes), np.int64),
            )
        ]
        while stack:
            node, active, overlaps = stack.pop()
            remaining = suffix_weights[
                node.edge[0] if len(node.edge) else 0, active
            ].astype(np.int64)
            upper_bound = np.minimum(
                overlap_factor * remaining - percent * node.min_size, node.max_slack
            )
            is_candidate = (
                overlap_factor * overlaps + upper_bound >= percent * probe_sizes[active]
            )
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            overlaps = (
                overlaps[is_candidate]
                + probe_weights[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            for set_idx in node.ending_here:
                is_similar = overlap_factor * overlaps >= percent * (
                    probe_sizes[active] + self.sizes[set_idx]
                )
                if is_similar.any():
                    yield set_idx, active[is_similar], overlaps[is_similar]
            stack.extend((child, active, overlaps) for child in node.children)
