"""Bin packing within a single task: best-fit decreasing and a lower bound on the bin count."""

import numpy as np

# Maximum number of steps in the staircase functions used for the lower bound.
MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    assignments, n_bins = [], 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            assignments.append(n_bins)
            n_bins += 1
        bins_by_free_space.setdefault(free_space - length, []).append(assignments[-1])
        free_space_mask |= 1 << (free_space - length)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales lengths so that any items that fit in a bin still fit, so the
    rescaled total gives a valid bound. This takes the maximum over the identity and the staircase
    functions of Fekete and Schepers (2001), each after rounding at every threshold: items shorter
    than the threshold count as zero, and items leaving less free space than it count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    dual_feasible_funcs = [sizes]
    for n_steps in range(1, MAX_STEPS + 1):
        quotient, remainder = np.divmod((n_steps + 1) * sizes, capacity)
        dual_feasible_funcs.append(
            np.where(remainder == 0, n_steps * sizes, capacity * quotient)
        )
    bound = 0
    for rescaled in dual_feasible_funcs:
        prefix_sums = np.cumsum(counts * rescaled)
        medium_total = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        bound = max(
            bound, (n_large_items - (-medium_total // rescaled[capacity])).max()
        )
    return int(bound)
