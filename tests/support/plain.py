"""Naive Python reference implementations of calculations that SQL cannot express."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from math import factorial


def group_rows_by(rows: Iterable, *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def build_tree_predictor(nodes: Sequence[dict]) -> Callable[[Sequence[float]], float]:
    """Return a function that scores one feature vector by traversing each tree."""
    nodes_by_id = {(row["tree"], row["node"]): row for row in nodes}

    def predict(x: Sequence[float]) -> float:
        total = 0.0
        for node in (row for row in nodes if row["node"] == 0):
            while node["feature"] >= 0:
                branch = (
                    "left_child"
                    if x[node["feature"]] <= node["threshold"]
                    else "right_child"
                )
                node = nodes_by_id[node["tree"], node[branch]]
            total += node["weight"] * node["leaf_value"]
        return total

    return predict


def shapley_values(
    nodes: Sequence[dict], x: Sequence[float], baseline: Sequence[float]
) -> list[float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values = [0.0] * len(x)
    for tree in group_rows_by(nodes, "tree").values():
        predict = build_tree_predictor(tree)
        features = {row["feature"] for row in tree} - {-1}
        subset_values = {
            frozenset(subset): predict(
                [x[j] if j in subset else baseline[j] for j in range(len(x))]
            )
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        }
        for subset, subset_value in subset_values.items():
            for feature in features - subset:
                n_orderings = factorial(len(subset)) * factorial(
                    len(features) - len(subset) - 1
                )
                contribution = subset_values[subset | {feature}] - subset_value
                values[feature] += contribution * n_orderings / factorial(len(features))
    return values
