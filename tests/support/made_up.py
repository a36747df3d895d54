"""Small test models, settings and fact rows. All data, including email addresses, is synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count

from tillcast.rules import INPUT_WIDTH, REPORTING_DAY

SEGMENTS = {"empty": [-1], "1_2": [1, 2], "3": [3], "6": [6], "others": [4, 5, 7, 8, 9]}
LAYER_UNITS = {"empty": [2], "1_2": [3, 2], "3": [1], "6": [4, 3, 2], "others": [3]}

_row_seq_counter = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after the reporting day."""
    return REPORTING_DAY + timedelta(offset)


def make_timestamp(offset: int, hours: float = 0) -> datetime:
    midnight = datetime.combine(day(offset), datetime.min.time(), timezone.utc)
    return midnight + timedelta(hours=hours)


def to_money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def make_fact(
    market: int, offset: int | None, revenue, flag: bool | None = False, **overrides
) -> dict:
    """Build a fact row with the next `row_seq`, loaded at 03:00 UTC the following day."""
    return {
        "row_seq": next(_row_seq_counter),
        "market_id": market,
        "report_date": None if offset is None else day(offset),
        "subscription_type": 3,
        "revenue": to_money(revenue),
        "flag": flag,
        "loaded_at": make_timestamp((offset or 0) + 1, hours=3),
        **overrides,
    }


def correction(number: int, row: dict, hours: float, **overrides) -> dict:
    """Build a correction record by copying a fact row and applying the overrides."""
    metadata = {
        "correction_id": number,
        "is_delete": False,
        "issued_at": make_timestamp(0, hours),
    }
    return {**row, **metadata, **overrides}


def make_ramp_history(
    market: int, planned_flags: Iterable[bool], n_days: int = 31, stride: int = 1
) -> list[dict]:
    """Build a history with revenue 1, 2, 3, ... (even values flagged), then the planned days."""
    history = [
        make_fact(market, (n - n_days - 1) * stride, n, n % 2 == 0)
        for n in range(1, n_days + 1)
    ]
    return history + [
        make_fact(market, i * stride, 999, flag) for i, flag in enumerate(planned_flags)
    ]


def make_tree_rows(*trees, weight: float = 1.0) -> list[dict]:
    """Flatten trees into node rows. A tree is a leaf value or (feature, threshold, left, right)."""
    rows = []

    def add_node(tree_id: int, node_id: int, subtree) -> None:
        left, right = 2 * node_id + 1, 2 * node_id + 2
        row = dict(
            tree=tree_id,
            node=node_id,
            weight=weight,
            left_child=left,
            right_child=right,
        )
        if isinstance(subtree, tuple):
            rows.append(
                {
                    **row,
                    "feature": subtree[0],
                    "threshold": subtree[1],
                    "leaf_value": 0.0,
                }
            )
            add_node(tree_id, left, subtree[2])
            add_node(tree_id, right, subtree[3])
        else:
            rows.append({**row, "feature": -1, "threshold": 0.0, "leaf_value": subtree})

    for i, tree in enumerate(trees):
        add_node(3 * i + 2, 0, tree)
    return rows


def settings() -> dict[str, list[dict]]:
    """Return segments, templates and random models sized for six-figure revenue."""
    rng = random.Random(5)
    trees = [_make_random_tree(rng, depth) for depth in (0, 2, 4, 5, 5, 6)]
    return {
        "segment_map": [
            {"subscription_type": code, "segment": segment}
            for segment, codes in SEGMENTS.items()
            for code in codes
        ],
        "tree_nodes": make_tree_rows(*trees, weight=0.25)[::-1],
        "segment_scalers": [_make_random_scalers(rng, segment) for segment in SEGMENTS],
        "segment_networks": [
            _make_random_network(rng, segment) for segment in SEGMENTS
        ],
        "report_templates": [
            {
                "template_name": "daily",
                "sender": "reports@test.example",
                "body": "<p>{{é}} $1 \\ 100% {prediction_day_1}|{{{prediction_day_2}}}|"
                "{{weekly_revenue}}={weekly_revenue}|{percentage_change}|{prediction_day_1}</p>\n",
            },
            {
                "template_name": "brief",
                "sender": "pager@test.example",
                "body": "{prediction_day_1}{prediction_day_2} {weekly_revenue} {percentage_change}",
            },
        ],
    }


def _make_random_tree(rng: random.Random, depth: int):
    if depth == 0:
        return float(rng.randrange(-600_000, 1_500_000))
    feature = rng.choice([0, 0, 1, 1, 2, 3, 4, 13, 14, 59, 60])
    threshold = rng.uniform(1e5, 1.5e6) if feature % 2 else 0.5
    children = [
        _make_random_tree(rng, depth - 1 if rng.random() < 0.9 else 0) for _ in range(2)
    ]
    return feature, threshold, *children


def _make_random_scalers(rng: random.Random, segment: str) -> dict:
    return {
        "segment": segment,
        "x_centre": [rng.uniform(0, 1e4) * (i % 2) for i in range(INPUT_WIDTH)],
        "x_scale": [
            rng.uniform(2e5, 4e5) if i % 2 else 1.0 for i in range(INPUT_WIDTH)
        ],
        "y_centre": rng.uniform(0, 1e4),
        "y_scale": rng.uniform(2e5, 4e5),
    }


def _make_random_network(rng: random.Random, segment: str) -> dict:
    def sample_normal(n: int, stddev: float) -> list[float]:
        return [rng.gauss(0, stddev) for _ in range(n)]

    units = LAYER_UNITS[segment]
    layers = [
        {
            "w": [sample_normal(width, 2 / width**0.5) for _ in range(3 * n)],
            "b": sample_normal(3 * n, 0.3),
        }
        for width, n in zip([INPUT_WIDTH, *units], units)
    ]
    return {
        "segment": segment,
        "layers": layers,
        "out_w": sample_normal(units[-1], 1),
        "out_b": 0.1,
    }
