"""Tests for cold-start markets and revenue level shifts, which lag models handle poorly."""

import random
from collections.abc import Iterator
from itertools import pairwise
from math import log
from pathlib import Path
from statistics import median, pvariance

import numpy as np
import pytest

from tests.support.compare import fetch_sql_rows
from tests.support.made_up import day, make_fact
from tests.support.plain import group_rows_by
from tillcast.operators.levels import find_optimal_breakpoints
from tillcast.plans.forecasts import forecast_young_markets
from tillcast.plans.profiles import revenue_level_shifts
from tillcast.plans.shared_sql import DAYS


def generate_segmentations(start: int, end: int, min_days: int) -> Iterator[list[int]]:
    for split in range(start + min_days, end - min_days + 1):
        yield from (
            [start, *rest] for rest in generate_segmentations(split, end, min_days)
        )
    yield [start, end]


def test_optimal_breakpoints_match_brute_force():
    rng = random.Random(11)
    for _ in range(300):
        levels = rng.choices([0, 0, 5, 9], k=rng.randint(1, 5))
        values = [level for level in levels for _ in range(rng.randint(1, 3))]
        penalty = 0.3 * log(len(values)) * pvariance(values)
        costs = {
            tuple(edges): sum(
                (b - a) * pvariance(values[a:b]) + penalty for a, b in pairwise(edges)
            )
            for edges in generate_segmentations(0, len(values), 2)
        }
        ties = [
            edges
            for edges, cost in costs.items()
            if cost <= min(costs.values()) * (1 + 1e-10)
        ]
        expected = min(ties) if penalty else (0, len(values))
        assert (
            tuple(find_optimal_breakpoints(np.array(values, float), 2, 0.3)) == expected
        )


def test_level_shifts_match_hand_computed_values(spark, folder_with):
    revenues_by_market = {
        1: [0] * 14 + [10] * 20 + [30] * 14 + [0] * 14,
        2: [10] * 14 + [30] * 13,
        3: ["0.10"] * 60,
        4: ["9000000000000000.01"] * 14 + ["9000000000000000.02"] * 14,
        5: [None] * 14 + [8] * 14,
    }
    facts = [
        make_fact(market_id, 2 * i, revenue)
        for market_id, revenues in revenues_by_market.items()
        for i, revenue in enumerate(revenues)
    ]
    shifts_df = revenue_level_shifts(
        spark, folder_with(drifting_revenue=[*facts, make_fact(6, None, 1)])
    )
    assert sorted(map(tuple, shifts_df.collect())) == [
        (1, day(0), day(66), 34, pytest.approx(200 / 34), None),
        (1, day(68), day(94), 14, 30, pytest.approx(5.1)),
        (1, day(96), day(122), 14, 0, 0),
        (2, day(0), day(52), 27, pytest.approx(530 / 27), None),
        (3, day(0), day(118), 60, 0.1, None),
        (4, day(0), day(26), 14, 9e15, None),
        (4, day(28), day(54), 14, 9e15, 1),
        (5, day(0), day(26), 14, 0, None),
        (5, day(28), day(54), 14, 8, None),
    ]


def test_cold_start_market_uses_flag_effect_from_other_markets(spark, folder_with):
    def make_market(
        market_id: int, n_days: int, n_planned: int = 31, last_flag=False
    ) -> list[dict]:
        flags = [True, *[False] * (n_planned - 2), last_flag]
        plan = [
            make_fact(market_id, offset, 999, flag) for offset, flag in enumerate(flags)
        ]
        return [
            make_fact(market_id, -2 * i, 10, None) for i in range(1, n_days + 1)
        ] + plan

    established = [
        make_fact(0, offset, 300 if offset % 5 == 0 else 100, offset % 5 == 0)
        for offset in range(-140, 0)
    ]
    ineligible = (
        make_market(3, 0)
        + make_market(4, 31)
        + make_market(5, 3, 30)
        + make_market(6, 3, last_flag=None)
    )
    folder = folder_with(
        offer_revenue=established + make_market(1, 1) + make_market(2, 30) + ineligible
    )
    assert sorted(map(tuple, forecast_young_markets(spark, folder).collect())) == [
        (market_id, step, day(step - 1), step == 1, n_days, 30 if step == 1 else 10)
        for market_id, n_days in ((1, 1), (2, 30))
        for step in range(1, 32)
    ]


@pytest.mark.parametrize("flagged", [5_000, 1, 0])
def test_flag_effect_is_fully_learned_at_any_magnitude(spark, folder_with, flagged):
    facts = [
        make_fact(
            market_id, offset, flagged if offset % 5 == 0 else 100, offset % 5 == 0
        )
        for market_id, start_offset in ((1, -140), (2, -10))
        for offset in range(start_offset, 31)
    ]
    steps = forecast_young_markets(spark, folder_with(offer_revenue=facts)).collect()
    predictions = {(row.planned_flag, round(row.prediction, 6)) for row in steps}
    assert predictions == {(True, flagged), (False, 100)}


def test_cold_start_forecast_beats_mean_and_last_value_baselines(spark, sample_dir):
    folder = str(Path(sample_dir).with_name("sf0.1"))
    days_by_market = group_rows_by(
        fetch_sql_rows(f"FROM {DAYS} ORDER BY report_date", folder), "market_id"
    )
    errors = []
    for row in forecast_young_markets(spark, folder).collect():
        actuals = {
            record["report_date"]: float(record["revenue"])
            for record in days_by_market[row.market_id]
        }
        history = list(actuals.values())[: row.history_days]
        if row.forecast_date in actuals:
            predictions = np.array([row.prediction, np.mean(history), history[-1]])
            errors.append(abs(predictions - actuals[row.forecast_date]))
    model_error, *baseline_errors = map(median, zip(*errors))
    assert len(errors) >= 500 and model_error < 0.8 * min(baseline_errors)
