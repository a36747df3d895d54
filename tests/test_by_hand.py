"""Job tests with hand-computed expected results, covering ties, nulls and boundary cases.

The models are deliberately trivial: constant networks and trees that split on one feature.
"""

from datetime import date
from math import inf, nan, sqrt

import pytest

from tests.support import made_up
from tests.support.made_up import (
    day,
    make_fact,
    make_timestamp,
    make_ramp_history,
    make_tree_rows,
)
from tillcast.catalog import get_all_jobs

JOBS = get_all_jobs()

# This tree predicts 100, or 130 on a flagged day.
FLAG_SPLIT_TREE = make_tree_rows((0, 0.5, 100.0, 130.0))

# Each of these networks predicts 10, so the segmented forecast is 50.
SETTINGS = made_up.settings()
CONSTANT_NETWORKS = {
    "segment_scalers": [
        {**row, "y_centre": 10.0} for row in SETTINGS["segment_scalers"]
    ],
    "segment_networks": [
        {**row, "out_w": [0.0] * len(row["out_w"]), "out_b": 0.0}
        for row in SETTINGS["segment_networks"]
    ],
}


@pytest.fixture
def rows_of(spark, folder_with):
    def run_job(
        job_name: str, columns: str = "*", where: str = "true", **tables
    ) -> list[tuple]:
        input_dir = folder_with(
            **{"tree_nodes": FLAG_SPLIT_TREE, **CONSTANT_NETWORKS, **tables}
        )
        df = JOBS[job_name](spark, input_dir).filter(where).select(columns.split())
        return list(map(tuple, df.orderBy(df.columns).collect()))

    return run_job


def make_constant_history(
    market: int, start: int, end: int, revenue=100, flag=False, **overrides
) -> list[dict]:
    return [
        make_fact(market, offset, revenue, flag, **overrides)
        for offset in range(start, end)
    ]


def segmented(market: int, start: int, end: int, revenue=10) -> list[dict]:
    codes = [codes[0] for codes in made_up.SEGMENTS.values()]
    histories = [
        make_constant_history(market, start, end, revenue, subscription_type=code)
        for code in codes
    ]
    return [row for rows in histories for row in rows]


def make_issued_forecast(
    run_id: int, as_of: int, predictions, hours: float = 0, model: str = "old"
) -> dict:
    run = {"run_id": run_id, "market_id": 1, "as_of": day(as_of), "model_name": model}
    return {
        **run,
        "issued_at": make_timestamp(as_of, hours),
        "predictions": predictions,
    }


def test_request_validation_returns_first_matching_status(rows_of):
    facts = (
        segmented(1, -60, 0)
        + make_constant_history(2, -32, -31, flag=None)
        + make_constant_history(2, -31, 0)
        + make_constant_history(3, -300, 0)
    )
    cases = [
        (1, "Total", 0, 0, [], 300, "bad_request"),
        (1, None, 0, 1, [True], 300, "bad_request"),
        (1, "total", None, 0, [], 0, "bad_request"),
        (9, "total", 0, 0, [None], 0, "bad_horizon"),
        (1, "total", 0, 45, [True] * 45, 300, "bad_horizon"),
        (1, "total", 0, 44, [True] * 44, 300, "ok"),
        (9, "total", 0, 2, [None], 0, "plan_length"),
        (1, "total", 0, 2, None, 300, "plan_length"),
        (9, "segmented", 0, None, [None], 0, "null_plan_flag"),
        (9, "segmented", 0, None, None, 0, "few_rows"),
        (1, "segmented", -1, None, None, 295, "few_rows"),
        (1, "segmented", 0, None, None, 300, "ok"),
        (3, "segmented", 0, None, None, 300, "short_history"),
        (2, "total", -2, None, None, 30, "short_history"),
        (2, "total", -1, None, None, 31, "null_history_flag"),
        (2, "total", 0, None, None, 32, "ok"),
    ]
    columns = [
        "request_id",
        "market_id",
        "forecaster",
        "as_of",
        "n_days",
        "planned_flags",
    ]
    requests = [
        dict(
            zip(
                columns,
                (
                    request_id,
                    market,
                    forecaster,
                    None if offset is None else day(offset),
                    n_days,
                    plan,
                ),
            )
        )
        for request_id, (market, forecaster, offset, n_days, plan, _, _) in enumerate(
            cases
        )
    ]
    actual = rows_of(
        "validate_requests", offer_revenue=facts, forecast_requests=requests * 2
    )
    assert actual == [
        (request_id, case[0], *case[-2:]) for request_id, case in enumerate(cases)
    ]


def test_backtest_joins_predictions_to_actuals_by_date(rows_of):
    # The reporting day is the only Wednesday with enough history and planned days.
    facts = (
        make_constant_history(1, -31, 31, 90)
        + make_constant_history(2, -31, 1, 130)
        + make_constant_history(2, 2, 32, 0)
        + make_constant_history(3, -30, 31)
    )
    assert rows_of("backtest_total", where="step <= 3", offer_revenue=facts) == [
        (day(0), 1, 2, -10, 20, sqrt(500), 40 / 220),
        (day(0), 2, 1, 10, 10, 10, 10 / 90),
        (day(0), 3, 2, 55, 55, sqrt(5_050), 110 / 90),
    ]
    assert set(
        rows_of(
            "backtest_total",
            "wape",
            offer_revenue=make_constant_history(1, -31, 31, None),
        )
    ) == {(None,)}


def test_segment_backtest_excludes_days_missing_from_segment(rows_of):
    # day(4) is October 1.
    single_segment_facts = segmented(2, -56, 4) + make_constant_history(
        2, 4, 35, 16, subscription_type=6
    )
    actual = rows_of(
        "backtest_segments",
        offer_revenue=segmented(1, -56, 35, 8) + single_segment_facts,
    )
    default_metrics = {segment: (31, 1, 2, 2, 0.25) for segment in made_up.SEGMENTS}
    expected = sorted({**default_metrics, "6": (62, 2, -2, 4, 8 / 24)}.items())
    assert actual == [(day(4), segment, *metrics) for segment, metrics in expected]


def test_segmented_forecaster_is_selected_only_when_strictly_better(rows_of):
    # Daily totals in the evaluation period are 50 and 75. The trees predict 100, the networks 50.
    facts = segmented(1, -91, 31) + segmented(2, -91, 31, 15) + segmented(3, -62, 31)
    facts += (
        segmented(4, -61, -1) + segmented(4, 0, 31) + make_constant_history(5, 0, 31)
    )
    facts.append(make_fact(4, -1, 1, None, subscription_type=0))
    columns = "market_id forecaster total_mae segmented_mae prediction"
    actual = rows_of(
        "best_forecaster_per_market", columns, "step = 1", offer_revenue=facts
    )
    assert actual == [
        (1, "segmented", 50, 0, 50),
        (2, "total", 25, 25, 100),
        (3, "total", 50, None, 100),
        (4, "segmented", None, None, 50),
    ]


def test_prediction_intervals_use_5th_and_95th_percentile_ratios(rows_of):
    # Only the Wednesday five weeks earlier can be backtested. One market is missing the next day.
    facts = [
        row
        for m in range(1, 22)
        for row in make_constant_history(m, -66, -34, 10 * m)
        + make_constant_history(m, -33, 31)
    ]
    facts += [make_fact(m, -34, 10 * m) for m in range(1, 21)]
    actual = rows_of(
        "prediction_intervals", where="market_id = 1 AND step < 3", offer_revenue=facts
    )
    assert actual == [
        (1, 1, day(0), 100, 21, 20, 200),
        (1, 2, day(1), 100, 20, 10, 190),
    ]
    without_backtest = rows_of(
        "prediction_intervals",
        where="step = 1",
        offer_revenue=make_constant_history(1, -31, 31),
    )
    assert without_backtest == [(1, 1, day(0), 100, 0, None, None)]


def test_greedy_plan_breaks_ties_by_earliest_step_and_stops_without_gain(rows_of):
    facts = make_constant_history(1, -31, 0) + make_constant_history(2, -30, 31)
    assert rows_of("greedy_flag_plan", offer_revenue=facts) == [
        (1, 0, None, 1_400),
        *[(1, step, step, 1_400 + 30 * step) for step in (1, 2, 3, 4)],
    ]
    # Here a flag's gain of 30 is cancelled two steps later, so only the last two steps gain.
    trees = make_tree_rows((0, 0.5, 100.0, 130.0), (2, 0.5, 0.0, -30.0))
    actual = rows_of("greedy_flag_plan", offer_revenue=facts, tree_nodes=trees)
    assert actual == [(1, 0, None, 1_400), (1, 1, 13, 1_430), (1, 2, 14, 1_460)]


def test_lagged_flag_effect_counts_only_within_horizon(rows_of):
    trees = make_tree_rows((0, 0.5, 100.0, 130.0), (2, 0.5, 0.0, -12.0))
    facts = make_constant_history(1, -31, 0) + [
        make_fact(1, offset, 1, offset == 4) for offset in range(31)
    ]
    actual = rows_of("flag_day_effects", offer_revenue=facts, tree_nodes=trees)
    assert actual == [
        (1, step, step == 5, 30, 18 if step < 30 else 30) for step in range(1, 32)
    ]


def test_point_in_time_forecast_uses_only_rows_loaded_before_6am(rows_of):
    def make_history_with_late_row(
        market: int, hours: float, offset: int = -2, flag=False
    ) -> list[dict]:
        late_row = make_fact(
            market, offset, 500, flag, loaded_at=make_timestamp(0, hours)
        )
        return [
            *make_constant_history(market, -32, -1 if offset == -1 else 0),
            *make_constant_history(market, 0, 31),
            late_row,
        ]

    facts = (
        make_history_with_late_row(1, 5.999)
        + make_history_with_late_row(2, 6)
        + make_history_with_late_row(3, 6, -1, None)
    )
    facts += make_constant_history(4, -31, 31, loaded_at=make_timestamp(1))
    trees = make_tree_rows((1, 200.0, 1.0, 2.0))
    actual = rows_of(
        "point_in_time_forecast",
        where="step = 1",
        offer_revenue=facts,
        tree_nodes=trees,
    )
    assert actual == [
        (1, 1, day(0), day(-1), 2, 2),
        (2, 1, day(0), day(-1), 1, 2),
        (3, 1, day(0), day(-2), 1, None),
    ]


def test_largest_revision_breaks_ties_by_earliest(rows_of):
    runs = [
        make_issued_forecast(1, 0, [1.0, 7.0, 10.0]),
        make_issued_forecast(2, 1, [99.0, 99.0]),
        make_issued_forecast(3, 1, [nan, 5.0]),
        make_issued_forecast(4, 2, [10.0, inf], hours=2),
        make_issued_forecast(5, 2, [99.0, 99.0], hours=1),
    ]
    assert rows_of("forecast_revisions", issued_forecasts=runs) == [
        (1, day(0), 1, 1, 1, day(0), None),
        (1, day(1), 1, 7, 7, day(0), None),
        (1, day(2), 3, 10, 10, day(2), -5),
    ]


def test_shortfall_episode_ends_at_threshold_or_missing_value(rows_of):
    runs = [
        make_issued_forecast(1, 0, [100.0] * 6 + [None, 100.0, 0.0]),
        make_issued_forecast(2, 1, [200.0, None, None]),
    ]
    revenue_by_offset = {0: None, 1: 149, 2: 75, 3: 74, 5: 1, 6: 1, 7: -5, 8: -5}
    facts = [
        make_fact(1, offset, revenue) for offset, revenue in revenue_by_offset.items()
    ]
    assert rows_of(
        "revenue_shortfall_episodes", issued_forecasts=runs, offer_revenue=facts
    ) == [
        (1, day(0), day(1), 2, 149, 300, 151),
        (1, day(3), day(3), 1, 74, 100, 26),
        (1, day(5), day(5), 1, 1, 100, 99),
        (1, day(7), day(7), 1, -5, 100, 105),
    ]


def test_forecast_accuracy_uses_week_before_issue_as_baseline(rows_of):
    runs = [
        make_issued_forecast(1, 0, [14.0, 1.0, 99.0, *[None] * 4, 27.0]),
        make_issued_forecast(2, 20, [8.0], model="Old"),
        make_issued_forecast(3, 27, [8.0], model="repeats"),
        make_issued_forecast(4, 40, [8.0], model="unmet"),
        make_issued_forecast(5, 41, None),
    ]
    facts = [
        make_fact(1, offset, revenue)
        for offset, revenue in {-7: 12, 0: 10, 1: 5, 7: 30, 20: 5, 27: 5}.items()
    ]
    assert rows_of(
        "issued_forecast_accuracy", issued_forecasts=runs, offer_revenue=facts
    ) == [
        (1, "Old", 1, 3, 3, None),
        (1, "old", 3, -1, 11 / 3, 7 / 20),
        (1, "repeats", 1, 3, 3, None),
    ]


def test_gap_fill_interpolates_revenue_and_forward_fills_flags(rows_of):
    facts = [
        make_fact(1, 0, 30, None),
        make_fact(1, 3, None, True),
        make_fact(1, 5, 8, None),
        make_fact(2, None, 1),
    ]
    assert rows_of("fill_calendar_gaps", offer_revenue=facts) == [
        (1, day(0), 30, None, 0),
        (1, day(1), 20, None, 2),
        (1, day(2), 10, None, 2),
        (1, day(3), 0, True, 0),
        (1, day(4), 4, True, 1),
        (1, day(5), 8, True, 0),
    ]


def test_top_movers_keeps_five_per_direction_and_breaks_ties_by_market_id(rows_of):
    revenue_by_market = {
        1: 99,
        2: 99,
        3: 99,
        4: 99,
        5: 99,
        6: 90,
        7: 100,
        8: 110,
        9: 101,
    }
    facts = [
        row
        for market, revenue in revenue_by_market.items()
        for row in make_constant_history(market, -31, 31, revenue)
    ]
    markets = [
        {"market_id": 6, "market_name": "Six"},
        {"market_id": 9, "territory": "North"},
    ]
    assert rows_of("top_forecast_movers", offer_revenue=facts, markets=markets) == [
        ("North", "down", 1, 9, None, 700, 707, -7),
        ("unknown", "down", 1, 8, None, 700, 770, -70),
        ("unknown", "up", 1, 6, "Six", 700, 630, 70),
        *[
            ("unknown", "up", market + 1, market, None, 700, 693, 7)
            for market in (1, 2, 3, 4)
        ],
    ]


def test_recipient_audit_assigns_status_to_every_row(rows_of):
    # The email addresses are synthetic.
    cases = [
        (1, "a@test.example", "ok", False, False),
        (1, " A@Test.example ", "ok", False, True),
        (2, "a@test.example", "short_history", False, False),
        (9, "a@test", "no_facts", True, False),
        (None, "a@test.example", "company", False, False),
        (None, "a@test.example", "company", False, True),
        (None, "  ", "no_address", False, False),
        (1, None, "no_address", False, False),
    ]
    recipients = [
        {"recipient_id": recipient_id, "market_id": market, "email": email}
        for recipient_id, (market, email, *_) in enumerate(cases)
    ]
    facts = make_constant_history(1, -31, 31) + make_constant_history(2, -30, 31)
    actual = rows_of("recipient_audit", offer_revenue=facts, recipients=recipients)
    assert actual == [(recipient_id, *case) for recipient_id, case in enumerate(cases)]


def test_daily_rollup_sums_all_rows_and_takes_first_non_null_flag(rows_of):
    duplicate_row = make_fact(1, 0, 5, True, subscription_type=None)
    facts = [
        make_fact(1, 0, -20, None, row_seq=0),
        make_fact(1, 0, None, False),
        duplicate_row,
        duplicate_row,
    ]
    facts += [make_fact(1, 2, None, None), make_fact(1, None, 7)]
    daily_rows = rows_of("daily_rollup", offer_revenue=facts)
    assert daily_rows == [(1, day(0), -10, True), (1, day(2), 0, None)]


def test_lags_are_row_based_and_require_30_non_null_flags(rows_of):
    facts = (
        make_ramp_history(1, [], 32, stride=2)
        + make_constant_history(2, -31, -30, flag=None)
        + make_constant_history(2, -30, 1)
    )
    columns = (
        "market_id revenue flag revenue_lag_1 flag_lag_1 revenue_lag_30 flag_lag_30"
    )
    assert rows_of("lag_features", columns, offer_revenue=facts) == [
        (1, 31, False, 30, 1, 1, 0),
        (1, 32, True, 31, 0, 2, 1),
        (2, 100, False, 100, 0, 100, 0),
    ]
    # A lag equal to the split threshold takes the left branch.
    scored = rows_of(
        "score_trees",
        offer_revenue=facts,
        tree_nodes=make_tree_rows((1, 30.0, 7.0, 8.0)),
    )
    assert scored == [(1, day(-4), 31, 7), (1, day(-2), 32, 8), (2, day(0), 100, 8)]


def test_missing_days_shift_flag_plan_dates(rows_of):
    facts = [
        make_fact(1, offset, 1, flag)
        for offset, flag in ((-1, True), (0, None), (3, True), (4, False))
    ]
    assert rows_of("flag_plan", offer_revenue=facts) == [
        (1, 1, day(0), day(0), None, 0),
        (1, 2, day(3), day(1), True, 2),
        (1, 3, day(4), day(2), False, 2),
    ]


def test_history_requires_31_days_and_non_null_recent_flags(rows_of):
    facts = make_constant_history(1, -30, 5) + make_constant_history(
        1, -31, 0, subscription_type=6
    )
    facts += make_constant_history(1, -32, -31, flag=None, subscription_type=6)
    facts += make_constant_history(
        1, -60, -1, subscription_type=1
    ) + make_constant_history(1, -1, 0, flag=None, subscription_type=2)
    assert rows_of("validate_history", offer_revenue=facts) == [
        (1, "1_2", 60, 60, day(-1), 1, "null_history_flag"),
        (1, "3", 30, 30, day(-1), 0, "short_history"),
        (1, "6", 32, 32, day(-1), 0, "ok"),
        (1, "empty", 0, 0, None, 0, "short_history"),
        (1, "others", 0, 0, None, 0, "short_history"),
        (1, "total", 122, 60, day(-1), 0, "ok"),
    ]


def test_reporting_day_appears_twice_in_chart_and_once_in_extended_history(rows_of):
    facts = make_ramp_history(1, [True] + [False] * 30) + make_ramp_history(
        2, [True] * 30
    )
    points = rows_of(
        "actual_vs_forecast", "kind chart_date amount", offer_revenue=facts
    )
    assert len(points) == 62 and points[:1] + points[30:33] == [
        ("actual", day(-30), 2),
        ("actual", day(0), 999),
        ("forecast", day(0), 130),
        ("forecast", day(1), 100),
    ]
    history = rows_of(
        "extend_history", "report_date revenue flag is_predicted", offer_revenue=facts
    )
    assert len(history) == 62
    assert history[30:32] == [(day(-1), 31, False, False), (day(0), 130, True, True)]


def test_aligned_lags_use_predictions_one_step_earlier(rows_of):
    # This tree predicts 100 if the lagged revenue is at most 30, otherwise 10.
    trees = make_tree_rows((1, 30.0, 100.0, 10.0))
    tables = {"offer_revenue": make_ramp_history(1, [True] * 31), "tree_nodes": trees}
    steps = rows_of(
        "forecast_aligned_lags", "step prediction standard_prediction", **tables
    )
    assert steps[:4] == [(1, 10, 100), (2, 100, 10), (3, 10, 10), (4, 100, 100)]


def test_issued_reports_render_missing_values_as_na(rows_of):
    runs = [
        make_issued_forecast(1, 0, [9e6]),
        make_issued_forecast(2, 0, [3e6, 125_000.0]),
        make_issued_forecast(3, -7, [1e6, nan, 1e6]),
    ]
    tables = {
        "issued_forecasts": [*runs, make_issued_forecast(4, 7, [])],
        "offer_revenue": [make_fact(1, -2, 2e6)],
    }
    assert rows_of(
        "render_issued_reports", "run_id body", "template_name = 'brief'", **tables
    ) == [
        (2, "3.000.12 3.12 50.00"),
        (3, "1.00n/a n/a n/a"),
        (4, "n/an/a n/a n/a"),
    ]


def test_segment_shares_per_market_and_pooled_across_markets(rows_of):
    facts = segmented(1, -60, 44) + segmented(2, -60, 43)
    detail_rows = rows_of(
        "forecast_segment_detail", "market_id prediction share", offer_revenue=facts
    )
    assert detail_rows == [(1, 10, 0.2)] * 220
    partial_histories = segmented(1, -60, -30) + segmented(2, -30, 31)
    company_rows = rows_of(
        "company_segment_forecast", "prediction share", offer_revenue=partial_histories
    )
    assert company_rows == [(10, 0.2)] * 155


def test_quality_audit_counts_each_issue_once_per_row(rows_of):
    negative_row = make_fact(1, 0, -3, True)
    null_date_row = make_fact(1, None, None)
    facts = (
        [negative_row] * 3
        + [null_date_row] * 2
        + [make_fact(1, 0, 1, False), make_fact(1, 1, 0, None)]
    )
    assert rows_of("revenue_quality_audit", offer_revenue=facts) == [
        (1, 7, 3, -6, 1, 1, 1, 1, 1)
    ]


def test_unmapped_types_are_listed_in_numeric_order(rows_of):
    revenue_by_type = {3: 1, None: 2, 99: 4, 100: None, 0: 8}
    facts = [
        make_fact(1, 3, revenue, subscription_type=code)
        for code, revenue in revenue_by_type.items()
    ]
    assert rows_of(
        "unmapped_revenue", offer_revenue=[*facts, make_fact(1, 4, None)]
    ) == [
        (1, date(2023, 9, 1), 15, 1, 2, 12, "0,99,100"),
        (1, date(2023, 10, 1), 0, 0, 0, 0, ""),
    ]


def test_arrival_delay_increments_at_utc_midnight(rows_of):
    facts = [
        make_fact(1, 0, 5, loaded_at=make_timestamp(0, hours))
        for hours in (-1e-6, 0, 23.999, 24)
    ]
    assert rows_of(
        "late_arrival_profile", offer_revenue=[*facts, facts[0], make_fact(1, None, 1)]
    ) == [
        ("unknown", -1, 1, 5, 0.25),
        ("unknown", 0, 2, 10, 0.75),
        ("unknown", 1, 1, 5, 1),
    ]


def test_scaler_range_bounds_are_inclusive(rows_of):
    scaler_params = {
        "x_centre": [2.0] * 61,
        "x_scale": [4.0] * 61,
        "y_centre": 10.0,
        "y_scale": 20.0,
    }
    scalers = [row | scaler_params for row in SETTINGS["segment_scalers"]]
    facts = [
        make_fact(1, 0, 10),
        make_fact(1, 1, 30),
        make_fact(2, 0, None),
        make_fact(2, 1, 50),
    ]
    assert rows_of("scaler_drift", offer_revenue=facts, segment_scalers=scalers) == [
        ("3", date(2023, 9, 1), 4, 1, 1, 1, -0.5, 0.625, 2)
    ]
    tables = {
        "offer_revenue": [*segmented(1, -60, 31), make_fact(1, -2, 4)],
        "segment_scalers": scalers,
    }
    scaled = rows_of("scale_features", "*", "segment = '3' AND feature < 4", **tables)
    assert [row[2:] for row in scaled] == [
        (0, 0, -0.5),
        (1, 14, 3),
        (2, 0, -0.5),
        (3, 10, 2),
    ]


def test_only_features_used_in_splits_have_importance(rows_of):
    # The mean flag equals the split threshold, so substituting it predicts 100 for both days.
    facts = make_constant_history(1, -30, 1) + make_constant_history(1, 1, 2, 134, True)
    importances = rows_of("feature_importance", offer_revenue=facts)
    assert importances == [(0, 2, 2, 17), *[(n, 2, 2, 2) for n in range(1, 61)]]


def test_each_scenario_gains_30_per_flagged_day(rows_of):
    facts = make_ramp_history(1, [True] + [False] * 29 + [True])
    assert rows_of("what_if_flag_scenarios", offer_revenue=facts) == [
        (1, "all_off", 0, 700, 3_100, 0),
        (1, "all_on", 31, 910, 4_030, 930),
        (1, "planned", 2, 730, 3_160, 60),
        (1, "weekends", 8, 760, 3_340, 240),
    ]


def test_every_rollup_grain_sums_to_company_total(rows_of):
    facts = [
        row for market in (1, 2, 3) for row in segmented(market, -60, 31)
    ] + make_constant_history(4, -60, 31)
    markets = [
        {"market_id": market, "territory": territory}
        for market, territory in ((1, "a"), (2, None), (4, "b"))
    ]
    predicate = f"forecast_date = '{day(0)}' AND segment IN ('3', 'all')"
    actual = rows_of(
        "territory_forecast_rollup",
        "*",
        predicate,
        offer_revenue=facts,
        markets=markets,
    )
    assert [row[:3] + row[4:] for row in actual] == [
        ("company", "all", "all", 3, 150),
        ("segment", "all", "3", 3, 30),
        ("territory", "a", "all", 1, 50),
        ("territory", "unknown", "all", 2, 100),
        ("territory_segment", "a", "3", 1, 10),
        ("territory_segment", "unknown", "3", 2, 20),
    ]


@pytest.mark.parametrize("third, reconciled", [(60.0, 60), (-40.0, 20), (-50.0, 20)])
def test_reconciliation_splits_total_evenly_unless_segment_sum_is_positive(
    rows_of, third, reconciled
):
    scalers = CONSTANT_NETWORKS["segment_scalers"]
    scalers = [
        row | {"y_centre": third} if row["segment"] == "3" else row for row in scalers
    ]
    tables = {"offer_revenue": segmented(1, -60, 31), "segment_scalers": scalers}
    [row] = rows_of(
        "reconcile_segments_to_total", "*", "step = 1 AND segment = '3'", **tables
    )
    assert row[3:] == (third, 100, reconciled)


def test_month_end_projection_forecasts_remaining_four_days(rows_of):
    facts = (
        make_constant_history(1, -58, 31)
        + make_constant_history(2, -31, 31, 0)
        + make_constant_history(3, -27, 0, 1)
    )
    assert rows_of("month_end_projection", offer_revenue=facts) == [
        (1, 2_600, 3_100, 400, 3_000, pytest.approx(30 / 31)),
        (2, 0, 0, 400, 400, None),
        (3, 26, 1, None, None, None),
    ]


def test_lag_correlation_requires_three_pairs_and_nonzero_variance(rows_of):
    facts = [make_fact(1, -3 * i, i % 2) for i in range(6)] + make_constant_history(
        2, -4, 0
    )
    assert rows_of("lag_correlations", "*", "lag_no < 4", offer_revenue=facts)[:4] == [
        (1, 1, 4, pytest.approx(-1)),
        (1, 2, 3, pytest.approx(1)),
        (1, 3, 2, None),
        (2, 1, 3, None),
    ]


def test_subscription_type_correlation_requires_31_shared_dates(rows_of):
    def make_linear_series(
        market: int, code: int, slope: int, n_days: int = 31
    ) -> list[dict]:
        return [
            make_fact(market, offset, slope * offset, subscription_type=code)
            for offset in range(-n_days, 2)
        ]

    facts = (
        make_linear_series(1, 1, 1)
        + make_linear_series(1, 2, 3)
        + make_linear_series(1, 99, -1)
        + make_linear_series(1, 3, 0)
    )
    facts += (
        make_linear_series(2, 1, 1)
        + make_linear_series(2, 2, -2)
        + make_linear_series(2, 6, 1, n_days=30)
    )
    assert rows_of("subscription_type_correlations", offer_revenue=facts) == [
        (1, 2, 2, pytest.approx(0), True),
        (1, 99, 1, pytest.approx(-1), False),
        (2, 99, 1, pytest.approx(-1), False),
    ]


def test_uplift_requires_flagged_and_unflagged_days_and_positive_baseline(rows_of):
    facts = (
        make_constant_history(1, -9, -7, 30, True)
        + make_constant_history(1, -7, -4, 20)
        + make_constant_history(1, -4, 2, 999, None)
    )
    facts += (
        make_constant_history(2, -2, -1, 5, True)
        + make_constant_history(2, -1, 0, 0)
        + make_constant_history(3, -1, 1, 5, True)
    )
    assert rows_of("flag_uplift", offer_revenue=facts) == [
        (1, "3", 2, 3, 30, 20, 1.5),
        (2, "3", 1, 1, 5, 0, None),
        (3, "3", 1, 0, 5, None, None),
    ]
