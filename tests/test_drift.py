"""Tests for drift monitoring: point-in-time reviews, retraining triggers and restart recovery."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from statistics import fmean, median

import pytest

from tests.support.compare import assert_same_rows, run_sql, fetch_sql_rows
from tests.support.folders import append_file
from tests.support.made_up import day, make_fact, make_timestamp, make_tree_rows
from tests.support.plain import build_tree_predictor
from tillcast.plans.shared_sql import days, examples
from tillcast.sources.day_store import DayStore
from tillcast.sources.model_store import ModelStore
from tillcast.sources.tables import Tables
from tillcast.streaming.results_sql import STORED_MODEL_REVIEWS
from tillcast.streaming.retraining import retrain_on_drift, retrain_on_drifting_revenue
from tillcast.training import drift
from tillcast.training.boosting import BoostingSettings
from tillcast.training.continuation import UpdateSettings
from tillcast.training.drift import DriftPolicy

FAST_DRIFT_POLICY = DriftPolicy(
    14, 0.5, UpdateSettings(BoostingSettings(n_trees=1, max_depth=2), 0.99)
)


def make_drifting_feed(revenue_after_change, end: int = 0) -> list[dict]:
    """Build facts for 12 markets earning about 100 a day until 42 days before the as-of date."""
    rng = random.Random(8)
    return [
        make_fact(
            market,
            offset,
            rng.gauss(100, 3) if offset < -42 else revenue_after_change(rng, offset),
        )
        for offset in range(-80, end)
        for market in range(12)
    ]


def collect_decisions(reviews_df) -> list[tuple]:
    return [(row.decision, row.model_version) for row in sorted(reviews_df.collect())]


def test_sample_reviews_follow_policy_and_challengers_beat_baselines(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    reviews_df = retrain_on_drift(spark, data_dir)
    expected = run_sql(STORED_MODEL_REVIEWS, data_dir)
    assert_same_rows(
        reviews_df.select(reviews_df.columns[:4]), expected.drop_columns("naive_error")
    )

    reviews, version = sorted(reviews_df.collect()), 1
    for i, row in enumerate(reviews):
        assert row.usual_error == (
            median(prior.live_error for prior in reviews[:i]) if i else None
        )
        should_retrain = (
            i > 0 and row.train_rows > 0 and row.live_error > 1.25 * row.usual_error
        )
        assert (
            (row.challenger_error is not None)
            == should_retrain
            == (row.decision != "kept")
        )
        assert (row.decision == "promoted") == (
            should_retrain and row.challenger_error < row.live_error
        )
        assert (row.live_error == row.stored_error) == (version == 1)
        version += row.decision == "promoted"
        assert row.model_version == version
    naive_errors = {
        row["review_date"]: row["naive_error"] for row in expected.to_pylist()
    }
    retrained = [row for row in reviews if row.decision != "kept"]
    assert version > 1 and all(
        row.challenger_error < naive_errors[row.review_date] for row in retrained
    )
    assert fmean(row.challenger_error - row.stored_error for row in retrained) < 0


def test_later_challenger_aggregates_only_series_tails_and_new_loads(
    spark, folder_with, output, monkeypatch
):
    feed = [make_fact(1, offset, 1) for offset in range(-200, 28)]
    feed += [
        make_fact(1, offset, 10, loaded_at=make_timestamp(3))
        for offset in (-150, -44, -20)
    ]
    feed += [make_fact(1, -10, 100, loaded_at=make_timestamp(28))]
    day_store = DayStore(spark, f"{output}/days")
    original_pack = drift.pack_series
    input_counts = []
    day_store.append(Tables(spark, folder_with(offer_revenue=feed)).facts(), 0)

    def spy_pack_series(loads_df):
        input_counts.append(loads_df.count())
        return original_pack(loads_df)

    monkeypatch.setattr(drift, "pack_series", spy_pack_series)
    monitor = drift.DriftMonitor(
        day_store, ModelStore(spark, f"{output}/models"), FAST_DRIFT_POLICY
    )
    [series] = monitor._unseen_days(day(28), promoted_on=day(0)).collect()
    expected = [
        (day(offset), 11 if offset in (-44, -20) else 1) for offset in range(-44, 14)
    ]
    assert [(row.report_date, row.revenue) for row in series.days] == expected
    assert input_counts[0] < len(feed) / 3


def test_each_sustained_drift_promotes_model_trained_only_on_new_days(
    spark, folder_with, output, monkeypatch
):
    feed = make_drifting_feed(
        lambda rng, offset: rng.gauss(150 if offset < 14 else 220, 3), end=42
    )
    data_dir = folder_with(drifting_revenue=feed, tree_nodes=make_tree_rows(100.0))
    date_ranges = []
    original_boost = drift.continue_boosting

    def spy_continue_boosting(base_model, examples_df, *args):
        date_ranges.append(
            tuple(
                examples_df.selectExpr("min(report_date)", "max(report_date)").first()
            )
        )
        if len(date_ranges) == 3:
            raise KeyboardInterrupt
        return original_boost(base_model, examples_df, *args)

    monkeypatch.setattr(drift, "continue_boosting", spy_continue_boosting)
    with pytest.raises(KeyboardInterrupt):
        retrain_on_drift(spark, data_dir, output, policy=FAST_DRIFT_POLICY)
    reviews = sorted(
        retrain_on_drift(spark, data_dir, output, policy=FAST_DRIFT_POLICY).collect()
    )
    assert date_ranges.pop(2) == date_ranges[2]

    train_start = day(-50)
    for row, date_range in zip(
        [row for row in reviews if row.decision != "kept"], date_ranges, strict=True
    ):
        assert date_range == (train_start, day((row.review_date - day(15)).days))
        if row.decision == "promoted":
            train_start = day((row.review_date - day(14)).days)
    halved_error_dates = [
        r.review_date for r in reviews if (r.challenger_error or 1) < r.live_error / 2
    ]
    assert halved_error_dates == [day(-14), day(42)]

    store = ModelStore(spark, f"{output}/drift_watch/drifting_revenue/models")
    assert store.in_service() == reviews[-1].model_version
    assert len(list(Path(store.versions.path).glob("0*"))) == reviews[-1].model_version
    predict = build_tree_predictor(
        store.load().read("tree_nodes").toArrow().to_pylist()
    )
    recent_rows = fetch_sql_rows(f"FROM {examples(days('drifting_revenue'))}", data_dir)
    recent_rows = [
        row for row in recent_rows if day(28) <= row["report_date"] < day(41)
    ]
    total_abs_error = sum(
        abs(predict(row["x"]) - float(row["actual"])) for row in recent_rows
    )
    total_revenue = float(sum(row["actual"] for row in recent_rows))
    assert reviews[-1].challenger_error == pytest.approx(
        total_abs_error / total_revenue
    )

    files_before = set(Path(output).rglob("*.parquet"))
    assert (
        sorted(
            retrain_on_drift(
                spark, data_dir, output, policy=FAST_DRIFT_POLICY
            ).collect()
        )
        == reviews
    )
    assert set(Path(output).rglob("*.parquet")) == files_before


def test_review_uses_only_data_loaded_before_review_date(spark, folder_with, output):
    late_facts = [
        make_fact(m, offset, 60, loaded_at=make_timestamp(-14))
        for m in range(12)
        for offset in range(-28, -15)
    ]
    feed = make_drifting_feed(lambda rng, _: rng.gauss(100, 3)) + late_facts
    feed.sort(key=lambda row: row["loaded_at"])
    data_dir = folder_with(tree_nodes=make_tree_rows(100.0))
    for start in range(0, len(feed), 400):
        append_file(data_dir, "drifting_revenue", feed[start : start + 400])
        incremental_df = retrain_on_drift(
            spark, data_dir, output, policy=FAST_DRIFT_POLICY
        )
    assert_same_rows(
        incremental_df, retrain_on_drift(spark, data_dir, policy=FAST_DRIFT_POLICY)
    )
    assert collect_decisions(incremental_df) == [("kept", 1)] * 4


def test_scores_market_reporting_every_third_day(spark, folder_with):
    facts = [make_fact(1, 3 * i, 80) for i in range(-80, 0)] + [
        make_fact(2, 0, 1, report_date=date.max)
    ]
    data_dir = folder_with(offer_revenue=facts, tree_nodes=make_tree_rows(100.0))
    reviews = sorted(retrain_on_drift(spark, data_dir, feed="offer_revenue").collect())
    assert {row.live_error for row in reviews} == {0.25}
    # Four of the 50 examples are loaded on a review date, too late for their review period.
    assert sum(row.recent_rows for row in reviews) == 46
    assert (reviews[-1].recent_rows, reviews[-1].train_rows) == (4, 46)


def test_drifting_revenue_job_uses_forecast_lag_offset(spark, folder_with):
    # These trees predict their first lag, which is correct only if the latest day is skipped.
    facts = [
        make_fact(1, offset, (100 if offset % 2 else 200) + 30 * (offset >= -28))
        for offset in range(-75, 0)
    ]
    data_dir = folder_with(
        drifting_revenue=facts, tree_nodes=make_tree_rows((1, 150.0, 100.0, 200.0))
    )
    reviews_df = retrain_on_drifting_revenue(spark, data_dir)
    assert [row.live_error for row in sorted(reviews_df.collect())][:2] == [0, 0]
    assert collect_decisions(reviews_df) == [
        ("kept", 1),
        ("kept", 1),
        ("refused", 1),
        ("promoted", 2),
    ]


def test_transient_drift_keeps_current_model(spark, folder_with):
    facts = [
        make_fact(m, offset, 300 if -28 <= offset < -14 else 100)
        for m in range(5)
        for offset in range(-80, 0)
    ]
    data_dir = folder_with(drifting_revenue=facts, tree_nodes=make_tree_rows(100.0))
    reviews_df = retrain_on_drift(spark, data_dir, policy=FAST_DRIFT_POLICY)
    assert collect_decisions(reviews_df) == [
        ("kept", 1),
        ("kept", 1),
        ("refused", 1),
        ("kept", 1),
    ]


@pytest.mark.parametrize("lag_offset", [0, 1])
def test_promoted_model_scores_only_its_serving_periods(
    spark, folder_with, monkeypatch, lag_offset
):
    feed = make_drifting_feed(lambda rng, offset: rng.gauss(150, 3), end=14)
    data_dir = folder_with(drifting_revenue=feed, tree_nodes=make_tree_rows(100.0))
    errors_per_call = []
    original_errors = drift._errors

    def spy_errors(trees, recent_df):
        errors_per_call.append(original_errors(trees, recent_df))
        return errors_per_call[-1]

    monkeypatch.setattr(drift, "_errors", spy_errors)
    reviews_df = retrain_on_drift(
        spark, data_dir, policy=replace(FAST_DRIFT_POLICY, lag_offset=lag_offset)
    )
    assert reviews_df.filter("model_version > 1").count() > 2
    assert {len(periods) for periods in errors_per_call[1:]} == {1}
