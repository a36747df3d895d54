"""Trained models serve forecasts, reports and requests with the lag offset used in training."""

from pathlib import Path
from statistics import fmean, median

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, run_sql, fetch_sql_rows
from tests.support.made_up import (
    day,
    make_fact,
    make_timestamp,
    make_ramp_history,
    make_tree_rows,
)
from tests.support.plain import group_rows_by
from tillcast.operators.runs import explode_steps
from tillcast.plans import (
    forecasts,
    releases,
    releases_sql,
    reports,
    requests,
    training,
)
from tillcast.plans.shared_sql import AS_OF
from tillcast.sources.model_store import ModelStore, chosen_forecaster
from tillcast.sources.publications import DailyPublisher
from tillcast.sources.tables import SCHEMAS, Tables, create_small_df
from tillcast.training.boosting import BoostingSettings

FAST_BOOSTING_SETTINGS = BoostingSettings(n_trees=1, max_depth=2, min_leaf_rows=1)

# Synthetic mailing list.
RECIPIENTS = [{"recipient_id": 1, "market_id": 1, "email": "a@test.example"}]


def read_published_rows(spark, folder: str, table: str) -> list[tuple]:
    """Return (forecaster name, row) pairs from `table` across all forecasters' reports."""
    publications = {
        path.name: DailyPublisher(spark, str(path)).read()
        for path in Path(folder).iterdir()
    }
    return [
        (name, row)
        for name, tables in publications.items()
        for row in tables[table].collect()
    ]


def test_report_uses_lag_offset_from_training(spark, folder_with, output):
    # Revenue alternates, so lags that are off by a day would swap today and tomorrow.
    folder = folder_with(
        offer_revenue=[
            make_fact(1, offset, 100 + 100 * (offset % 2)) for offset in range(-60, 31)
        ]
    )
    training.train_total_model(spark, folder, output, settings=FAST_BOOSTING_SETTINGS)
    training.retrain_and_forecast(
        spark, folder, output, settings=FAST_BOOSTING_SETTINGS
    )
    for model_subdir, lag_offset in (
        ("total_model", 0),
        (f"forecast_model/{day(0)}", 1),
    ):
        model_dir = f"{output}/{model_subdir}"
        assert (
            chosen_forecaster(Tables(spark, folder), "total", model_dir).lag_offset
            == lag_offset
        )
        [report] = reports.daily_report(spark, folder, model_dir=model_dir).collect()
        assert (report.today, report.tomorrow, report.week) == (100, 200, 1_000)


def test_job_serves_requested_version_or_defaults_to_active_version(
    spark, folder_with, output
):
    request = {"request_id": 1, "market_id": 1, "forecaster": "total", "as_of": day(0)}
    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 31), forecast_requests=[request]
    )
    store = ModelStore(spark, output)
    tables = Tables(spark, folder)
    for leaf_value in (10.0, 20.0):
        trees_df = create_small_df(
            spark, make_tree_rows(leaf_value), SCHEMAS["tree_nodes"]
        )
        store.save(
            trees_df, tables.read("segment_scalers"), tables.read("segment_networks")
        )

    def get_prediction(job, **kwargs) -> float:
        return job(spark, folder, model_dir=output, **kwargs).first().prediction

    assert get_prediction(forecasts.forecast_total) == 20
    assert get_prediction(requests.serve_forecast_requests, model_version=0) == 10
    store.release(0, make_timestamp(0))
    store.release(1, make_timestamp(100_000))
    assert get_prediction(forecasts.forecast_total) == 10
    with pytest.raises(FileNotFoundError):
        store.release(2, make_timestamp(1))
    with pytest.raises(ValueError, match="lag offsets"):
        store.save(tables.read("tree_nodes"), lag_offsets={"total": 2})


def test_forecaster_overwrites_only_its_own_messages(spark, folder_with, output):
    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 31), recipients=RECIPIENTS
    )
    first_run_df = reports.report_with_forecaster(spark, folder, output).select(
        "forecaster", "today"
    )
    expected = {**dict(first_run_df.collect()), "custom": 5}
    reports.report_with_forecaster(
        spark, folder, output, forecasters=[lambda n, *_: [5] * n]
    )

    def read_by_forecaster(table: str, column: str) -> dict:
        rows = read_published_rows(spark, f"{output}/forecaster_reports", table)
        return {name: row[column] for name, row in rows}

    assert read_by_forecaster("outbox", "today") == expected and set(expected) == {
        "total",
        "custom",
    }
    assert read_by_forecaster("rejections", "reason") == {"segmented": "few_rows"}
    assert (
        len(read_published_rows(spark, f"{output}/forecaster_reports", "charts"))
        == 2 * 62
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_report_outbox,
        reports.company_daily_report,
        reports.backfill_report_outbox,
    ],
)
def test_every_report_accepts_forecaster_override(spark, sample_dir, job):
    custom_rows = job(
        spark, sample_dir, forecaster=lambda n, *_: [1_234_560_000] * n
    ).collect()
    assert custom_rows and all("1234.56" in str(row) for row in custom_rows)
    assert job(spark, sample_dir, forecaster="segmented").count() <= len(custom_rows)


def test_both_forecasters_beat_baseline_and_are_trained_once(spark, sample_dir, output):
    first_run = releases.train_and_report(spark, sample_dir, output).toArrow()
    actuals_sql = f"""SELECT market_id, sum(revenue)::DOUBLE AS week FROM offer_revenue
        WHERE report_date BETWEEN {AS_OF} AND {AS_OF} + 6 GROUP BY ALL"""
    weekly_revenue = {
        row["market_id"]: row["week"] for row in fetch_sql_rows(actuals_sql, sample_dir)
    }
    by_forecaster = group_rows_by(first_run.to_pylist(), "forecaster")
    assert set(by_forecaster) == {"total", "segmented"}
    for rows in by_forecaster.values():
        actuals = [weekly_revenue[row["market_id"]] for row in rows]
        error = median(abs(row["week"] - actual) for row, actual in zip(rows, actuals))
        assert error <= median(abs(fmean(actuals) - actual) for actual in actuals) / 2
    n_messages = len(read_published_rows(spark, f"{output}/trained_reports", "outbox"))
    assert sum(first_run["messages"].to_pylist()) == n_messages > 0

    rerun_df = releases.train_and_report(
        spark, sample_dir, output, tree_settings=FAST_BOOSTING_SETTINGS
    )
    assert_same_rows(rerun_df, first_run)
    assert len(list(Path(output, "trained_models", str(day(0))).glob("0*"))) == 1


def test_networks_are_skipped_when_segment_has_no_training_examples(spark, folder_with):
    request = {"request_id": 1, "market_id": 1, "forecaster": "total", "as_of": day(0)}
    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 31),
        forecast_requests=[{**request, "requested_at": make_timestamp(1)}],
    )
    [row] = releases.train_and_report(
        spark, folder, tree_settings=FAST_BOOSTING_SETTINGS
    ).collect()
    assert (row.forecaster, row.train_rows, row.today, row.messages) == (
        "total",
        1,
        31,
        0,
    )
    assert releases.serve_model_releases(spark, folder).first().model_version == 1


def test_requests_are_served_by_version_active_at_request_time(
    spark, folder_with, output
):
    subscription_types = [codes[0] for codes in made_up.SEGMENTS.values()]
    facts = [
        make_fact(
            1,
            offset,
            1e5 + 1e4 * (offset % 5) * code,
            offset % 3 == 0,
            subscription_type=code,
        )
        for offset in range(-70, 0)
        for code in subscription_types
    ]
    base_request = {
        "market_id": 1,
        "as_of": day(-3),
        "n_days": 2,
        "planned_flags": [True, False],
    }
    request_times = [
        make_timestamp(0, -1e-6),
        make_timestamp(0),
        make_timestamp(28, -1e-6),
        make_timestamp(28),
    ]
    request_rows = [
        {
            **base_request,
            "request_id": 10 * i + len(name),
            "forecaster": name,
            "requested_at": requested_at,
        }
        for i, requested_at in enumerate(request_times)
        for name in ("total", "segmented", "typo")
    ]
    folder = folder_with(offer_revenue=facts, forecast_requests=request_rows * 2)
    for _ in range(2):
        responses_df = releases.serve_model_releases(spark, folder, output)
    expected = run_sql(releases_sql.VERSIONS_IN_SERVICE, folder)
    assert_same_rows(
        responses_df.drop("prediction"), expected.drop_columns("prediction")
    )
    expected_unchanged = run_sql(
        f"FROM ({releases_sql.VERSIONS_IN_SERVICE}) WHERE lag_offset = 1", folder
    )
    assert_same_rows(responses_df.filter("lag_offset = 1"), expected_unchanged)
    assert spark.read.parquet(f"{output}/releases/refused_requests").count() == 4

    training.fit_segment_output_layers(spark, folder, output)
    tables = Tables(spark, folder)
    refitted_forecaster = chosen_forecaster(
        tables, "segmented", f"{output}/segment_models"
    )
    runs_df = refitted_forecaster.prepare(
        tables.facts(), day(-3), 2, plan=[True, False]
    )
    steps_df = explode_steps(refitted_forecaster.forecast(runs_df))
    served_df = responses_df.filter("lag_offset = 0").select("step", "prediction")
    assert_same_rows(served_df, steps_df.union(steps_df).select("step", "prediction"))
    store = ModelStore(spark, f"{output}/releases/models")
    assert store.releases()[1:] == [
        (make_timestamp(0), 2),
        (make_timestamp(28), 1),
    ] and store.has(2)
