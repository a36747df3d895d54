"""Stateful jobs produce the same rows when rerun, interrupted or run incrementally."""

import random
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import append_file
from tests.support.made_up import (
    correction,
    day,
    make_fact,
    make_timestamp,
    make_ramp_history,
    make_tree_rows,
)
from tillcast.plans import (
    archive,
    archive_sql,
    maintenance,
    maintenance_sql,
    reports,
    requests,
)
from tillcast.sources import files
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.publications import DailyPublisher

# Synthetic mailing list.
RECIPIENTS = [
    {"recipient_id": recipient_id, "market_id": market_id, "email": email}
    for recipient_id, (market_id, email) in enumerate(
        [
            (1, "a@test.example"),
            (1, "a@test.example"),
            (None, "b@test.example"),
            (None, " "),
        ]
    )
]


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_daily_job_overwrites_only_its_run_date(spark, awkward_dir, output):
    yesterday_count = reports.daily_report_outbox(
        spark, awkward_dir, output, day(-1)
    ).count()
    first_run = reports.daily_report_outbox(spark, awkward_dir, output).toArrow()
    assert_same_rows(reports.daily_report_outbox(spark, awkward_dir, output), first_run)
    assert yesterday_count > 0
    publisher = DailyPublisher(spark, f"{output}/daily_messages")
    assert publisher.read()["outbox"].count() == yesterday_count + len(first_run)

    def read_today(table):
        return publisher.read([day(0)])[table].drop("as_of")

    expected_reasons = {4: "short_history", 9: "bad_lines", 22: "plan_length"}
    assert dict(read_today("rejections").collect()) == expected_reasons
    point_counts = dict(read_today("charts").groupBy("market_id").count().collect())
    assert point_counts == {3: 62, 14: 62, 16: 62}


def test_company_report_is_cleared_when_rerun_rejects_it(spark, folder_with, output):
    def read_published(table):
        return DailyPublisher(spark, f"{output}/company_report").read()[table].collect()

    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 31), recipients=RECIPIENTS
    )
    for _ in range(2):
        [report] = reports.company_daily_report(spark, folder, output).collect()
    [message] = read_published("outbox")
    assert message.email == "b@test.example"
    assert f"={report.weekly_revenue}|{report.percentage_change}|" in message.body
    assert len(read_published("charts")) == 62

    short_history_dir = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 30), recipients=RECIPIENTS
    )
    assert (
        reports.company_daily_report(spark, short_history_dir, output).collect() == []
    )
    assert read_published("outbox") == read_published("charts") == []


def test_backfill_resumes_from_incomplete_dates(
    spark, folder_with, output, monkeypatch
):
    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 31, n_days=35),
        recipients=RECIPIENTS,
    )
    expected = reports.backfill_report_outbox(spark, folder).toArrow()
    original_mark = files.mark

    def interrupt_before_marker(session, path):
        if path.endswith(str(day(-2))):
            raise KeyboardInterrupt
        original_mark(session, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "mark", interrupt_before_marker)
        reports.backfill_report_outbox(spark, folder, output, days_per_pass=3)
    completed_files = list_parquet_files(f"{output}/backfill_outbox/as_of={day(-3)}")
    assert_same_rows(reports.backfill_report_outbox(spark, folder, output), expected)
    assert completed_files and completed_files <= list_parquet_files(output)

    other_files = list_parquet_files(output) - completed_files
    reports.backfill_report_outbox(spark, folder, output, day(-3), day(-3), redo=True)
    assert other_files <= list_parquet_files(
        output
    ) and not completed_files & list_parquet_files(output)
    assert_same_rows(reports.backfill_report_outbox(spark, folder, output), expected)


def rejected_markets(spark, output):
    return DailyPublisher(spark, f"{output}/daily_figures").read()["rejections"]


def refused_requests(spark, output):
    return spark.read.parquet(f"{output}/refused_requests")


@pytest.mark.parametrize(
    "job, side_table",
    [
        (reports.daily_report, rejected_markets),
        (requests.serve_forecast_requests, refused_requests),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, output, job, side_table):
    first_run = job(spark, awkward_dir, output).toArrow()
    rejections = side_table(spark, output).toArrow()
    assert len(rejections) > 0
    assert_same_rows(job(spark, awkward_dir, output), first_run)
    assert_same_rows(side_table(spark, output), rejections)


def test_republishing_overwrites_only_current_partition(spark, awkward_dir, output):
    archive.publish_forecasts(spark, awkward_dir, output)
    earlier_files = list_parquet_files(output) - list_parquet_files(
        f"{output}/forecast_archive/as_of={day(0)}"
    )
    rerun_df = archive.publish_forecasts(spark, awkward_dir, output)
    assert_same_rows(rerun_df, run_sql(archive_sql.PUBLISH_FORECASTS, awkward_dir))
    assert earlier_files and earlier_files <= list_parquet_files(output)


def test_corrections_merge_in_any_order(
    spark, awkward_tables, awkward_dir, folder_with, output
):
    facts = awkward_tables["offer_revenue"]
    corrections = awkward_tables["revenue_corrections"]
    shuffled = random.Random(2).sample(corrections, len(corrections))
    for batch in (shuffled[::3], shuffled[1::3], shuffled[2::3], shuffled[::2]):
        folder = folder_with(offer_revenue=facts, revenue_corrections=batch)
        merged_df = maintenance.merge_revenue_corrections(spark, folder, output)
    assert_same_rows(
        merged_df, run_sql(maintenance_sql.MERGE_REVENUE_CORRECTIONS, awkward_dir)
    )
    [replayed_commit_dir] = Path(output, "fact_ledger").glob("*3-changes-*")
    assert not list_parquet_files(str(replayed_commit_dir))


def test_incremental_rollup_is_independent_of_load_batching(spark, awkward_dir, output):
    for cutoff_date in (day(-40), day(-40), day(-50), day(-1), day(0), None, None):
        versions_df = maintenance.incremental_daily_rollup(
            spark, awkward_dir, output, cutoff_date, n_runs=1
        )
    assert_same_rows(
        versions_df, run_sql(maintenance_sql.INCREMENTAL_DAILY_ROLLUP, awkward_dir)
    )
    assert len(list(Path(output, "day_versions").glob("0*"))) == 4


def test_only_corrected_markets_are_reforecast(
    spark, awkward_tables, folder_with, output
):
    corrections = awkward_tables["revenue_corrections"]
    folder = folder_with(
        offer_revenue=awkward_tables["offer_revenue"],
        revenue_corrections=corrections[::2],
    )
    maintenance.reforecast_after_corrections(spark, folder, output)
    append_file(folder, "revenue_corrections", corrections[1::2])
    changes_df = maintenance.reforecast_after_corrections(spark, folder, output)
    assert_same_rows(
        changes_df, run_sql(maintenance_sql.REFORECAST_AFTER_CORRECTIONS, folder)
    )

    path = f"{output}/current_forecasts/{day(0)}"
    table = KeyedTable(spark, path, "market_id long", ["market_id"])
    stored_ids = {row.market_id for row in table.read().collect()}
    last_commit_df = spark.read.parquet(table.versions.latest().path)
    rewritten_ids = {row.market_id for row in last_commit_df.collect()}
    assert {3, 4} <= stored_ids and 9 not in stored_ids
    assert {4, 9} <= rewritten_ids and 3 not in rewritten_ids


def test_market_reverts_when_its_correction_is_superseded(spark, folder_with, output):
    misassigned_fact = make_fact(3, -31, 5)
    facts = (
        make_ramp_history(1, [True] * 31, n_days=30)
        + make_ramp_history(2, [True] * 31, n_days=30)
        + [misassigned_fact]
    )
    folder = folder_with(offer_revenue=facts)
    for market_id in (1, 2):
        reassignment = correction(
            market_id, misassigned_fact, hours=market_id, market_id=market_id
        )
        append_file(folder, "revenue_corrections", [reassignment])
        changes_df = maintenance.reforecast_after_corrections(spark, folder, output)
        assert {row.market_id for row in changes_df.collect()} == {market_id}


def test_partial_load_date_is_completed_by_later_run(spark, folder_with, output):
    folder = folder_with(
        offer_revenue=[make_fact(1, 0, 1, loaded_at=make_timestamp(0, 23))]
    )
    for revenue, loaded_at, expected_total in [
        (10, (1, 5), 11),
        (5, (1, 15), 16),
        (2, (3, 0), 18),
    ]:
        append_file(
            folder,
            "offer_revenue",
            [make_fact(1, 0, revenue, loaded_at=make_timestamp(*loaded_at))],
        )
        versions_df = maintenance.incremental_daily_rollup(spark, folder, output)
        assert versions_df.filter("valid_to IS NULL").first().revenue == expected_total
        assert_same_rows(
            versions_df, run_sql(maintenance_sql.INCREMENTAL_DAILY_ROLLUP, folder)
        )


def test_late_runs_update_archived_dates_but_not_published_dates(
    spark, folder_with, output
):
    def make_run(run_id, market_id, as_of_offset, prediction):
        run = {
            "run_id": run_id,
            "market_id": market_id,
            "as_of": day(as_of_offset),
            "model_name": "old",
        }
        return {**run, "issued_at": make_timestamp(run_id), "predictions": [prediction]}

    runs = [make_run(1, 1, -7, 1.0), make_run(2, 1, -14, 9.0)]
    folder = folder_with(
        offer_revenue=make_ramp_history(1, [True] * 32), issued_forecasts=runs
    )
    archive.publish_forecasts(spark, folder, output)
    unaffected_files = list_parquet_files(f"{output}/forecast_archive/as_of={day(-14)}")

    late_runs = [
        make_run(3, 1, -7, 2.0),
        make_run(4, 2, -7, 3.0),
        make_run(5, 1, 0, 4.0),
    ]
    append_file(folder, "issued_forecasts", late_runs)
    rerun_df = archive.publish_forecasts(spark, folder, output)
    assert_same_rows(rerun_df, run_sql(archive_sql.PUBLISH_FORECASTS, folder))
    assert unaffected_files and unaffected_files <= list_parquet_files(output)

    next_day_rows = archive.publish_forecasts(spark, folder, output, day(1)).collect()
    assert {row.model_name for row in next_day_rows if row.as_of >= day(0)} == {"total"}


def test_late_arriving_fact_is_not_attributed_to_correction(spark, folder_with, output):
    facts = make_ramp_history(1, [True] * 31)
    folder = folder_with(
        offer_revenue=facts,
        revenue_corrections=[correction(1, facts[0], hours=1)],
        tree_nodes=make_tree_rows((1, 100.0, 1.0, 2.0)),
    )
    assert (
        maintenance.reforecast_after_corrections(spark, folder, output).collect() == []
    )
    append_file(folder, "offer_revenue", [make_fact(1, -2, 500)])
    assert (
        maintenance.reforecast_after_corrections(spark, folder, output).collect() == []
    )


def test_backfill_preserves_daily_job_messages(spark, awkward_dir, output):
    n_messages = reports.daily_report_outbox(spark, awkward_dir, output).count()
    daily_files = list_parquet_files(output)
    reports.backfill_report_outbox(spark, awkward_dir, output)
    assert daily_files <= list_parquet_files(output)
    assert (
        DailyPublisher(spark, f"{output}/daily_messages").read()["outbox"].count()
        == n_messages
        > 0
    )
