"""Tests that incremental runs over the fact and correction feeds match a full recompute."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import append_file
from tests.support.made_up import (
    correction,
    day,
    make_fact,
    to_money,
    make_ramp_history,
    make_tree_rows,
)
from tillcast.plans import reports
from tillcast.plans.maintenance import merge_revenue_corrections
from tillcast.plans.maintenance_sql import MERGE_REVENUE_CORRECTIONS
from tillcast.plans.reports_sql import ACTUAL_VS_FORECAST, figures, messages
from tillcast.sources import files
from tillcast.sources.publications import DailyPublisher
from tillcast.sources.tables import Tables
from tillcast.streaming.reports import live_report, stream_daily_report
from tillcast.streaming.restatements import stream_corrected_revenue
from tillcast.streaming.results_sql import STREAM_DAILY_REPORT


def make_recipient(recipient_id: int, market: int) -> dict:
    """Build a synthetic row for the recipients table."""
    return {
        "recipient_id": recipient_id,
        "market_id": market,
        "email": f"{recipient_id}@test.example",
    }


def test_corrections_apply_to_facts_arriving_after_first_run(
    spark, folder_with, output
):
    fact_10, fact_5, fact_1 = (make_fact(1, 0, revenue) for revenue in (10, 5, 1))
    data_dir = folder_with(offer_revenue=[fact_10])
    for job in (merge_revenue_corrections, stream_corrected_revenue):
        job(spark, data_dir, output)
    append_file(data_dir, "offer_revenue", [fact_5, fact_1, fact_10])
    append_file(
        data_dir,
        "revenue_corrections",
        [correction(1, fact_5, hours=1, revenue=to_money(7))],
    )

    merged_df = merge_revenue_corrections(spark, data_dir, output).select(
        "revenue", "origin"
    )
    assert dict(merged_df.collect()) == {10: "kept", 7: "replaced", 1: "kept"}
    [restated] = stream_corrected_revenue(spark, data_dir, output).collect()
    assert (restated.original, restated.corrected) == (16, 18)


def test_correction_applies_to_late_arriving_fact(spark, folder_with, output):
    moved, deleted, unchanged = (make_fact(1, offset, 10) for offset in range(3))
    corrections = [
        correction(1, moved, hours=1, report_date=day(5)),
        correction(2, deleted, hours=1, is_delete=True),
        correction(3, unchanged, hours=1),
    ]
    data_dir = folder_with(revenue_corrections=corrections)

    def run_jobs() -> tuple[dict, dict]:
        merged_df = merge_revenue_corrections(spark, data_dir, output).select(
            "report_date", "origin"
        )
        restated_rows = stream_corrected_revenue(spark, data_dir, output).collect()
        return dict(merged_df.collect()), {
            row.report_date: tuple(row)[2:] for row in restated_rows
        }

    assert run_jobs() == (
        {day(5): "added", day(2): "added"},
        {day(5): (0, 10), day(2): (0, 10)},
    )
    append_file(data_dir, "offer_revenue", [moved, deleted, unchanged])
    assert run_jobs() == (
        {day(5): "replaced", day(2): "replaced"},
        {day(0): (10, 0), day(1): (10, 0), day(5): (0, 10)},
    )


def test_corrections_match_existing_rows_within_key_range_of_late_facts(
    spark, folder_with, output
):
    min_key_fact, *existing_facts, max_key_fact = (
        make_fact(1, 0, 1) for _ in range(42)
    )
    data_dir = folder_with(offer_revenue=existing_facts)
    merge_revenue_corrections(spark, data_dir, output)
    # The late facts' key range covers every existing row, but they touch at most two buckets.
    append_file(data_dir, "offer_revenue", [min_key_fact, max_key_fact])
    append_file(
        data_dir,
        "revenue_corrections",
        [correction(*row, 1) for row in enumerate(existing_facts)],
    )
    origin_counts_df = (
        merge_revenue_corrections(spark, data_dir, output).groupBy("origin").count()
    )
    assert dict(origin_counts_df.collect()) == {"kept": 2, "replaced": 40}


def test_merge_reads_only_new_and_modified_files(
    spark, folder_with, output, monkeypatch
):
    first, second, third = (make_fact(1, 0, revenue) for revenue in (1, 2, 4))
    data_dir = folder_with(offer_revenue=[first])
    files_read = []
    original_read_files = Tables.read_files

    def spy_read_files(tables, name, paths):
        files_read.extend(Path(path).name for path in paths)
        return original_read_files(tables, name, paths)

    merge_revenue_corrections(spark, data_dir, output)
    monkeypatch.setattr(Tables, "read_files", spy_read_files)
    special_char_path = Path(data_dir, "offer_revenue.parquet", "late [1].parquet")
    for rows in ([second], [second, third]):
        source_path = Path(
            folder_with(offer_revenue=rows), "offer_revenue.parquet", "part-000.parquet"
        )
        special_char_path.write_bytes(source_path.read_bytes())
        merged_df = merge_revenue_corrections(spark, data_dir, output)
    assert files_read == [special_char_path.name] * 2
    assert sum(row.revenue for row in merged_df.collect()) == 7


def test_report_updates_after_empty_first_run(spark, folder_with, output):
    data_dir = folder_with()
    assert stream_daily_report(spark, data_dir, output).collect() == []
    append_file(data_dir, "offer_revenue", [make_fact(1, -1, 5)] * 2)
    assert [
        tuple(row)[:3] for row in stream_daily_report(spark, data_dir, output).collect()
    ] == [(1, 1, 5)]


def test_all_report_tables_match_batch_with_out_of_order_feeds(
    spark, awkward_tables, folder_with, output
):
    feeds = ("offer_revenue", "revenue_corrections")
    rng = random.Random(21)
    static_tables = {
        name: rows for name, rows in awkward_tables.items() if name not in feeds
    }
    shuffled_feeds = {
        name: rng.sample(awkward_tables[name], len(awkward_tables[name]))
        for name in feeds
    }
    data_dir = folder_with(**static_tables)
    for batch_index in range(2):
        for name, rows in shuffled_feeds.items():
            append_file(data_dir, name, rows[batch_index::2])
        result_df = stream_daily_report(spark, data_dir, output)
        assert_same_rows(result_df, run_sql(STREAM_DAILY_REPORT, data_dir))

    corrected_facts = run_sql(MERGE_REVENUE_CORRECTIONS, data_dir).to_pylist()
    corrected_dir = folder_with(**static_tables, offer_revenue=corrected_facts)
    snapshot = live_report(spark, output).read()
    assert_same_rows(snapshot["charts"], run_sql(ACTUAL_VS_FORECAST, corrected_dir))
    assert_same_rows(snapshot["outbox"], run_sql(messages(figures()), corrected_dir))
    reports.daily_report(spark, corrected_dir, output)
    batch_report = DailyPublisher(spark, f"{output}/daily_figures").read()
    assert_same_rows(snapshot["rejections"], batch_report["rejections"])


def test_report_updates_and_deletes_are_published_atomically(
    spark, folder_with, output, monkeypatch
):
    # These trees predict 100, or 130 on a flagged day.
    market_1_facts = make_ramp_history(1, [True] * 31)
    market_2_facts = make_ramp_history(2, [True] * 31)
    undated_fact = make_fact(3, None, 5)
    data_dir = folder_with(
        offer_revenue=[
            *market_1_facts,
            make_fact(1, 0, 1, False),
            *market_2_facts,
            undated_fact,
            *make_ramp_history(4, [True] * 31),
        ],
        recipients=[make_recipient(market, market) for market in (1, 2, 3, 4)],
        tree_nodes=make_tree_rows((0, 0.5, 100.0, 130.0)),
    )

    def read_published_state() -> tuple:
        snapshot = live_report(spark, output).read()
        return (
            dict(snapshot["figures"].select("market_id", "today").collect()),
            dict(snapshot["charts"].groupBy("market_id").count().collect()),
            sorted(row.recipient_id for row in snapshot["outbox"].collect()),
            dict(snapshot["rejections"].drop("as_of").collect()),
        )

    stream_daily_report(spark, data_dir, output)
    initial_state = read_published_state()
    assert initial_state == (
        {1: 130, 2: 130, 3: None, 4: 130},
        {1: 62, 2: 62, 4: 62},
        [1, 2, 4],
        {3: "plan_length"},
    )

    # Delete the row that flags today in market 1, one plan day in market 2 and market 3's only fact.
    facts_to_delete = enumerate([market_1_facts[31], market_2_facts[-1], undated_fact])
    append_file(
        data_dir,
        "revenue_corrections",
        [correction(*row, 1, is_delete=True) for row in facts_to_delete],
    )
    original_mark = files.mark

    def fail_before_publish(session, path):
        if "/editions/" in path:
            raise RuntimeError("lost after writing every table")
        original_mark(session, path)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(files, "mark", fail_before_publish)
        stream_daily_report(spark, data_dir, output)
    assert read_published_state() == initial_state
    [unpublished_path] = Path(output, "live_report", "charts").glob("*1-changes-*")
    assert {
        row.market_id for row in spark.read.parquet(str(unpublished_path)).collect()
    } == {1, 2}

    append_file(data_dir, "recipients", [make_recipient(5, 4)])
    stream_daily_report(spark, data_dir, output)
    assert read_published_state() == (
        {1: 100, 2: None, 4: 130},
        {1: 62, 4: 62},
        [1, 4, 5],
        {2: "plan_length"},
    )

    next_day_rows = stream_daily_report(spark, data_dir, output, as_of=day(1)).collect()
    assert [(row.today, row.messages) for row in next_day_rows] == [(None, 0)] * 3
