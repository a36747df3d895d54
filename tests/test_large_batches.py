"""Tests that large batches merge only facts with a duplicate, correction or existing entry."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import append_file
from tests.support.made_up import correction, make_fact
from tests.support.work import work_done
from tillcast.catalog import get_all_jobs
from tillcast.operators.dedupe import find_duplicate_candidates
from tillcast.plans.maintenance_sql import MERGE_REVENUE_CORRECTIONS
from tillcast.sources import day_store, keyed_table, ledgers
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    TASK_BYTES,
    PARTITION_SIZE_KEYS,
    small_tasks,
)
from tillcast.streaming import results_sql, stored_days

# Job name -> (reference SQL, number of runs the input rows are split across).
LEDGER_JOBS = {
    "stream_reforecasts": (results_sql.STREAM_REFORECASTS, 1),
    "stream_daily_report": (results_sql.STREAM_DAILY_REPORT, 1),
    "stream_corrected_revenue": (results_sql.STREAM_CORRECTED_REVENUE, 1),
    "merge_revenue_corrections": (MERGE_REVENUE_CORRECTIONS, 2),
}


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_most_facts_bypass_merge(
    spark, awkward_tables, folder_with, output, monkeypatch, name
):
    (sql, n_runs), original_merge, merged_counts = (
        LEDGER_JOBS[name],
        ledgers.ledger_changes,
        [],
    )

    def spy_ledger_changes(entries_df, facts_df, corrections_df):
        merged_counts.append(facts_df.count())
        return original_merge(entries_df, facts_df, corrections_df)

    monkeypatch.setattr(ledgers, "ledger_changes", spy_ledger_changes)
    monkeypatch.setattr(ledgers, "LARGE_BATCH", 1)
    monkeypatch.setattr(ledgers, "RUN_BITS", 6)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", 1)
    feeds = {
        feed: awkward_tables[feed] for feed in ("offer_revenue", "revenue_corrections")
    }
    data_dir = folder_with(**awkward_tables | dict.fromkeys(feeds, []))
    for run in range(n_runs):
        for feed, rows in feeds.items():
            append_file(data_dir, feed, rows[run::n_runs] + rows[:5])
        actual_df = get_all_jobs()[name](spark, data_dir, output)
    assert_same_rows(actual_df, run_sql(sql, data_dir))
    assert 0 < sum(merged_counts) < len(feeds["offer_revenue"]) / 2


def test_initial_report_scans_facts_at_most_six_times(
    spark, folder_with, output, monkeypatch
):
    monkeypatch.setattr(ledgers, "LARGE_BATCH", 1)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", 100)
    regular_facts = [make_fact(1, -1 - i % 5, 1) for i in range(20_000)]
    edge_case_facts = [
        regular_facts[0],
        make_fact(2, None, None),
        make_fact(None, -1, 7),
    ]
    corrections = [correction(1, regular_facts[1], hours=1, is_delete=True)]
    data_dir = folder_with(
        offer_revenue=regular_facts + edge_case_facts, revenue_corrections=corrections
    )
    with work_done(spark) as metrics:
        actual_df = get_all_jobs()["stream_daily_report"](spark, data_dir, output)
    assert sorted(tuple(row)[:3] for row in actual_df.collect()) == [
        (1, 19_999, 19_999),
        (2, 1, 0),
    ]
    assert metrics.rows_read < 6.5 * len(regular_facts)


@pytest.mark.parametrize("min_file_rows, n_passes", [(512, 1), (513, 2)])
def test_commit_scans_once_when_tasks_meet_min_file_rows_per_bucket(
    spark, output, monkeypatch, min_file_rows, n_passes
):
    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", min_file_rows)
    df = spark.range(0, 8_192, numPartitions=2)
    bucket_spec = BucketSpec("id", keyed_table.BUCKET_BYTES)
    table = KeyedTable(spark, output, df.schema, ["id"], division=bucket_spec)
    with work_done(spark) as metrics:
        table.commit(df, in_order=F.lit(True), task_rows=F.lit(4_096))
    assert metrics.rows_read == n_passes * 8_192
    assert table.read().count() == 8_192


def test_initial_load_does_not_stage_affected_days(
    spark, folder_with, output, monkeypatch
):
    retained_fact = make_fact(1, 0, 10, True)
    deleted_fact = make_fact(1, 1, 5)
    corrections = [correction(1, deleted_fact, hours=1, is_delete=True)]
    tables = Tables(
        spark,
        folder_with(
            offer_revenue=[retained_fact, deleted_fact], revenue_corrections=corrections
        ),
    )
    ledger = ledgers.FactLedger(spark, f"{output}/ledger", 0)
    daily_totals = ledgers.CorrectedDailyTotals(spark, output, 0)
    with ledger.changes(
        tables.facts(), tables.read("revenue_corrections"), 0
    ) as changes:
        monkeypatch.setattr(
            ledgers, "staged", lambda *_: pytest.fail("the days were listed")
        )
        daily_totals.apply(changes, 0)
    assert daily_totals.read().select("revenue", "flag", "n_rows").collect() == [
        (10, True, 1)
    ]


def test_bulk_load_writes_each_market_month_to_one_file(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(stored_days, "BULK_BYTES", 1)
    monkeypatch.setattr(day_store, "CROWDED_ROWS", 400)
    actual_df = stored_days.forecast_segmented_from_stored_days(
        spark, awkward_dir, output
    )
    assert_same_rows(
        actual_df, run_sql(results_sql.FORECAST_SEGMENTED_FROM_STORED_DAYS, awkward_dir)
    )
    [loads_dir] = Path(output).glob("stored_type_days/*/*/loads")
    file_paths_df = spark.read.parquet(str(loads_dir)).select(
        "market_id", "month", "_metadata.file_path"
    )
    assert (
        file_paths_df.distinct().count()
        == file_paths_df.drop("file_path").distinct().count()
    )


def test_duplicate_candidates_include_every_duplicate_key(spark):
    keys = [
        *range(-200, 800),
        -65,
        63,
        64,
        300,
        300,
        None,
        None,
        *[2**63 - 1, -(2**63)] * 4,
    ]
    df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    candidates = {row.id for row in find_duplicate_candidates(df, "id").collect()}
    assert candidates == {key for key, n in Counter(keys).items() if n > 1} | set(
        range(256, 320)
    )


@pytest.mark.parametrize(
    "key, n_files", [("id", 16), ("id % 4096 * 16 + id div 4096", 8)]
)
def test_only_ordered_rows_are_written_without_shuffle(
    spark, output, monkeypatch, key, n_files
):
    monkeypatch.setattr(keyed_table, "MIN_FILE_ROWS", 4_000)
    df = spark.range(0, 65_536, numPartitions=16).selectExpr(f"{key} AS id")
    bucket_spec = BucketSpec("id", keyed_table.BUCKET_BYTES, run_bits=12)
    initial_table = KeyedTable(spark, output, df.schema, ["id"], division=bucket_spec)
    initial_table.commit(df, in_order=F.lit(True))
    assert n_files - 4 < len(list(Path(output).rglob("*.parquet"))) <= n_files
    reopened_table = KeyedTable(
        spark, output, df.schema, ["id"], division=BucketSpec("id")
    )
    assert reopened_table.read().count() == 65_536
    assert (
        reopened_table.read(near=df.filter("id = 7")).filter("id < 4096").count()
        == 4_096
    )


def test_session_partition_settings_are_restored(spark):
    session, (scan_size_key, shuffle_size_key) = spark.newSession(), PARTITION_SIZE_KEYS
    session.conf.set(shuffle_size_key, "8m")
    original_conf = session.conf.getAll
    with small_tasks(session, 50 * TASK_BYTES):
        with small_tasks(session):
            pass
        actual = [
            session.conf.get(key)
            for key in (scan_size_key, shuffle_size_key, SHUFFLE_PARTITIONS_KEY)
        ]
    assert actual == [str(TASK_BYTES), "8m", "100"]
    assert session.conf.getAll == original_conf
