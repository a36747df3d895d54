"""Compacting a month partition bounds its file count without changing what readers see."""

from pathlib import Path

import pytest

from tests.support.made_up import day, make_fact
from tillcast.sources import files
from tillcast.sources.day_store import DayStore, RecentDaysStore, to_month_index
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.monthly_log import MonthlyLog
from tillcast.sources.tables import FACT_SCHEMA, create_small_df

ROW_SCHEMA = "key bigint, month int"


def test_late_rows_are_compacted_without_rewriting_largest_batch(
    spark, output, monkeypatch
):
    log = MonthlyLog(
        spark, output, f"{ROW_SCHEMA}, batch bigint", ["key"], max_pieces=3
    )
    log.append(
        spark.range(20_000).selectExpr("xxhash64(id) AS key", "int(id % 2) AS month"), 0
    )
    for batch_id in range(1, 7):
        late_rows = [
            {"key": batch_id, "month": month} for month in (1, None) if batch_id != 4
        ]
        assert log.append(
            create_small_df(spark, late_rows, ROW_SCHEMA), batch_id
        ).count() == len(late_rows)
        log_segments = log.pieces(batch_id, [1])
        assert len(log_segments) <= 3 and log_segments[0].name == "0_0"

    for last_batch_id in (-1, 2, 3, 6):
        expected = {
            batch_id: 2 if batch_id else 20_000
            for batch_id in range(last_batch_id + 1)
            if batch_id != 4
        }
        assert (
            dict(log.read(last_batch_id).groupBy("batch").count().collect()) == expected
        )

    listed_dirs = []
    original_names_in = files.names_in

    def spy_names_in(session, folder):
        listed_dirs.append(Path(folder).name)
        return original_names_in(session, folder)

    monkeypatch.setattr(files, "names_in", spy_names_in)
    assert log.read(6, range(1, 9)).count() == 10_005
    assert listed_dirs == [Path(output).name, "month=1"]


def test_uncommitted_compaction_is_invisible_and_retry_updates_recent_days(
    spark, output, monkeypatch
):
    day_store = DayStore(spark, output, max_pieces=1)
    recent_days_store = RecentDaysStore(day_store, depth=2)
    rows = [
        make_fact(1, -3, 1, None),
        make_fact(1, -3, 10, True),
        make_fact(1, -3, 100, False),
    ]
    batches = [create_small_df(spark, [row], FACT_SCHEMA) for row in rows]

    def read_recent_days() -> list[tuple]:
        return [
            (row.revenue, row.flag)
            for row in recent_days_store.known_on([day(0)]).first().days
        ]

    def fail_commit(*_):
        raise RuntimeError("lost before the commit")

    day_store.append(batches[0], 0)
    snapshot_df = day_store.loads()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(KeyedTable, "commit", fail_commit)
        day_store.append(batches[1], 1)
    assert Path(
        output, "loads", f"month={to_month_index(day(-3))}", "batches=0_1"
    ).exists()
    assert read_recent_days() == [(1, None)]

    for batch_id in (1, 2, 2):
        day_store.append(batches[batch_id], batch_id)
    assert [
        log_segment.name for log_segment in day_store.log.pieces(day_store.last_batch())
    ] == ["0_2"]
    assert read_recent_days() == [(111, True)]
    assert [row.revenue for row in snapshot_df.collect()] == [1]
