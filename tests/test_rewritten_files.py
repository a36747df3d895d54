"""After a source file is overwritten in place, stored tables match a full recompute."""

from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.folders import append_file, write_file
from tests.support.made_up import (
    correction,
    day,
    make_fact,
    to_money,
    make_ramp_history,
)
from tillcast.plans.forecasts import forecast_total
from tillcast.sources.arrivals import ProcessedFileLog
from tillcast.sources.tables import Tables
from tillcast.streaming import stored_days
from tillcast.streaming.restatements import stream_corrected_revenue
from tillcast.streaming.results_sql import STREAM_CORRECTED_REVENUE

FACTS = "offer_revenue"
CORRECTIONS = "revenue_corrections"
FLAG_PLAN = [True, False, False] * 11


def overwrite_table_file(folder: str, table: str, rows: list[dict]) -> None:
    write_file(Path(folder, f"{table}.parquet", "part-000.parquet"), table, rows)


def stop(*_) -> None:
    raise InterruptedError("stopped for the test")


def test_file_log_distinguishes_new_and_rewritten_files(spark, folder_with, output):
    folder = folder_with(offer_revenue=[make_fact(1, 0, 1)])
    log = ProcessedFileLog(Tables(spark, folder), output, FACTS)

    def get_unprocessed_files() -> dict[str, bool]:
        return {Path(file["path"]).stem: file["is_rewritten"] for file in log.unseen()}

    assert get_unprocessed_files() == {"part-000": False}
    with log.streaming(log.unseen()):
        append_file(folder, FACTS, [make_fact(1, 0, 2)])
        overwrite_table_file(folder, FACTS, [])
    append_file(folder, FACTS, [])
    assert get_unprocessed_files() == {"part-000": True, "part-002": False}


def test_growing_single_file_tables_stage_only_new_rows(spark, tmp_path, output):
    fact_10, fact_5, fact_1 = (make_fact(1, 0, revenue) for revenue in (10, 5, 1))
    other_facts = [make_fact(2, offset, 3) for offset in range(50)]

    def overwrite_and_restate(
        facts: list[dict], corrections: list[dict]
    ) -> list[tuple]:
        write_file(tmp_path / f"{FACTS}.parquet", FACTS, facts)
        write_file(tmp_path / f"{CORRECTIONS}.parquet", CORRECTIONS, corrections)
        restated_df = stream_corrected_revenue(spark, str(tmp_path), output)
        return [(row.original, row.corrected) for row in restated_df.collect()]

    assert overwrite_and_restate([fact_10, *other_facts], []) == []
    revenue_correction = correction(1, fact_5, hours=1, revenue=to_money(7))
    assert overwrite_and_restate(
        [fact_10, *other_facts, fact_5, fact_1, fact_10], [revenue_correction]
    ) == [(16, 18)]
    assert spark.read.parquet(f"{output}/restated_days/rewritten/news").count() == 3


def test_rows_staged_twice_after_failure_are_counted_once(
    spark, folder_with, output, monkeypatch
):
    fact_10 = make_fact(1, 0, 10)
    fact_5 = make_fact(1, 0, 5)
    folder = folder_with(
        offer_revenue=[fact_10],
        revenue_corrections=[correction(1, fact_5, hours=1, report_date=day(1))],
    )
    stream_corrected_revenue(spark, folder, output)
    overwrite_table_file(folder, FACTS, [fact_10, fact_5])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ProcessedFileLog, "note", stop)
        stream_corrected_revenue(spark, folder, output)

    result_df = stream_corrected_revenue(spark, folder, output)
    assert_same_rows(result_df, run_sql(STREAM_CORRECTED_REVENUE, folder))
    assert sorted((row.original, row.corrected) for row in result_df.collect()) == [
        (0, 5),
        (15, 10),
    ]


def test_day_store_reflects_inserts_and_deletes_in_rewritten_file(
    spark, folder_with, output
):
    retained_facts = make_ramp_history(1, FLAG_PLAN)
    full_run_dir = f"{output}/whole"
    folder = folder_with(offer_revenue=retained_facts + make_ramp_history(2, FLAG_PLAN))
    append_file(folder, FACTS, make_ramp_history(3, FLAG_PLAN, n_days=30))
    stored_days.forecast_from_stored_days(spark, folder, output)

    overwrite_table_file(
        folder,
        FACTS,
        [
            *retained_facts,
            make_fact(1, -2, 1e6),
            make_fact(3, -400, 1),
            make_fact(4, -1, 1),
        ],
    )
    result_df = stored_days.forecast_from_stored_days(spark, folder, output)
    assert_same_rows(result_df, forecast_total(spark, folder, full_run_dir))
    assert {row.market_id for row in result_df.collect()} == {1, 3}
    assert_same_rows(
        *[
            spark.read.parquet(f"{path}/total_rejections")
            for path in (output, full_run_dir)
        ]
    )


def test_interrupted_rebuild_resumes_without_affecting_open_readers(
    spark, folder_with, output, monkeypatch
):
    folder = folder_with(offer_revenue=[make_fact(1, -5, 1)])
    tables = Tables(spark, folder)
    before_df = stored_days.known_trailing_days(spark, folder, output, known_on=day(0))
    overwrite_table_file(folder, FACTS, [make_fact(1, -5, 2), make_fact(1, -4, 4)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_days, "drain", stop)
        stored_days.update_day_store(tables, output, FACTS)

    after_df = stored_days.known_trailing_days(spark, folder, output, known_on=day(0))
    assert sorted(row.revenue for row in after_df.collect()) == [2, 4]
    assert [row.revenue for row in before_df.collect()] == [1]
    assert stored_days.update_day_store(tables, output, FACTS).last_batch() == 1
    assert len(list(Path(output, "stored_days", FACTS).iterdir())) == 2
