"""After the initial run, incremental jobs read only the data affected by a small batch."""

import re

import pytest
from pyspark.sql import DataFrameReader

from tests.support.compare import assert_same_rows
from tests.support.folders import append_file
from tests.support.made_up import (
    correction,
    day,
    make_fact,
    make_timestamp,
    to_money,
    make_ramp_history,
)
from tests.support.plain import group_rows_by
from tillcast.catalog import get_all_jobs
from tillcast.operators.corrections import filter_affected_markets
from tillcast.sources.tables import Tables

FACTS = [
    row for market_id in range(40) for row in make_ramp_history(market_id, [True] * 31)
]
CORRECTION = correction(1, FACTS[0], hours=1, revenue=to_money(7))
REQUEST = {"request_id": 1, "market_id": 3, "forecaster": "total", "as_of": day(0)}

# Job name -> (source table, new row, number of stored tables the row is looked up in).
INCREMENTAL_INPUTS = {
    "stream_corrected_revenue": ("revenue_corrections", CORRECTION, 3),
    "merge_revenue_corrections": ("revenue_corrections", CORRECTION, 1),
    "incremental_daily_rollup": (
        "offer_revenue",
        make_fact(3, 30, 5, loaded_at=make_timestamp(40)),
        1,
    ),
    "stream_forecast_requests": ("forecast_requests", REQUEST, 1),
}


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_single_row_lookup_is_pruned_to_one_bucket(
    spark, folder_with, output, monkeypatch, name
):
    job, (table, row, n_tables) = get_all_jobs()[name], INCREMENTAL_INPUTS[name]
    folder = folder_with(offer_revenue=FACTS)
    job(spark, folder, output)
    append_file(folder, table, [row])
    original_read = DataFrameReader.parquet
    bucket_reads = []

    def spy_read(reader, *paths):
        if bucket_match := re.fullmatch(r"(.*)/[^/]*/_bucket=\d+", paths[0]):
            bucket_reads.append({"table": bucket_match[1], "buckets": len(paths)})
        return original_read(reader, *paths)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_read)
        result_df = job(spark, folder, output)
    assert [
        first_read["buckets"]
        for first_read, *_ in group_rows_by(bucket_reads, "table").values()
    ] == [1] * n_tables
    assert_same_rows(result_df, job(spark, folder))


def test_only_affected_markets_are_reaggregated(spark, folder_with):
    reassignment = correction(1, FACTS[0], hours=1, market_id=5)
    tables = Tables(
        spark, folder_with(offer_revenue=FACTS, revenue_corrections=[reassignment])
    )
    affected_df = filter_affected_markets(
        tables.facts(), tables.read("revenue_corrections")
    )
    assert dict(affected_df.groupBy("market_id").count().collect()) == {0: 62, 5: 62}
