"""Each day's messages, charts and rejections are published atomically."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.made_up import day, make_ramp_history, make_tree_rows
from tillcast.plans.reports import company_daily_report, daily_report_outbox
from tillcast.sources.publications import DailyPublisher

# Synthetic mailing list.
RECIPIENTS = [
    {"recipient_id": 1, "market_id": None, "email": "a@test.example"},
    {"recipient_id": 2, "market_id": 1, "email": "b@test.example"},
]


def extract_forecasts(publication: dict) -> tuple[list[str], set[float]]:
    """Return today's forecast from each message and the distinct forecast amounts in the charts."""
    message_forecasts = [
        row.body.rpartition("|")[2][:4] for row in publication["outbox"].collect()
    ]
    return message_forecasts, {
        row.amount
        for row in publication["charts"].filter("kind = 'forecast'").collect()
    }


@pytest.mark.parametrize(
    "job, name, lost",
    [
        (daily_report_outbox, "daily_messages", "charts"),
        (company_daily_report, "company_report", "outbox"),
    ],
)
def test_failure_between_writes_never_exposes_partial_publication(
    spark, folder_with, output, monkeypatch, job, name, lost
):
    facts = make_ramp_history(1, [True] * 32)
    lines = [
        {
            "line_id": n,
            "market_id": 1,
            "file_name": "m1_a.csv",
            "line_text": f"0,{day(n)},3,5,1",
        }
        for n in range(-31, 32)
    ]
    tables = {
        "offer_revenue": facts,
        "revenue_csv_lines": lines,
        "recipients": RECIPIENTS,
    }
    old_dir, new_dir = (
        folder_with(**tables, tree_nodes=make_tree_rows(amount))
        for amount in (1e6, 2e6)
    )
    publisher = DailyPublisher(spark, f"{output}/{name}")
    original_write = DataFrameWriter.parquet
    assert publisher.read() == {}
    job(spark, old_dir, output)

    def fail_one_table_write(writer, path):
        if path.endswith(lost):
            raise RuntimeError("lost")
        original_write(writer, path)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", fail_one_table_write)
        for as_of in (day(0), day(1)):
            with pytest.raises(RuntimeError, match="lost"):
                job(spark, new_dir, output, as_of)
    old_snapshot = publisher.read()
    assert publisher.read([day(1)]) == {}

    job(spark, new_dir, output)
    assert extract_forecasts(old_snapshot) == (["1.00"], {1e6})
    assert extract_forecasts(publisher.read()) == (["2.00"], {2e6})
