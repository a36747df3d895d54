"""Tests for CSV export ingestion, including fuzz testing of line validation."""

import gzip
import random
import re
from datetime import date
from decimal import Decimal

from tests.support.compare import assert_same_rows
from tests.support.made_up import day
from tillcast.operators.rollup import roll_up_days
from tillcast.plans.ingestion import csv_quarantine, ingest_revenue_csv
from tillcast.plans.reports import daily_report_outbox
from tillcast.sources.csv_exports import FIELD_NAMES, validate_lines
from tillcast.streaming.rollups import stream_csv_ingest

HEADER = ",REPORT_DATE,IN_SUBSCRIPTION_TYPE,REVENUE,IS_CODE6_ENABLED"

FIELD_PARSERS = [
    (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?",
        lambda text: date.fromisoformat(text[:10]),
    ),
    (r"-?[0-9]{1,9}(\.0)?", lambda text: int(float(text))),
    (r"-?[0-9]{1,16}(\.[0-9]{1,2})?", Decimal),
    (r"(?ia)true|false|1|0", lambda text: text.lower() in ("true", "1")),
]


def verdict(line: str):
    """Return None for a skipped line, the rejection reason if invalid, or the parsed values."""
    fields = [field.strip(" ") for field in line.split(",")]
    if fields == [""] or fields[1:2] == ["REPORT_DATE"]:
        return None
    if len(fields) != 5:
        return "field_count"
    values = []
    for name, text, (pattern, parse) in zip(FIELD_NAMES, fields[1:], FIELD_PARSERS):
        if text in ("", "NaN", "NULL"):
            values.append(None)
            continue
        if not re.fullmatch(pattern, text):
            return name
        try:
            values.append(parse(text))
        except ValueError:
            return name
    return values


def test_validation_of_fuzzed_lines_matches_reference_parser(spark):
    # These lines are synthetic and deliberately corrupted.
    rng = random.Random(4)
    seed_lines = [
        "0,2024-02-29,-1.0,-12.50,TRUE",
        "7, 2023-12-31 00:00:00 ,3,NaN,0",
        ",,,,",
        HEADER,
    ]
    noise = "0123456789,,  .-+eE\"'\\#\t\0\x85\xa0é" + chr(0xFEFF) + chr(0xFFFF)
    lines = set()
    for _ in range(20_000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", rng.choice(noise)])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)
    validated_df = validate_lines(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    for row in validated_df.collect():
        actual = (
            None if row.skipped else row.reason or [row[name] for name in FIELD_NAMES]
        )
        assert actual == verdict(row.line_text), repr(row.line_text)


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, empty_dir, output):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = [
        HEADER,
        *[f"{n},2023-09-01,3,{n},1" for n in range(30_000)],
        "",
        "made-up bad line",
    ]
    (export_dir / "m7_2023-08.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (export_dir / "m7_2023-09.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n0,,,30000,\n".encode())
    )
    (export_dir / "notes.txt").write_text("not an export")

    for _ in range(2):
        facts = ingest_revenue_csv(spark, empty_dir, output, csv_dir=str(export_dir))
    actual = facts.orderBy("line_id").select("market_id", "revenue").collect()
    assert list(map(tuple, actual)) == [(7, n) for n in range(30_001)]
    [rejected_row] = spark.read.parquet(f"{output}/ingested/part=quarantine").collect()
    assert (rejected_row.line_text, rejected_row.reason) == (
        "made-up bad line",
        "field_count",
    )

    quarantine_df = csv_quarantine(spark, empty_dir, csv_dir=str(export_dir)).drop(
        "line_id"
    )
    assert list(map(tuple, quarantine_df.collect())) == [
        (7, "m7_2023-08.csv", len(lines), "made-up bad line", "field_count")
    ]


def test_daily_report_runs_from_single_export_and_mailing_sheet(
    spark, tmp_path, empty_dir
):
    export_path = tmp_path / "exports" / "revenue.csv"
    sheet_path = tmp_path / "sheet.csv"
    export_path.parent.mkdir()
    export_path.write_text(
        "\n".join([HEADER, *[f"{n},{day(n)},3,1000000,0" for n in range(-31, 31)]])
    )
    # The names and email addresses are synthetic.
    sheet_path.write_text(
        'Name,Email\n"Doe, A",a@test.example\nB,\nA again,a@test.example\n'
    )
    outbox = daily_report_outbox(
        spark, empty_dir, csv_dir=str(export_path.parent), mailing_sheet=str(sheet_path)
    )
    messages = [(row.email, row.subject) for row in outbox.collect()]
    assert messages == [("a@test.example", "Rapport du 2023-09-27")] * 2


def test_stream_ingests_each_file_exactly_once(spark, tmp_path, empty_dir, output):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()

    def write_and_ingest(file_name, *lines):
        (export_dir / file_name).write_text("\n".join([HEADER, *lines]))
        daily_df = stream_csv_ingest(spark, empty_dir, output, csv_dir=str(export_dir))
        return list(map(tuple, daily_df.collect()))

    first_batch = [f"9,{day(0)},3,10,True", f"2,{day(0)},3,1,False", "made-up bad line"]
    assert write_and_ingest("m7_2023-10.csv", *first_batch) == [
        (7, day(0), 2, 11, True)
    ]
    assert write_and_ingest("m7_2023-09.csv", f"40,{day(0)},3,5,False") == [
        (7, day(0), 3, 16, False)
    ]
    assert spark.read.parquet(f"{output}/live_export_days/quarantine").count() == 1


def test_stream_line_order_matches_batch_reader(spark, tmp_path, empty_dir):
    rng = random.Random(6)
    line_counts = {"m7_a.csv": 40, "m7_b.csv": 60_000, "m7_c.csv": 40, "m8_a.csv": 40}
    for file_name, n_lines in line_counts.items():
        lines = [
            f"{-n},{day(rng.randrange(9_000))},3,1,{rng.randrange(2)}"
            for n in range(n_lines)
        ]
        (tmp_path / file_name).write_text("\n".join(lines))
    facts = ingest_revenue_csv(spark, empty_dir, csv_dir=str(tmp_path))
    streamed_df = stream_csv_ingest(spark, empty_dir, csv_dir=str(tmp_path)).drop(
        "n_lines"
    )
    assert_same_rows(
        streamed_df, roll_up_days(facts.withColumnRenamed("line_id", "row_seq"))
    )
