"""Tests for header-based CSV ingestion. All files are synthetic, some deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.made_up import day
from tillcast.plans.ingestion import ingest_exports_by_header, ingest_revenue_csv
from tillcast.plans.reports import daily_report_outbox
from tillcast.sources.csv_exports import HEADERS, validate_table_exports
from tillcast.streaming.rollups import stream_csv_ingest

BYTE_ORDER_MARK = chr(0xFEFF)
ALL_HEADERS = ["MARKET_ID", *HEADERS]
ROWS = [
    dict(
        zip(
            ["", *ALL_HEADERS],
            [n, 7, day(n - 31), n % 9 or None, Decimal(n) * 50_000, n % 3 == 0],
        )
    )
    | {"NOTE": f'a,"b"\n{n}\n\nREVENUE', "two\nlines": "x"}
    for n in range(62)
]


def write_csv_export(
    path: Path, names: list[str], rows: list[dict], prefix: str = "", **dialect
) -> None:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, ["", *names], extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    content = (prefix + buffer.getvalue()).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_mixed_layout_exports(export_dir: Path, names: list[str]) -> str:
    """Write `ROWS` across six files varying in column order, extra columns, quoting and newlines."""
    rng = random.Random(5)
    layouts = [
        ([], "", {"lineterminator": "\n"}),
        ([], BYTE_ORDER_MARK, {"quoting": csv.QUOTE_ALL}),
        (["NOTE"], "", {"lineterminator": "\n"}),
        (["NOTE"], BYTE_ORDER_MARK, {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"}),
        (["two\nlines"], "", {}),
        (["", ""], "\n", {"lineterminator": "\n"}),
    ]
    for n, (extra_columns, prefix, dialect) in enumerate(layouts):
        path = (
            export_dir
            / f"sent [{n}] 100%"
            / f"m7_2023-10-0{n + 1}.csv{'.gz' * (n == 2)}"
        )
        column_order = rng.sample(names + extra_columns, len(names + extra_columns))
        write_csv_export(
            path, column_order, ROWS[11 * n : 11 * n + 11], prefix, **dialect
        )
    return str(export_dir)


def test_all_layouts_produce_same_typed_facts(spark, tmp_path, output):
    export_dir = write_mixed_layout_exports(tmp_path / "exports", ALL_HEADERS)
    for _ in range(2):
        actual = sorted(ingest_exports_by_header(spark, export_dir, output).collect())
    assert [tuple(row)[:6] for row in actual] == [
        tuple(row.values())[:6] for row in ROWS
    ]
    assert [row.load_date for row in actual] == [
        date(2023, 10, 1 + n // 11) for n in range(62)
    ]
    expected_notes = [row["NOTE"] if 22 <= row[""] < 44 else None for row in ROWS]
    assert [row.extras.get("NOTE") for row in actual] == expected_notes
    assert spark.read.parquet(f"{output}/exported_facts").count() == len(ROWS)


def test_other_csv_jobs_resolve_columns_by_name(spark, tmp_path, folder_with):
    write_csv_export(tmp_path / "usual" / "m7_all.csv", HEADERS, ROWS)
    standard_dir = str(tmp_path / "usual")
    mixed_dir = write_mixed_layout_exports(tmp_path / "mixed", HEADERS)
    write_csv_export(
        Path(mixed_dir, "quoted_but_usual", "m8_a.csv"),
        HEADERS,
        ROWS,
        quoting=csv.QUOTE_ALL,
    )
    write_csv_export(
        Path(mixed_dir, "with_markets.csv"),
        ALL_HEADERS,
        [row | {"MARKET_ID": 9} for row in ROWS],
    )
    for market in (8, 9):
        write_csv_export(Path(standard_dir, f"m{market}_all.csv"), HEADERS, ROWS)
    recipients = [
        {"recipient_id": n, "market_id": n, "email": "a@test.example"}
        for n in (7, 8, 9)
    ]
    data_dir = folder_with(recipients=recipients)
    for job in (ingest_revenue_csv, stream_csv_ingest, daily_report_outbox):
        actual_df, expected_df = (
            job(spark, data_dir, csv_dir=csv_dir).drop("line_id")
            for csv_dir in (mixed_dir, standard_dir)
        )
        assert_same_rows(actual_df, expected_df)
        assert actual_df.count() in (3, 3 * len(ROWS))


@pytest.mark.parametrize(
    "header, complaint",
    [
        (
            "REVENUE,MARKET_ID,REPORT_DATE,IN_SUBSCRIPTION_TYPE,revenue",
            "lacks the column REVENUE",
        ),
        (",".join(["", *ALL_HEADERS, "REVENUE"]), "repeats the column REVENUE"),
        (",".join(["", *HEADERS]), "lacks the column MARKET_ID"),
        ("1,7,2023-09-01,3,1.00,true", "lacks the column REPORT_DATE"),
    ],
)
def test_missing_or_duplicate_required_column_raises(
    spark, tmp_path, output, header, complaint
):
    write_csv_export(tmp_path / "exports" / "good.csv", ALL_HEADERS, ROWS)
    (tmp_path / "exports" / "faulty.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=f"faulty.csv {complaint}"):
        ingest_exports_by_header(spark, str(tmp_path / "exports"), output)
    assert not Path(output).exists()


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path, output):
    reason_by_line = {
        "2,1.00,2023-09-01,3": "field_count",
        "3,1.00,2023-09-01,3,1,x,surplus": "field_count",
        ",1.00,2023-09-01,3,1,x": "row_seq",
        "#4,1.00,2023-09-01,3,1,x": "row_seq",
        '5,"1,5",2023-09-01,3,1,"two\nlines"': "revenue",
        "6,1.00,2023-02-30,3,1,": "report_date",
        "7,1.00,2023-09-01,3,maybe,x": "flag",
    }
    header = ",REVENUE,REPORT_DATE,IN_SUBSCRIPTION_TYPE,IS_CODE6_ENABLED,NOTE"
    unclosed_quote = '9,1,,,,"cut off\n10,1,,,,x'
    lines = [
        header,
        "1,NaN,,NULL,,",
        *reason_by_line,
        "",
        "   ",
        header,
        "8,2,,,,",
        unclosed_quote,
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "one.csv").write_text("\n".join(lines))
    (tmp_path / "exports" / "wide.csv").write_text(
        f"{header}\n{',' * 30_000}\n11,4,,,,\n"
    )
    (tmp_path / "exports" / "empty.csv").write_text("")

    facts = ingest_exports_by_header(
        spark, str(tmp_path / "exports"), output, market=4
    ).collect()
    actual = sorted((row.row_seq, row.market_id, row.revenue) for row in facts)
    assert actual == [(1, 4, None), (8, 4, 2), (11, 4, 4)]
    quarantine_df = spark.read.parquet(f"{output}/exported_facts/part=quarantine")
    assert dict(
        quarantine_df.select("line_text", "reason").collect()
    ) == reason_by_line | {
        f'{unclosed_quote}"': "open_quote",
        "," * 30_000: "field_count",
    }


def test_large_file_is_split_across_partitions_without_shuffle(spark, tmp_path):
    write_csv_export(
        tmp_path / "large.csv", ALL_HEADERS[::-1], ROWS * 1_000, quoting=csv.QUOTE_ALL
    )
    records_df = validate_table_exports(spark, str(tmp_path))
    by_partition = records_df.selectExpr(
        "spark_partition_id() AS task", "skipped", "reason"
    )
    by_partition = (
        by_partition.filter("NOT skipped AND reason IS NULL")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(by_partition) > 1 and sum(n for _, n in by_partition) == 1_000 * len(
        ROWS
    )
    assert "Exchange" not in records_df._jdf.queryExecution().executedPlan().toString()


def test_files_differing_only_in_quoting_share_a_scan(spark, tmp_path):
    edge_case_rows = [
        ROWS[0],
        ROWS[0],
        ROWS[1] | {"MARKET_ID": None},
        {"": 99, "MARKET_ID": 7},
    ]
    for name, quoting in (("bare", csv.QUOTE_MINIMAL), ("quoted", csv.QUOTE_ALL)):
        write_csv_export(
            tmp_path / f"{name}.csv", ALL_HEADERS, edge_case_rows, quoting=quoting
        )
        write_csv_export(
            tmp_path / f"{name}_with_note.csv",
            ["NOTE", *ALL_HEADERS],
            edge_case_rows,
            quoting=quoting,
        )
        write_csv_export(
            tmp_path / f"{name}_empty.csv", ALL_HEADERS, [], quoting=quoting
        )
    records_df = validate_table_exports(spark, str(tmp_path))
    assert (
        records_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 2
    )
    actual_df = records_df.filter("NOT skipped").select(
        "row_seq", "market_id", "revenue", "reason"
    )
    expected = [(0, 7, 0, None)] * 2 + [
        (1, None, 50_000, "market_id"),
        (99, 7, None, None),
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected * 4)


def test_header_error_omits_valid_file_with_same_columns(spark, tmp_path):
    write_csv_export(tmp_path / "m7_sound.csv", HEADERS, ROWS)
    write_csv_export(tmp_path / "nameless.csv", HEADERS, ROWS, quoting=csv.QUOTE_ALL)
    with pytest.raises(ValueError, match="nameless.csv lacks the column MARKET_ID$"):
        validate_table_exports(spark, str(tmp_path))
