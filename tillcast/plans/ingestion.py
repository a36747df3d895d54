"""Ingest raw CSV exports into a typed fact table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.skew import compute_block_offsets
from tillcast.sources.csv_exports import (
    FIELD_NAMES,
    validate_table_exports,
    load_validated_exports,
)
from tillcast.sources.sinks import replace_table
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    small_tasks,
)


def ingest_revenue_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Validate exported lines, store valid ones as typed facts and quarantine the rest unchanged.

    Reads the CSV files in `csv_dir` if given, otherwise `revenue_csv_lines`. A single pass writes
    both partitions of `ingested`: `part=facts`, which is returned, and `part=quarantine` with each
    line's raw text and rejection reason. They are committed together, and a rerun overwrites both.
    """
    validated_df = _load_validated_lines(Tables(spark, data_dir), csv_dir)
    facts = _write_and_get_valid_rows(
        validated_df, f"{resolve_output_folder(spark, output_dir)}/ingested"
    )
    return facts.select("line_id", "market_id", *FIELD_NAMES)


def ingest_exports_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    market: int | None = None,
) -> DataFrame:
    """Load CSV exports with varying schemas into one typed fact table, matching columns by header.

    The input folder is searched recursively. The first column is the row index; the others are
    matched by exact name, and non-fact columns are kept in `extras`. A file with a missing or
    duplicate required column is rejected before anything is written. `market` is the default for
    files that specify no market. `load_date` is the last date in a file's path.

    A single pass writes both partitions of `exported_facts`: `part=facts`, which is returned, and
    `part=quarantine` with each malformed record and its rejection reason. A rerun overwrites both.
    """
    validated_df = validate_table_exports(spark, data_dir, market)
    with small_tasks(spark):
        facts = _write_and_get_valid_rows(
            validated_df, f"{resolve_output_folder(spark, output_dir)}/exported_facts"
        )
    return facts.drop("reason", "line_text", "part")


def csv_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Report each malformed line with its line number and rejection reason, for the sender to fix.

    Writes and returns `quarantine`.
    """
    file_key = ["market_id", "file_name"]
    lines = _load_validated_lines(Tables(spark, data_dir), csv_dir)
    # Range partitioning splits even a huge file into one block per task, regardless of ID gaps.
    sorted_lines = checkpoint_reliably(
        lines.select("line_id", *file_key, "line_text", "reason")
    )
    sorted_lines = sorted_lines.orderBy(*file_key, "line_id")
    position_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_lines = checkpoint_reliably(sorted_lines.withColumns(position_cols))
    offsets = compute_block_offsets(indexed_lines, file_key, first_place=F.min("place"))
    line_number = "rows_before + place - first_place + 1 AS line_number"
    invalid_lines = indexed_lines.filter("reason IS NOT NULL").join(
        offsets, [*file_key, "block"]
    )
    quarantine = invalid_lines.selectExpr(
        "line_id", *file_key, line_number, "line_text", "reason"
    )
    return replace_table(
        quarantine, f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def _load_validated_lines(tables: Tables, csv_dir: str | None) -> DataFrame:
    """Load lines with their validation results, keeping the raw text only for invalid lines."""
    invalid_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    return load_validated_exports(tables, csv_dir).withColumn("line_text", invalid_text)


def _write_and_get_valid_rows(validated_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with valid and invalid rows in one write; return the stored valid rows."""
    partition_col = F.expr("nvl2(reason, 'quarantine', 'facts')")
    output_df = (
        validated_df.filter("NOT skipped")
        .drop("skipped")
        .withColumn("part", partition_col)
    )
    return replace_table(output_df, path, "part").filter("part = 'facts'")
