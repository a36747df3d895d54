"""CSV sources: per-market exports with line-level validation, and the mailing sheet."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.arrays import with_pushdown_barrier
from tillcast.sources import files
from tillcast.sources.headed_csv import (
    Layout,
    find_layouts,
    read_records,
    merge_compatible_layouts,
    raw_record_text,
)
from tillcast.sources.tables import FACT_VALUES_SCHEMA, Tables, create_small_df
from tillcast.sources.workspace import checkpoint_reliably


class Field(NamedTuple):
    """An export column, matched by `header`. The pattern's first group captures the text to cast."""

    name: str
    header: str
    dtype: str
    pattern: str
    is_optional: bool = True


# The columns after the leading row index, in their default order.
FIELDS = (
    Field(
        "report_date", "REPORT_DATE", "date", r"((?!0000)\d{4}-\d\d-\d\d)(?: 00:00:00)?"
    ),
    Field(
        "subscription_type", "IN_SUBSCRIPTION_TYPE", "bigint", r"(-?\d{1,9})(?:\.0)?"
    ),
    Field("revenue", "REVENUE", "decimal(18,2)", r"(-?\d{1,16}(?:\.\d\d?)?)"),
    Field("flag", "IS_CODE6_ENABLED", "boolean", r"(?i)(true|false|1|0)"),
)
FIELD_NAMES = [field.name for field in FIELDS]
HEADERS = [field.header for field in FIELDS]
FIELD_COUNT = 1 + len(FIELDS)

# A full fact table export also has row sequence numbers and market IDs, and allows any type code.
INTEGER_PATTERN = r"(-?\d{1,19})(?:\.0)?"
ROW_SEQ_FIELD = Field("row_seq", "", "bigint", INTEGER_PATTERN, is_optional=False)
MARKET_FIELD = Field(
    "market_id", "MARKET_ID", "bigint", INTEGER_PATTERN, is_optional=False
)
TABLE_FIELDS = [
    f._replace(pattern=INTEGER_PATTERN) if f.dtype == "bigint" else f for f in FIELDS
]

VALIDATION_RESULT_SCHEMA = "skipped boolean, reason string, line_text string"
VALIDATED_LINE_SCHEMA = f"line_id bigint, file_name string, {FACT_VALUES_SCHEMA}, {VALIDATION_RESULT_SCHEMA}"
RECORD_SCHEMA = (
    f"row_seq bigint, {FACT_VALUES_SCHEMA}, load_date date, extras map<string, string>,"
    f" header array<string>, source_file string, {VALIDATION_RESULT_SCHEMA}"
)

# Strings treated as null.
NULL_VALUES = ("", "NaN", "NULL")

# Fields are read as strings and cast afterwards, because Spark's CSV type parsing is too lenient.
CSV_SCHEMA = ", ".join(f"{name} string" for name in ["row_index", *FIELD_NAMES])
CSV_OPTIONS = {"quote": "", "mode": "PERMISSIVE"}

# With quoting off, the CSV reader reserves these two characters. No valid value contains either.
RESERVED_CHARACTERS = (chr(0), chr(0xFFFF))

# Per-market exports are named like m1001_2023-08.csv. The load date is the last date in the path.
FILE_NAME_MARKET_PATTERN = r"^m(\d+)_"
PATH_DATE_PATTERN = r".*(\d{4}-\d\d-\d\d)"

# Used when a file or sheet does not specify a market, e.g. for a business with a single series.
DEFAULT_MARKET_ID = 0


def load_validated_exports(tables: Tables, csv_dir: str | None = None) -> DataFrame:
    """Load and validate the CSV files in `csv_dir`, defaulting to the `revenue_csv_lines` table."""
    if csv_dir is None:
        return validate_lines(tables.read("revenue_csv_lines"))
    return validate_export_files(tables.spark, [csv_dir])


def recipients(tables: Tables, mailing_sheet: str | None = None) -> DataFrame:
    """Load recipients from a CSV mailing sheet, defaulting to the `recipients` table.

    The sheet needs a header with an `Email` column. `Market` is optional.
    """
    if mailing_sheet is None:
        return tables.read("recipients")
    sheet_df = tables.spark.read.csv(mailing_sheet, header=True, escape='"')
    market_id = (
        F.col("Market") if "Market" in sheet_df.columns else F.lit(DEFAULT_MARKET_ID)
    )
    recipients_df = sheet_df.select(
        F.monotonically_increasing_id().alias("recipient_id"),
        market_id.cast("bigint").alias("market_id"),
        F.col("Email").alias("email"),
    )
    return checkpoint_reliably(recipients_df)


def validate_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Validate the exports under `paths` like `validate_lines`, resolving columns by name.

    Columns may be reordered, added or quoted. A file missing a required column is rejected, and a
    headerless file uses the default order. Line IDs are assigned by file name and position with a
    range-partitioned sort, so a large file spans many tasks. Files that are not in the default,
    unquoted layout are processed per CSV record rather than per line.
    """
    custom_layouts, default_layout_paths = [], []
    for layout in find_layouts(spark, paths, HEADERS):
        is_default = [
            name.strip() for name in layout.names[1:]
        ] == HEADERS and not layout.has_quotes
        if is_default or not layout.names:
            default_layout_paths += map(files.literal, layout.paths)
        else:
            custom_layouts.append(layout)
    validated_dfs = (
        [
            _validate_records(
                spark, custom_layouts, [MARKET_FIELD, *FIELDS], DEFAULT_MARKET_ID
            )
        ]
        if custom_layouts
        else []
    )
    if default_layout_paths:
        exprs = (
            "_metadata",
            f"{_file_market_id_expr(DEFAULT_MARKET_ID)} AS market_id",
            "value AS line_text",
        )
        validated_dfs.append(
            validate_lines(spark.read.text(default_layout_paths).selectExpr(*exprs))
        )
    empty_df = create_small_df(spark, [], VALIDATED_LINE_SCHEMA)
    if not validated_dfs:
        return empty_df

    def with_file_position(validated_df: DataFrame) -> DataFrame:
        return validated_df.select(
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("place_in_block"),
            *empty_df.columns[2:],
        )

    lines_df = checkpoint_reliably(
        reduce(DataFrame.union, map(with_file_position, validated_dfs))
    )
    sorted_df = lines_df.orderBy(*lines_df.columns[:4])
    numbered_df = sorted_df.withColumn("line_id", F.monotonically_increasing_id())
    return checkpoint_reliably(numbered_df.select(empty_df.columns))


def validate_table_exports(
    spark: SparkSession, folder: str, default_market_id: int | None = None
) -> DataFrame:
    """Validate exports whose first column is `row_seq`, without shuffling the records.

    A file needs a market column unless its name or `default_market_id` supplies the market. Each
    record has its `source_file`, that file's `header` and `load_date`, and any additional columns
    in `extras`.
    """
    empty_df = create_small_df(spark, [], RECORD_SCHEMA)
    if not (layouts := find_layouts(spark, [folder], [MARKET_FIELD.header, *HEADERS])):
        return empty_df
    path = F.col("_metadata.file_path")
    load_date = F.regexp_extract(path, PATH_DATE_PATTERN, 1).try_cast("date")
    validated_df = _validate_records(
        spark, layouts, [ROW_SEQ_FIELD, MARKET_FIELD, *TABLE_FIELDS], default_market_id
    )
    return validated_df.withColumns(
        {"load_date": load_date, "source_file": path}
    ).select(empty_df.columns)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's typed values, a `skipped` flag, and a `reason` if the line is invalid.

    Blank lines and headers are skipped wherever they appear. The reason is `field_count`, or the
    name of the first field that is neither missing nor valid. Supports streaming DataFrames.
    """
    line = F.col("line_text")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    parsed_df = lines_df.select(
        "*",
        with_pushdown_barrier(
            fields=_parse_declared_fields(line), n_fields=comma_count + 1
        ),
    )
    parse_error = F.when(F.col("n_fields") != FIELD_COUNT, "field_count")
    return _cast_and_validate(parsed_df, FIELDS, F.trim(line) == "", parse_error).drop(
        "fields", "n_fields"
    )


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that are neither skipped nor invalid."""
    return validated_df.filter("NOT skipped AND reason IS NULL")


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their full text and rejection reason."""
    invalid_df = validated_df.filter("reason IS NOT NULL")
    return invalid_df.select("line_id", "market_id", "file_name", "line_text", "reason")


def _cast_and_validate(
    df: DataFrame, fields: Sequence[Field], is_blank: Column, parse_error: Column
) -> DataFrame:
    """Cast the strings in the `fields` struct column, and add `skipped` and `reason`."""
    raw_values = {field: F.trim(f"fields.{field.name}") for field in fields}
    typed_values = {
        field.name: _cast_field(text, field) for field, text in raw_values.items()
    }
    is_skipped = is_blank | raw_values[FIELDS[0]].eqNullSafe(FIELDS[0].header)
    reason = F.when(F.col("skipped"), None).when(parse_error.isNotNull(), parse_error)
    for field, text in raw_values.items():
        expects_value = ~text.isin(*NULL_VALUES) if field.is_optional else F.lit(True)
        reason = reason.when(F.isnull(field.name) & expects_value, field.name)
    return df.select(
        "*", with_pushdown_barrier(skipped=is_skipped, **typed_values)
    ).withColumn("reason", reason)


def _validate_records(
    spark: SparkSession,
    layouts: Sequence[Layout],
    fields: Sequence[Field],
    default_market_id: int | None,
) -> DataFrame:
    """Read and validate the records of `layouts`, keeping the raw text only for invalid records.

    An invalid record whose market ID cannot be parsed is attributed to its file's market.
    """
    # Check layouts before merging, so an error only reports files from the offending layout.
    for layout in layouts:
        _resolve_column_positions(layout, default_market_id)
    layout_dfs = [
        _read_named_fields(spark, layout, default_market_id)
        for layout in merge_compatible_layouts(layouts)
    ]
    records_df = reduce(DataFrame.union, layout_dfs)
    validated_df = _cast_and_validate(
        records_df, fields, F.trim("unreadable").eqNullSafe(""), F.col("fault")
    )
    market_id = F.expr(
        f"coalesce(market_id, IF(skipped, NULL, {_file_market_id_expr(default_market_id)}))"
    )
    line_text = F.when(F.isnotnull("reason"), raw_record_text())
    return validated_df.withColumns({"market_id": market_id, "line_text": line_text})


def _resolve_column_positions(
    layout: Layout, default_market_id: int | None
) -> dict[str, int]:
    """Map each required column to its position. Raise ValueError if any is missing or duplicated."""
    file_names_have_market = all(
        re.match(FILE_NAME_MARKET_PATTERN, path.rpartition("/")[2])
        for path in layout.paths
    )
    use_market_column = MARKET_FIELD.header in layout.names[1:] or (
        default_market_id is None and not file_names_have_market
    )
    return {
        f.name: layout.place_of(f.header)
        for f in [*FIELDS, *[MARKET_FIELD] * use_market_column]
    }


def _read_named_fields(
    spark: SparkSession, layout: Layout, default_market_id: int | None
) -> DataFrame:
    """Read a layout's records, with raw fact values in `fields` and other columns in `extras`."""
    positions = _resolve_column_positions(layout, default_market_id)
    field_exprs = {
        ROW_SEQ_FIELD.name: "cells[0]",
        MARKET_FIELD.name: f"string({_file_market_id_expr(default_market_id)})",
    }
    # With mixed line endings, the last cell of a record can retain a trailing carriage return.
    field_exprs |= {
        name: rf"trim(TRAILING '\r' FROM cells[{index}])"
        for name, index in positions.items()
    }
    extra_positions = {layout.names.index(name, 1) for name in layout.names[1:]} - set(
        positions.values()
    )
    extras_sql = ", ".join(
        f"header[{index}], cells[{index}]" for index in sorted(extra_positions)
    )
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    records_df = read_records(spark, layout, free_text=bool(extra_positions))
    records_df = records_df.withColumn("header", F.lit(list(layout.names)))
    return records_df.selectExpr(
        "*", f"struct({fields_sql}) AS fields", f"map({extras_sql}) AS extras"
    )


def _file_market_id_expr(default: int | None) -> str:
    market_id_expr = f"try_cast(regexp_extract(_metadata.file_name, r'{FILE_NAME_MARKET_PATTERN}', 1) AS bigint)"
    return (
        market_id_expr
        if default is None
        else f"coalesce({market_id_expr}, {default:d})"
    )


def _parse_declared_fields(line: Column) -> Column:
    # Extra fields are counted but not parsed: the CSV reader fails on lines with thousands of them.
    declared_text = F.substring_index(line, ",", FIELD_COUNT)
    for character in RESERVED_CHARACTERS:
        declared_text = F.replace(declared_text, F.lit(character), F.lit("?"))
    return F.from_csv(declared_text, CSV_SCHEMA, CSV_OPTIONS)


def _cast_field(text: Column, field: Field) -> Column:
    matched = F.regexp_extract(text, rf"\A{field.pattern}\z", 1)
    return matched.try_cast(field.dtype)
