"""Read CSV files that differ in column order, column count and quoting, using each file's header.

One pass over the raw lines detects every file's layout. Files with the same layout are then parsed
together by Spark's CSV reader, so resolving columns needs no join or shuffle. Large files are split
across tasks, unless a quoted field may contain a line break; such a file is read by a single task.
"""

import csv
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files

# Exports may be compressed.
CSV_GLOB = "*.csv*"

# Embedded quotes are doubled. Column pruning is off so that wrong field counts are detected.
CSV_READ_OPTIONS = {
    "escape": '"',
    "columnPruning": False,
    "columnNameOfCorruptRecord": "unreadable",
}

# A quote in the first record that is still unclosed after this many lines is not part of a header.
MAX_HEADER_LINES = 1_000

# The CSV parser's default `maxColumns`. Parsing fails on a record that exceeds the limit.
MAX_FIELDS = 20_480


class Layout(NamedTuple):
    """Files with the same header. `names` is empty if their first line has no known column name.

    `has_quotes` is true if any field starts with a quote, and `has_breaks` if any line ends inside
    quotes. If the file ends inside quotes, `open_end` is the hash of its last line. `max_fields` is
    a parser column limit large enough for the widest line.
    """

    names: tuple[str, ...]
    has_quotes: bool
    has_breaks: bool
    open_end: int | None
    max_fields: int
    paths: list[str]

    def place_of(self, name: str) -> int:
        """Return a column's zero-based position. Column 0 is the row index, whatever its name."""
        if (count := self.names[1:].count(name)) != 1:
            suffix = (
                f", as do {len(self.paths) - 1} more" if len(self.paths) > 1 else ""
            )
            problem = "repeats" if count else "lacks"
            raise ValueError(f"{self.paths[0]} {problem} the column {name}{suffix}")
        return self.names.index(name, 1)


def find_layouts(
    spark: SparkSession, paths: Sequence[str], known_columns: Sequence[str]
) -> list[Layout]:
    """Detect the layouts of the CSV files under `paths`, collecting only file metadata and headers.

    A file's first non-blank line is its header if it contains any of `known_columns`.
    """
    line = F.col("value")
    lines_df = spark.read.text(
        list(paths), pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
    )
    block_start = F.col("_metadata.file_block_start")
    has_known_column = F.coalesce(
        *[F.when(line.contains(name), True) for name in known_columns]
    )
    line_stats_df = lines_df.filter(F.trim(line) != "").select(
        F.col("_metadata.file_path").alias("path"),
        block_start.alias("block"),
        F.when((block_start == 0) & has_known_column, line).alias("header"),
        F.monotonically_increasing_id().alias("place"),
        F.xxhash64(line).alias("hash"),
        (line.startswith('"') | line.contains(',"')).alias("has_quotes"),
        (_count_occurrences(line, '"') % 2).alias("odd"),
        _count_occurrences(line, ",").alias("commas"),
    )
    # Grouping by the few candidate headers keeps this a hash aggregate and avoids sorting lines.
    block_stats_df = line_stats_df.groupBy("path", "block", "header").agg(
        F.expr("(block, min(place)) AS first"),
        F.expr("(block, max(place)) AS last"),
        F.expr("min_by(odd, place) AS first_odd"),
        F.expr("max_by(hash, place) AS last_hash"),
        F.expr("max(has_quotes) AS has_quotes"),
        F.expr("sum(odd) AS n_odd"),
        F.expr("max(commas) AS commas"),
    )
    file_stats_df = block_stats_df.groupBy("path").agg(
        F.expr("min_by(header, first) AS header"),
        F.expr("IF(min_by(first_odd, first) = 1, path, NULL) AS open_header"),
        F.expr("max(has_quotes) AS has_quotes"),
        F.expr("sum(n_odd) > 0 AS has_breaks"),
        F.expr("IF(sum(n_odd) % 2 = 1, max_by(last_hash, last), NULL) AS open_end"),
        F.expr(f"{MAX_FIELDS} * (1 + 2 * max(commas) div {MAX_FIELDS}) AS max_fields"),
    )
    paths_by_layout: dict[tuple, list[str]] = {}
    for path, *layout in sorted(file_stats_df.collect()):
        paths_by_layout.setdefault(tuple(layout), []).append(unquote(path))
    return [
        Layout(
            _parse_header_names(
                spark, header, open_header and layout_paths[0], known_columns
            ),
            *properties,
            layout_paths,
        )
        for (header, open_header, *properties), layout_paths in paths_by_layout.items()
    ]


def merge_compatible_layouts(layouts: Sequence[Layout]) -> list[Layout]:
    """Merge layouts that differ only in quoting, since they can be parsed in a single scan."""
    groups: dict[tuple, list[Layout]] = {}
    for layout in layouts:
        group_key = layout.names, layout.has_breaks, layout.open_end, layout.max_fields
        groups.setdefault(group_key, []).append(layout)
    return [
        group[0]._replace(
            has_quotes=any(layout.has_quotes for layout in group),
            paths=sorted(path for layout in group for path in layout.paths),
        )
        for group in groups.values()
    ]


def read_records(
    spark: SparkSession, layout: Layout, free_text: bool = True
) -> DataFrame:
    """Read all records of a layout, including headers, as string `cells` with their `_metadata`.

    `fault` is `field_count`, or `open_quote` for an unclosed quote that runs to the end of a file.
    Without `free_text`, multiline parsing is off, so an unbalanced quote affects only its own line.
    """
    columns = [f"cell_{index}" for index in range(len(layout.names))]
    schema = ", ".join(f"{name} string" for name in [*columns, "unreadable"])
    reader = spark.read.schema(schema).options(
        multiLine=free_text and layout.has_breaks,
        maxColumns=layout.max_fields,
        **CSV_READ_OPTIONS,
    )
    last_line = rf"substring_index(trim(TRAILING '\r\n' FROM {columns[-1]}), '\n', -1)"
    has_unclosed_quote = (
        "false"
        if layout.open_end is None
        else f"xxhash64({last_line}) = {layout.open_end}L"
    )
    return reader.csv([files.literal(path) for path in layout.paths]).selectExpr(
        "_metadata",
        f"array({', '.join(columns)}) AS cells",
        f"nvl2(unreadable, 'field_count', IF({has_unclosed_quote}, 'open_quote', NULL)) AS fault",
        "unreadable",
    )


def raw_record_text() -> Column:
    """Return a record's raw text if it is `unreadable`, otherwise its cells serialized as CSV."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.format_string('"%s"', F.replace(cell, F.lit('"'), F.lit('""')))
        return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return F.coalesce(
        "unreadable", F.array_join(F.transform("cells", quote_if_needed), ",", "")
    )


def _count_occurrences(line: Column, character: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(character)))


def _parse_header_names(
    spark: SparkSession,
    first_line: str | None,
    multiline_header_path: str | None,
    known_columns: Sequence[str],
) -> tuple[str, ...]:
    """Parse the column names from a header, rereading it from the file if it spans several lines."""
    lines = [first_line or ""]
    if multiline_header_path:
        leading_rows = spark.read.text(files.literal(multiline_header_path)).take(
            MAX_HEADER_LINES
        )
        lines = [f"{line}\n" for (line,) in leading_rows]
    try:
        names = tuple(next(filter(None, csv.reader(lines)), []))
    except csv.Error:
        return ()
    return names if any(name.strip() in known_columns for name in names) else ()
