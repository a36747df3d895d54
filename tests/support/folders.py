"""Helpers for writing test rows to Parquet input directories."""

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import made_up
from tillcast.sources.tables import SCHEMAS


def append_file(input_dir: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Append a new part file to a table. Columns missing from a row are written as null."""
    path = Path(input_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    write_file(path / f"part-{len(list(path.iterdir())):03d}.parquet", table, rows)


def write_file(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write a Parquet file with the table's schema, overwriting any existing file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def corrupt_files(paths: Sequence[Path]) -> int:
    """Corrupt files so that any job reading them fails, and return the file count.

    Sizes and timestamps are preserved, so file listings show no change.
    """
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"spoilt for the test".ljust(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    return len(paths)


def write_input_tables(input_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables. Omitted ones use the synthetic settings and models, or are empty."""
    rows_by_table = {**made_up.settings(), **tables}
    for table in SCHEMAS:
        append_file(input_dir, table, rows_by_table.get(table, []))
    return str(input_dir)
