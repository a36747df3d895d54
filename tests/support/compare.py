"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.sources.tables import SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a SQL query against the tables in an input directory and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, input_dir: str) -> list[dict]:
    return run_sql(sql, input_dir).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, with a float tolerance for summation order."""
    actual, expected = _in_order(actual), _in_order(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _in_order(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
