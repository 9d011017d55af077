"""Helpers for comparing a DataFrame with the result of a reference SQL query in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` and the SQL result have the same column names, types and rows, ignoring row order."""
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert actual_schema == expected_schema

    # Sort by DOUBLE columns last so that rounding differences do not change the row order.
    sort_columns = sorted(actual_schema, key=lambda column: column[1] == "DOUBLE")
    order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
    actual, expected = (
        connection.sql(f"FROM {name} ORDER BY {order_by}").to_arrow_table()
        for name in ("actual", "expected")
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        row_index = _find_first_mismatch(actual[name], expected[name])
        if row_index is not None:
            assert (
                actual.slice(row_index, 1).to_pylist()
                == expected.slice(row_index, 1).to_pylist()
            )


def _find_first_mismatch(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> int | None:
    if actual.equals(expected):
        return None
    is_float = pa.types.is_floating(actual.type)
    for row_index, (left, right) in enumerate(
        zip(actual.to_pylist(), expected.to_pylist())
    ):
        if left == right:
            continue
        if not is_float or None in (left, right):
            return row_index
        if not math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=RELATIVE_TOLERANCE
        ):
            return row_index
    return None
