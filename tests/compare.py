"""Helpers for comparing results regardless of row order and running the queries' reference SQL."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to tuples, preserving order and normalizing timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(map(_normalize_value, row)) for row in rows]


def as_dicts(df: DataFrame) -> list[dict]:
    """Like :func:`as_tuples`, but return dicts keyed by column name."""
    columns = df.columns
    return [dict(zip(columns, row, strict=True)) for row in as_tuples(df)]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a query result has the same columns and rows as its reference SQL."""
    expected = run_sql(statement, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
