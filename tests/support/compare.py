"""Helpers for comparing results with expected rows and running reference SQL on source tables."""

import math
from collections.abc import Callable, Iterable
from numbers import Number
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartlake.equivalent_sql import get_equivalent_sql


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB with each source table as a view, and return its columns and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return only the rows from :func:`run_sql`."""
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that a job's result matches the output of its equivalent SQL query."""
    columns, expected = run_sql(get_equivalent_sql(job), data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values, then rounded numbers, so float error does not affect the order."""
    non_numeric = [repr(value) for value in row if not isinstance(value, Number)]
    numeric = [
        f"{float(value) + 0.0:.9e}" for value in row if isinstance(value, Number)
    ]
    return non_numeric, numeric, [value is None for value in row]


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
