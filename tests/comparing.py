"""Compare Spark results with expected rows, ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        repr(float(f"{value:.9g}") + 0.0) if isinstance(value, float) else ""
        for value in row
    ]
    return exact_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Run `sql` in an in-process DuckDB, with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())
