"""Helpers for comparing a DataFrame's schema and rows with a DuckDB query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staffhouse.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the input tables in `data_dir` with DuckDB and return the schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.sql(sql)
        types = [str(data_type).lower() for data_type in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ], result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other
