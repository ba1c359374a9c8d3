"""Helpers for comparing results with DuckDB query output or with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from tramline.queries.statements import statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_expected_rows(data_dir: str, name: str) -> list[Row]:
    """Run the named SQL statement in DuckDB and return its rows."""
    result = create_duckdb_connection(data_dir).execute(statement(name))
    column_names = [column[0] for column in result.description]
    return [Row(**dict(zip(column_names, row))) for row in result.fetchall()]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run in DuckDB."""
    connection = create_duckdb_connection(data_dir)
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert result.dtypes == [
        (row[0], _SPARK_TYPES.get(row[1], row[1].lower())) for row in expected_schema
    ]
    assert_same_rows(result, connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0:.5e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
