"""Helpers for comparing a job's output with its reference SQL query."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillworks.jobs import sql

STATEMENTS = sql.load_statements()
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `source`."""
    connection = duckdb.connect()
    for table_path in Path(source).glob("*.parquet"):
        file_glob = (
            table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        )
        connection.read_parquet(str(file_glob)).create_view(table_path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def _rows_equal(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_values_equal, left, right))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _rows_equal(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job_name: str, source: str | Path) -> None:
    with connect_duckdb(source) as connection:
        expected = connection.sql(STATEMENTS[job_name])
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, dtypes)
        ), f"{result.dtypes} instead of {dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
