"""Helpers to compare results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from tests.extracts import FILE_SCHEMAS


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    return sort_rows(frame.select(*columns or ["*"]).collect())


def sort_rows(records) -> list[tuple]:
    def sort_key(record):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract file registered as a view."""
    connection = duckdb.connect()
    for name in FILE_SCHEMAS:
        connection.read_parquet(f"{extract_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
