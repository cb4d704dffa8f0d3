"""Helpers for comparing Spark and DuckDB results over the same input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lapledger.schemas import INPUT_SCHEMAS


def connect(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def run_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def as_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(as_tuples(df.toArrow()), key=_sort_key)


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _describe_schema(actual) == _describe_schema(expected)
    actual_rows, expected_rows = (
        sorted(as_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _describe_schema(table):
    def describe_type(data_type):
        if pa.types.is_list(data_type):
            return [describe_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sort_key(row):
    def value_key(value):
        if isinstance(value, list):
            return True, [value_key(element) for element in value]
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return [value_key(value) for value in row]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
