"""Helpers for comparing Spark results with DuckDB results on the same input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from meterlake.crosscheck import with_shared_ctes
from tests.builders import TRIP_TABLES


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained SQL query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        optional_tables = [
            name for name in ("documents", "pages") if f"FROM {name}" in query
        ]
        for name in (*TRIP_TABLES, "landing_files", "taxi_zones", *optional_tables):
            table = ds.dataset(Path(data_dir, f"{name}.parquet")).to_table()
            connection.from_arrow(table).create(name)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference the shared CTEs, such as ``silver``."""
    return _to_tuples(run_duckdb_query(data_dir, with_shared_ctes(query)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, in any row order and with float tolerance."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(table), _to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with float tolerance and NaN equal to NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _same(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so rounding errors cannot reorder rows with different keys."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]
