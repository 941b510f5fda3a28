"""Helpers for comparing results and running the queries' reference SQL definitions."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_definition_sql
from tallyhouse.sources.inputs import INPUT_SCHEMAS


def run_duckdb_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables of an input folder as views."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition against an input folder."""
    return run_duckdb_sql(folder, build_definition_sql(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, (float, Decimal)):
        return 1, round(float(value), 6)
    return (0, 0) if value is None else (1, value)


def rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted in ascending order with nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        map(
            _normalize_value,
            table.to_pylist() if isinstance(table, pa.Table) else table,
        ),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a small tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row} is not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
