"""Helpers for comparing Spark results with their SQL specifications."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spokehouse.specifications import build_specification_query
from tests.feeds import TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def query_duckdb(feed_dir: str, sql: str) -> list[tuple]:
    """Run a query in an in-process DuckDB with the feed tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(feed_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).fetchall()


def query_specifications(feed_dir: str, sql: str) -> list[tuple]:
    """Run a query that references specifications, such as ``fact_orders``, as tables."""
    return query_duckdb(feed_dir, build_specification_query("asked", {"asked": sql}))


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    collected = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (collected, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, feed_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match a SQL query over a feed directory."""
    sql_schema = query_duckdb(feed_dir, f"DESCRIBE {sql}")
    expected_types = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert actual.dtypes == expected_types, f"{actual.dtypes} != {expected_types}"
    assert_rows_equal(actual, query_duckdb(feed_dir, sql))
