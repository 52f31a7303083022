"""Key-sorted file layout and key range filters for Parquet page skipping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, lit, rand, spark_partition_id

from spokehouse.storage.catalog import quoted

Key = int | str | date
Range = tuple[Key, Key]

# Row limit per Parquet page. A key lookup reads one page.
PAGE_ROWS = 1024

# Limits on the rows collected per key sample, and on the ranges used to cover the keys.
MAX_LISTED_ROWS = 2000
MAX_RANGES = 64


def build_range_sorted_writer(df: DataFrame, key: str | None) -> DataFrameWriter:
    """Return a writer that range-sorts rows by ``key``, splitting hot keys by source partition."""
    if key is None:
        return df.write
    sorted_df = df.orderBy(key, spark_partition_id())
    return sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)


def build_key_range_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a range filter that matches every key in ``lookup_df``, with few false positives.

    Ranges are built from a random sample, then widened by sampling uncovered rows until none
    remain. Each pass leaves a few percent uncovered, so even billions of rows need few passes.
    """
    keys_df = lookup_df.select(key).dropna()
    column = quoted(key)
    data_type = keys_df.schema[0].dataType.simpleString()
    ranges, predicate = [], lit(False)
    while sample := keys_df.filter(~predicate).orderBy(rand(0)).take(MAX_LISTED_ROWS):
        sampled_keys = {row[0] for row in sample}
        if any("\N{REPLACEMENT CHARACTER}" in str(value) for value in sampled_keys):
            # Invalid UTF-8 strings are altered on collect, so they cannot be used as range bounds.
            return lit(True)
        ranges = _compute_covering_ranges(ranges, sampled_keys)
        bounds = [
            (_to_sql_literal(low, data_type), _to_sql_literal(high, data_type))
            for low, high in ranges
        ]
        min_max_sql = f"{column} >= {bounds[0][0]} AND {column} <= {bounds[-1][1]}"
        predicate = expr(f"{min_max_sql} AND {_build_range_search_sql(column, bounds)}")
        if len(sample) < MAX_LISTED_ROWS:
            break
    return predicate


def _build_range_search_sql(column: str, bounds: Sequence[tuple[str, str]]) -> str:
    """Build SQL that binary-searches the ranges, avoiding two comparisons per range per row."""
    if len(bounds) == 1:
        return "true"
    lower = bounds[: len(bounds) // 2]
    upper = bounds[len(bounds) // 2 :]
    lower_sql = (
        f"{column} <= {lower[-1][1]} AND {_build_range_search_sql(column, lower)}"
    )
    upper_sql = (
        f"{column} >= {upper[0][0]} AND {_build_range_search_sql(column, upper)}"
    )
    return f"({lower_sql} OR {upper_sql})"


def _compute_covering_ranges(ranges: Sequence[Range], keys: set[Key]) -> list[Range]:
    """Merge the ranges and keys into at most ``MAX_RANGES`` ranges, split at the widest gaps."""
    uncovered_keys = (
        key for key in keys if not any(low <= key <= high for low, high in ranges)
    )
    intervals = sorted([*ranges, *((key, key) for key in uncovered_keys)])
    gaps = [
        _key_to_ordinal(right[0]) - _key_to_ordinal(left[1])
        for left, right in pairwise(intervals)
    ]
    split_points = nlargest(
        MAX_RANGES - 1, range(1, len(intervals)), lambda i: gaps[i - 1]
    )
    bounds = sorted([0, *split_points, len(intervals)])
    return [
        (intervals[start][0], intervals[end - 1][1]) for start, end in pairwise(bounds)
    ]


def _key_to_ordinal(value: Key) -> int:
    """Map a key to an integer so that gaps between keys can be compared."""
    if isinstance(value, str):
        return int.from_bytes(value.encode()[:32].ljust(32, b"\0"))
    return value.toordinal() if isinstance(value, date) else value


def _to_sql_literal(value: Key, data_type: str) -> str:
    """Format a value as a typed SQL literal, hex-encoded so that no escaping is needed."""
    return f"CAST(CAST(X'{str(value).encode().hex()}' AS STRING) AS {data_type})"
