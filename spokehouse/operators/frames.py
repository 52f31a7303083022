"""Helpers for combining DataFrames and passing small Python values to queries as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    indexed = (
        df.selectExpr(f"{index} AS place") for index, df in enumerate(dfs.values())
    )
    counts = dict(union_all(indexed).groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(dfs)}


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a local relation from a few metadata rows, so no Python runs on the executors."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def literal_array(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array literal, avoiding the JVM call per element that ``F.lit`` would make."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
