"""Exact column-level profiling for a set of tables.

Values are pre-aggregated before the shuffle, so even a heavily repeated value is shuffled as one
row per task, and later stages process each distinct value only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from spokehouse.functions.measures import total
from spokehouse.operators.frames import literal_rows, union_all


class _Column(NamedTuple):
    kind: str
    table: str
    name: str


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for each column.

    String columns also get blank and padded value counts and a maximum length.
    """
    columns = sorted(
        _Column(dtype, table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    )
    dtypes = sorted({column.kind for column in columns})
    value_counts = union_all(_count_values(tables, columns, dtype) for dtype in dtypes)

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    text, is_null = col("text"), col("is_null")
    is_blank = trim(text) == ""
    metrics = value_counts.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        count_rows_where(is_blank).alias("blank_count"),
        count_rows_where(~is_blank & (trim(text) != text)).alias("padded_count"),
        F.max(length(text)).cast("bigint").alias("max_length"),
    )
    column_metadata = literal_rows(
        value_counts.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, kind string, table_name string, column_name string",
    )
    count_cols = [name for name in metrics.columns if name.endswith("_count")]
    profile = column_metadata.join(metrics, "number", "left").fillna(0, count_cols)
    is_string = col("kind") == "string"
    string_metrics = ["blank_count", "padded_count", "max_length"]
    masked_df = profile.withColumns(
        {name: when(is_string, col(name)) for name in string_metrics}
    )
    return masked_df.drop("number", "kind")


def _count_values(
    tables: Mapping[str, DataFrame], columns: Sequence[_Column], dtype: str
) -> DataFrame:
    """Count the values of all columns of one data type in a single shuffle, without casting.

    ``columns`` must be sorted; the output's ``number`` is a column's index in that sequence.
    """
    value_dfs = []
    for table, group in groupby(
        (c for c in columns if c.kind == dtype), key=lambda c: c.table
    ):
        table_columns = list(group)
        unpivoted_df = tables[table].select(
            posexplode(array(*(column.name for column in table_columns)))
        )
        value_dfs.append(
            unpivoted_df.selectExpr(
                f"pos + {columns.index(table_columns[0])} AS number", "col AS value"
            )
        )
    value = col("value")
    text = value if dtype == "string" else lit(None).cast("string")
    value_counts = union_all(value_dfs).groupBy("number", "value").count()
    return value_counts.select(
        "number", "count", value.isNull().alias("is_null"), text.alias("text")
    )
