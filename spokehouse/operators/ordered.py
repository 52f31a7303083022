"""Skew-resistant row numbers, running totals and lag/lead values.

A standard window processes each group, or the whole table if unpartitioned, in a single task.
These operators range-partition and sort the rows evenly instead, so a hot key spans several
partitions. Each partition is computed independently and then adjusted by the carryover from
earlier ones, which requires at most two summary rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from spokehouse.operators.frames import literal_array
from spokehouse.storage.scratch import (
    COMPACT_PARQUET,
    materialize,
    materialize_as_parquet,
)

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = 2**33 - 1

# Parquet v2 uses delta encoding, which suits sorted numbers and strings.
_SORTED_PARQUET = COMPACT_PARQUET | {"parquet.writer.version": "v2"}


def _assign_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and add their partition id (``_slice``) and position within it (``_index``).

    The input partition id is the last sort key, so even identical rows can span partitions.
    Range boundaries are sampled, so the result must be materialized before anything relies on them.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position_columns = {
        "_slice": spark_partition_id(),
        "_index": monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    return sorted_df.withColumns(position_columns).drop("_origin")


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Order
) -> tuple[DataFrame, int]:
    """Return the sorted, materialized DataFrame and its partition count."""
    partitioned_df = materialize(_assign_sorted_partitions(df, order_by))
    return partitioned_df, partitioned_df.rdd.getNumPartitions()


def _count_rows_per_partition(partitioned_df: DataFrame) -> dict[int, int]:
    return dict(partitioned_df.groupBy("_slice").count().collect())


def add_surrogate_key(
    df: DataFrame,
    order_by: Order,
    key_col: str,
    start: int = 1,
    *,
    compact: bool = False,
) -> DataFrame:
    """Prepend a bigint column that numbers the rows consecutively, sorted by ``order_by``.

    With ``compact``, the sorted rows are materialized as Parquet files, which take a fraction
    of a checkpoint's space. This is worthwhile for large tables.
    """
    if compact:
        partitioned_df = materialize_as_parquet(
            _assign_sorted_partitions(df, order_by), **_SORTED_PARQUET
        )
        partition_sizes = _count_rows_per_partition(partitioned_df)
        num_partitions = max(partition_sizes, default=0) + 1
    else:
        partitioned_df, num_partitions = _materialize_sorted_partitions(df, order_by)
        partition_sizes = (
            _count_rows_per_partition(partitioned_df) if num_partitions > 1 else {}
        )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=start
        )
    )
    offset = literal_array(offsets, "bigint")[col("_slice")]
    return partitioned_df.select((offset + col("_index")).alias(key_col), *df.columns)


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lag columns, grouped by ``keys`` and sorted by ``order_by``.

    Each expression in ``totals`` is summed up to and including the current row; summing 1 gives a
    row number. Each expression in ``previous`` takes its value from the preceding row, or null on
    a group's first row; reverse the order for a lead. Null keys form one group.
    """
    totals, previous = totals or {}, previous or {}
    partitioned_df, num_partitions = _materialize_sorted_partitions(
        df, [*keys, *order_by]
    )
    window = Window.partitionBy("_slice", *keys).orderBy("_index")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result_df = partitioned_df.withColumns(
        {
            name: F.sum(coalesce(expr, lit(0))).over(running_window)
            for name, expr in totals.items()
        }
        | {name: lag(expr).over(window) for name, expr in previous.items()}
    )
    if num_partitions > 1:
        carryover = broadcast(
            _compute_partition_carryover(partitioned_df, keys, totals, previous)
        )
        result_df = result_df.withColumn("_group", struct(*keys))
        result_df = result_df.join(carryover, ["_group", "_slice"], "left").withColumns(
            {name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in totals}
            | {
                name: when(col("_index") == 0, col(f"_carried.{name}")).otherwise(
                    col(name)
                )
                for name in previous
            }
        )
    return result_df.select(*df.columns, *totals, *previous)


def _compute_partition_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the totals and lag values that each group carries over from earlier partitions.

    Only a partition's first group can have started earlier. Returns at most two rows per partition.
    """
    keyed_df = partitioned_df.withColumn("_group", struct(*keys))
    leading_groups = broadcast(keyed_df.filter(col("_index") == 0).select("_group"))
    partial_aggregates = (
        keyed_df.join(leading_groups, "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in totals.items()),
            *(max_by(expr, "_index").alias(name) for name, expr in previous.items()),
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(lag(name).over(window).alias(name) for name in previous),
    )
    return partial_aggregates.select("_group", "_slice", carryover.alias("_carried"))


def add_lead_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add each expression's value from the group's next row, sorted ascending by ``order_by``."""
    return add_running_columns(
        df, keys, [desc(name) for name in order_by], previous=exprs
    )


def add_version_end_dates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add ``end``: the day before the next version's ``start``, or null for the last version."""
    return add_lead_columns(df, keys, order_by, {end: date_sub(start, 1)})


def drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    """Keep the first row of each run of equal values. A leading run of nulls is dropped."""
    lagged_df = add_running_columns(
        df, keys, order_by, previous={"_before": col(value_col)}
    )
    return lagged_df.filter(~col(value_col).eqNullSafe(col("_before"))).drop("_before")
