"""Order statistics, cubes and date gap filling, without collecting a group's values in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count,
    create_map,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from spokehouse.functions.dates import month_index
from spokehouse.functions.measures import total
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import add_running_columns
from spokehouse.storage.scratch import materialize

# With this many counters, a sketch's count error for any value is at most 0.035% of all rows.
SKETCH_COUNTERS = 10_000

# The sketches of this many scan tasks are merged in one task, before the final merge.
SKETCHES_PER_MERGE = 1_000

# Maximum number of cube cells collected into a single array.
SMALL_CELL_COUNT_THRESHOLD = 20_000


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` and ``value_count`` from a cumulative histogram."""
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("frequency").alias("value_count"))
    cumulative_df = add_running_columns(
        histogram, keys, [value_col], totals={"up_to": col("frequency")}
    )
    lower = F.min(when(col("up_to") * 2 >= col("value_count"), col(value_col)))
    upper = F.min(when(col("up_to") * 2 > col("value_count"), col(value_col)))
    return (
        lookup_join(cumulative_df, group_sizes, keys, "inner", null_safe=True)
        .groupBy(*keys, "value_count")
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def add_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` per non-null bigint measure; ties get the same score.

    A row's score increases with the fraction of rows that have a strictly lower value. Only each
    score's lower bound is collected, so the input rows are neither sorted nor joined.
    """
    df = materialize(df)
    row_count = df.count()
    map_args = [
        arg for name, expr in measures.items() for arg in (lit(name), expr.cast("long"))
    ]
    histogram = (
        df.select(explode(create_map(*map_args))).groupBy("key", "value").count()
    )
    cumulative_df = add_running_columns(
        histogram, ["key"], ["value"], totals={"up_to": col("count")}
    )
    score = F.expr(f"1 + ({levels} * (up_to - count)) div {max(row_count, 1)}").alias(
        "score"
    )
    thresholds = cumulative_df.groupBy("key", score).agg(F.min("value")).collect()

    scores = dict.fromkeys(measures, lit(1))
    for name, level, lower_bound in sorted(thresholds):
        scores[name] = when(measures[name] >= lower_bound, level).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
    cell_count_threshold: int = SMALL_CELL_COUNT_THRESHOLD,
) -> DataFrame:
    """Compute sums and exact distinct counts for every subset of ``dimensions``.

    ``grouping_level`` has a bit set for each rolled-up dimension, the first being most significant.
    Spark's cube duplicates every row per grouping set and distinct count before the shuffle. Here
    sums are rolled up from the finest-grained cells. If there are at most ``cell_count_threshold``
    of these, values that occur in the same cells are also rolled up together.
    """

    def build_cell_key(level: int) -> Column:
        bits = format(level, f"0{len(dimensions)}b")
        dimension_exprs = (
            when(lit(bit == "0"), col(d)).alias(d) for bit, d in zip(bits, dimensions)
        )
        return struct(lit(level).alias("grouping_level"), *dimension_exprs)

    base_df = materialize(
        df.withColumns(dict(sums)).select(*dimensions, *distinct_counts.values(), *sums)
    )
    finest_cells = materialize(
        base_df.groupBy(*dimensions).agg(*(F.sum(name).alias(name) for name in sums))
    )
    is_small = finest_cells.count() <= cell_count_threshold

    all_cells = inline(array(*map(build_cell_key, range(2 ** len(dimensions)))))
    partial_aggregates = finest_cells.select(all_cells, *sums)
    for name, column in distinct_counts.items():
        weighted_df = base_df.dropna(subset=column).withColumn(name, lit(1))
        if is_small:
            weighted_df = _collapse_equivalent_values(
                weighted_df, dimensions, column, weight=name
            )
        distinct_df = (
            weighted_df.select(all_cells, column, name).distinct().drop(column)
        )
        partial_aggregates = partial_aggregates.unionByName(
            distinct_df, allowMissingColumns=True
        )
    measures = (total(name).alias(name) for name in (*sums, *distinct_counts))
    return partial_aggregates.groupBy("grouping_level", *dimensions).agg(*measures)


def _collapse_equivalent_values(
    df: DataFrame, dimensions: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Collapse values that occur in the same set of cells into one, with their count as ``weight``."""
    cells = sort_array(collect_set(struct(*dimensions))).alias("cells")
    by_cell_set = df.groupBy(column).agg(cells).groupBy("cells")
    collapsed_df = by_cell_set.agg(
        F.min(column).alias(column), count("*").alias(weight)
    )
    return collapsed_df.select(inline("cells"), column, weight)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a column's non-null rows.

    Values are returned as strings. A single pass builds a fixed-size frequent-items sketch per
    column and task. Raw values are never shuffled, and the sketches are merged in two stages so
    that no task receives all of them.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot([], None, "column_name", "value").dropna()
    merged_sketch_sql = f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})"
    top_values = (
        unpivoted_df.withColumn(
            "merger", floor(spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("column_name", "merger")
        .agg(
            count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {SKETCH_COUNTERS})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(1 / min_share)})"
            ).alias("top"),
        )
    )
    return (
        top_values.select("*", inline("top").alias("key_value", "approx_rows"))
        .filter(col("approx_rows") >= col("total_rows") * min_share)
        .select("column_name", "key_value", "total_rows", "approx_rows")
    )


def fill_calendar(
    df: DataFrame, keys: Sequence[str], period_col: str, monthly: bool = False
) -> DataFrame:
    """Fill in the missing days or months in each group's date range, with measures set to 0."""
    first, last = col("first"), col("last")
    max_offset = (
        month_index(last) - month_index(first) if monthly else datediff(last, first)
    )
    add_periods = add_months if monthly else date_add
    date_spine = (
        df.groupBy(*keys)
        .agg(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
        .withColumn("step", explode(sequence(lit(0), max_offset)))
        .select(*keys, add_periods(first, col("step")).alias(period_col))
    )
    return date_spine.join(df, [*keys, period_col], "left").fillna(0)
