"""Tests that row numbers and running totals match a sequential loop under any partitioning."""

import random
from datetime import date
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from spokehouse.operators.frames import literal_rows
from spokehouse.operators.ordered import (
    drop_consecutive_duplicates,
    add_surrogate_key,
    add_running_columns,
    add_version_end_dates,
)
from tests.comparison import assert_rows_equal
from tests.running import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def max_partition_size(df) -> int:
    sizes_df = df.select(spark_partition_id().alias("place")).groupBy("place").count()
    return max(row["count"] for row in sizes_df.collect())


def test_surrogate_keys_are_consecutive_in_sort_order_with_nulls_first(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 5, rng.randrange(100)]) for _ in range(300)]
    df = literal_rows(spark, zip(values), "value int")
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    assert_rows_equal(
        add_surrogate_key(df, ["value"], "key", start=11),
        enumerate(sorted_values, start=11),
    )


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id div 4000 AS value"
    )
    keyed_df = add_surrogate_key(duplicates_df, ["value"], "key")
    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 4001))
    assert max_partition_size(keyed_df) <= 1500
    assert "SinglePartition" not in get_physical_plan(keyed_df)


def test_surrogate_keys_have_no_gaps_after_task_retries(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source_df = spark.range(0, 1000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    keyed_df = add_surrogate_key(source_df, [desc("id")], "key").mapInArrow(
        fail_first_attempt, "key long, id long"
    )
    stored_df = warehouse.table("gold", "numbered").replace(keyed_df)
    assert_rows_equal(stored_df, [(1000 - row_id, row_id) for row_id in range(1000)])


def test_running_columns_continue_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    rng = random.Random(2)
    groups = rng.choices(["hot", None, *"abcdefgh"], [12, 6, *[1] * 8], k=400)
    data = [
        (group, step, rng.choice([None, -3, 1, 7])) for step, group in enumerate(groups)
    ]

    expected = []
    for _, rows in groupby(
        sorted(data, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        running_total, previous_value = 0, None
        for row_number, (group, step, value) in enumerate(rows, start=1):
            running_total += value or 0
            expected.append(
                (group, step, value, row_number, running_total, previous_value)
            )
            previous_value = value

    actual_df = add_running_columns(
        literal_rows(spark, data, "name string, step int, value bigint"),
        ["name"],
        ["step"],
        totals={"number": lit(1), "so_far": col("value")},
        previous={"before": col("value")},
    )
    assert_rows_equal(actual_df, expected)


def test_version_end_date_is_day_before_next_start_date(spark):
    versions = [
        ("a", 9, date(2024, 1, 1), date(2024, 2, 29)),
        ("a", 10, date(2024, 3, 1), None),
        ("a", 11, None, None),
        (None, 1, date(2020, 1, 1), date(2019, 12, 31)),
        (None, 2, date(2020, 1, 1), None),
    ]
    df = literal_rows(
        spark, [row[:3] for row in versions], "key string, id int, start date"
    )
    assert_rows_equal(
        add_version_end_dates(df, ["key"], ["id"], "start", "end"), versions
    )


def test_drop_consecutive_duplicates_keeps_only_value_changes(spark):
    values = [None, "x", "x", None, None, "x", "y", "y"]
    data = [("a", step, value) for step, value in enumerate(values)]
    df = literal_rows(spark, data, "key string, step int, value string")
    assert_rows_equal(
        drop_consecutive_duplicates(df, ["key"], ["step"], "value"),
        [data[n] for n in (1, 3, 5, 6)],
    )
