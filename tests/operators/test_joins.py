"""Tests that lookup joins match standard joins and let Spark split skewed partitions."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.operators.frames import literal_rows
from spokehouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    FanOutError,
    broadcast_if_small,
    find_fan_out_keys,
    lookup_join,
    matching,
    not_matching,
    point_in_time_join,
)
from spokehouse.operators.latest import (
    earliest_per_key,
    latest_per_key_with_ties,
    latest_per_key,
)
from tests.comparison import assert_rows_equal
from tests.running import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["bigint", "string"])
def key_type(request) -> str:
    return request.param


@pytest.fixture
def sides(spark, key_type):
    def make_df(value_col: str, data: list[tuple]):
        df = literal_rows(spark, data, f"key bigint, {value_col} string")
        return df.withColumn("key", col("key").cast(key_type))

    lines_df = make_df("line", [(1, "a"), (-2, "b"), (-2, "c"), (3, "d"), (None, "e")])
    return lines_df, make_df(
        "label", [(1, "v"), (-2, "w"), (-2, "x"), (4, "y"), (None, "z")]
    )


def test_lookup_join_matches_left_join(sides):
    lines_df, labels_df = sides
    assert_rows_equal(
        lookup_join(lines_df, labels_df, ["key"]),
        lines_df.join(labels_df, "key", "left").collect(),
    )


def test_null_keys_match_only_when_null_safe(sides):
    assert_rows_equal(matching(*sides, ["key"]).select("line"), "abc")
    assert_rows_equal(not_matching(*sides, ["key"]).select("line"), "de")
    assert_rows_equal(matching(*sides, ["key"], null_safe=True).select("line"), "abce")


def test_strict_lookup_join_raises_on_fan_out(sides):
    lines_df, labels_df = sides
    assert_rows_equal(
        find_fan_out_keys(lines_df, labels_df, ["key"]).drop("key"), [(2, 2, 2)]
    )
    with pytest.raises(FanOutError):
        lookup_join(lines_df, labels_df, ["key"], strict=True)
    assert (
        lookup_join(
            lines_df, labels_df.filter("label != 'x'"), ["key"], strict=True
        ).count()
        == 5
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("INT(id) AS id"), ["id"])


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, key_type):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key_expr = f"CAST(IF(id % 3 = 0, 0, id % 1000) AS {key_type}) AS key"
    lines_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        key_expr, "md5(STRING(id)) AS payload"
    )
    joined_df = lookup_join(lines_df, lines_df.groupBy("key").count(), ["key"])
    summary_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    assert len(summary_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(summary_df)


def test_broadcasts_only_within_size_threshold(spark):
    def get_join_plan(size_bytes: int) -> str:
        return get_physical_plan(
            lookup_join(
                spark.range(9),
                broadcast_if_small(spark.range(3), size_bytes),
                ["id"],
                "inner",
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(MAX_BROADCAST_BYTES)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_BYTES + 1)


@pytest.mark.parametrize("short_history", [3, 1000], ids=["bucketed", "direct"])
def test_point_in_time_join_matches_brute_force(spark, short_history):
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]
    versions = []
    for key, count, last_end in [(1, 60, None), (2, 20, days[360]), (3, 2, None)]:
        *intervals, last_interval = pairwise(
            [*sorted(rng.sample(days[50:300], count)), last_end]
        )
        versions += [
            (key, *interval) for interval in intervals if rng.random() < 0.8
        ] + [(key, *last_interval)]
    probes = [(key, day) for key in (1, 2, 3, 4, None) for day in (*days, None)]

    def find_validity_interval(key, day) -> tuple:
        for version_key, start, end in versions:
            if version_key == key and day and start <= day < (end or date.max):
                return start, end
        return None, None

    joined_df = point_in_time_join(
        literal_rows(spark, probes, "key bigint, day date"),
        literal_rows(spark, versions, "key bigint, valid_from date, valid_to date"),
        "key",
        col("day"),
        short_history,
    )
    assert_rows_equal(
        joined_df, [(*probe, *find_validity_interval(*probe)) for probe in probes]
    )


def test_latest_and_earliest_per_key_rank_nulls_lowest_and_break_ties(spark):
    data = [
        ("a", 1, "x"),
        ("a", 2, "p"),
        ("a", 2, "q"),
        ("a", None, "z"),
        (None, 1, "n"),
    ]
    df = literal_rows(spark, data * 2, "key string, time int, value string")
    assert_rows_equal(latest_per_key(df, ["key"], ["time"]), [data[2], data[4]])
    assert_rows_equal(earliest_per_key(df, ["key"], ["time"]), [data[3], data[4]])


def test_latest_per_key_with_ties_keeps_duplicates(spark):
    expected = [("a", 2), ("a", 2), ("b", 1), ("b", 1)]
    df = literal_rows(spark, [("a", 1), *expected], "key string, time int")
    assert_rows_equal(latest_per_key_with_ties(df, ["key"], "time"), expected)


def test_preserves_columns_that_collide_with_internal_join_keys(spark):
    df = literal_rows(spark, [(1, "kept")], "key bigint, _LOOKUP_key string")
    lookup_df = literal_rows(spark, [(1, "found")], "key bigint, value string")
    assert_rows_equal(lookup_join(df, lookup_df, ["key"]), [(1, "kept", "found")])
