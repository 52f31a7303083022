"""Tests that medians, quantile scores, cubes and sketches match their standard definitions."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, count_distinct, grouping_id

from spokehouse.functions.measures import total
from spokehouse.operators.frames import literal_rows
from spokehouse.operators.profile import profile_columns
from spokehouse.operators.statistics import (
    cube,
    exact_median,
    find_heavy_hitters,
    add_quantile_scores,
)
from tests.comparison import assert_rows_equal
from tests.feeds import NAN

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_exact_median_handles_odd_even_and_skewed_groups(spark):
    rng = random.Random(8)
    sizes = {"one": 1, "two": 2, "hot": 200, None: 7}
    groups = {
        key: [rng.randrange(150) / 2 for _ in range(size)]
        for key, size in sizes.items()
    }
    data = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        literal_rows(spark, data, "key string, value double"), ["key"], "value"
    )
    assert_rows_equal(
        medians_df,
        [
            (key, len(group_values), statistics.median(group_values))
            for key, group_values in groups.items()
        ],
    )


def test_quantile_scores_use_fraction_of_strictly_smaller_values(spark):
    rng = random.Random(9)
    values = [rng.choice([3, rng.randrange(-20, 20)]) for _ in range(103)]
    df = literal_rows(spark, zip(values), "value bigint")
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // 103)
        for value in values
    ]
    assert_rows_equal(
        add_quantile_scores(df, {"score": col("value")}, levels=5), expected
    )


@pytest.mark.parametrize("few_cells", [0, 1000], ids=["many cells", "few cells"])
def test_cube_matches_builtin_spark_cube(spark, few_cells):
    rng = random.Random(10)
    choices = [["a", "b", None], [1, 2, None], [*range(60), None], [5, -1, None]]
    data = [tuple(map(rng.choice, choices)) for _ in range(150)]
    df = literal_rows(spark, data, "x string, y int, buyer int, amount bigint")
    expected_df = df.cube("x", "y").agg(
        grouping_id(), total("amount"), count_distinct("buyer")
    )
    actual_df = cube(
        df, ["x", "y"], {"revenue": col("amount")}, {"buyers": "buyer"}, few_cells
    )
    assert_rows_equal(
        actual_df.select("x", "y", "grouping_level", "revenue", "buyers"),
        expected_df.collect(),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 249 = 2 THEN -3 END"
    df = spark.range(300_000).selectExpr(f"coalesce({key_expr}, id) AS key")
    heavy_hitters = dict(
        find_heavy_hitters(df, ["key"], 0.0075)
        .select("key_value", "approx_rows")
        .collect()
    )
    assert heavy_hitters == pytest.approx({"-1": 100_000, "-2": 3031}, abs=300)


def test_profile_counts_signed_zeros_and_nans_as_one_distinct_value_each(spark):
    data = [(0.0, ""), (-0.0, "  "), (NAN, " 😀😀"), (NAN, "\t"), (None, None)]
    profile_df = profile_columns(
        {"odd": literal_rows(spark, data, "number double, text string")}
    )
    assert_rows_equal(
        profile_df,
        [
            ("odd", "number", 5, 1, 2, None, None, None),
            ("odd", "text", 5, 1, 4, 2, 1, 3),
        ],
    )
