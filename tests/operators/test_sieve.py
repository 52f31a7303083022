"""Tests that Bloom filtering reduces shuffle without changing results. All orders are synthetic."""

import pytest

from spokehouse.operators.frames import literal_rows
from spokehouse.operators.joins import BLOOM_FILTER_WORDS, split_by_bloom_filter
from spokehouse.operators.latest import latest_per_key_with_ties
from spokehouse.plans import silver
from spokehouse.plans.models import StoredModels
from tests.comparison import assert_rows_equal
from tests.plans.test_load_costs import measure_row_io

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS], ids=["crowded", "roomy"])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    split_dfs = split_by_bloom_filter(
        spark.range(1000), spark.range(0, 1000, 10), ["id"], words
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert unmatched_ids and all(key % 10 for key in unmatched_ids)


def test_latest_per_key_with_ties_keeps_duplicates_with_bloom_filter(spark):
    expected = [("a", 2), ("a", 2), ("b", 1), ("b", 1), ("", 3)]
    df = literal_rows(spark, [("a", 1), ("", 2), *expected], "key string, time int")
    assert_rows_equal(
        latest_per_key_with_ties(df, ["key"], "time", sift=True), expected
    )


def test_current_lines_avoids_shuffling_unchanged_orders(spark, warehouse):
    sales_df = spark.range(20_000).selectExpr(
        "concat('SO', id DIV 10) AS sales_order_id",
        "IF(id % 1000 = 0, 1, 2) AS extracted_at",
    )
    silver.SALES.table(warehouse).replace(sales_df)
    models, order_lines = StoredModels(warehouse), []
    _, rows_shuffled, _ = measure_row_io(
        spark, lambda: order_lines.extend(models.current_lines().collect())
    )
    assert_rows_equal(sales_df.filter("extracted_at = 2"), order_lines)
    assert rows_shuffled < 4_000
