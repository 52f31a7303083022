"""Tests that the recommender avoids partition skew on large communities and top ranks."""

from spokehouse.learning.recommendations import (
    _BROADCAST_RANKS,
    _lookup_ranks,
    _community_volumes,
)
from spokehouse.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from tests.comparison import assert_rows_equal
from tests.running import get_physical_plan


def test_rank_lookup_avoids_skew_and_matches_ranks_beyond_broadcast_limit(
    spark, like_a_cluster
):
    rank_expr = f"IF(id < 4, {_BROADCAST_RANKS} + id, 1) AS rank"
    requested_df = spark.range(0, 400, numPartitions=4).selectExpr(rank_expr)
    ranked_df = spark.range(1, _BROADCAST_RANKS + 3).selectExpr(
        "id AS rank", "-id AS product"
    )
    matched_df = _lookup_ranks(requested_df, ranked_df)
    expected_ranks = [1] * 396 + [_BROADCAST_RANKS + offset for offset in range(3)]
    assert_rows_equal(matched_df, [(rank, -rank) for rank in expected_ranks])
    partition_counts_df = (
        matched_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) == 100


def test_few_communities_are_broadcast_regardless_of_member_count(
    spark, like_a_cluster
):
    labels_df = spark.range(10).selectExpr("id % 2 AS taste", "id AS degree")
    volumes = _community_volumes(labels_df, MAX_BROADCAST_BYTES + 1)
    joined_df = lookup_join(spark.range(2).toDF("taste"), volumes, ["taste"], "inner")
    assert_rows_equal(joined_df, [(0, 20), (1, 25)])
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
