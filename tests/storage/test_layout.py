"""Tests that key range filters match every requested key and skip large gaps between keys."""

import pytest

from spokehouse.storage.layout import MAX_RANGES, build_key_range_filter


@pytest.mark.parametrize("key", ["id", "format_string('SO%07d', id)"])
def test_outliers_and_hot_key_do_not_widen_key_ranges_of_large_batch(spark, key):
    stored_df = spark.range(200_000).selectExpr("id", f"{key} AS key")
    batch_df = stored_df.filter("id >= 180000 OR id IN (3, 50000, 120000)")
    hot_key_df = (
        spark.range(100_000)
        .selectExpr("77777L AS id")
        .selectExpr("id", f"{key} AS key")
    )
    range_filter = build_key_range_filter(batch_df.union(hot_key_df), "key")
    assert batch_df.union(hot_key_df).filter(~range_filter).isEmpty()
    assert stored_df.filter(range_filter).count() == 20_004


@pytest.mark.parametrize("count", [1, 2, 7, MAX_RANGES])
def test_filter_matches_small_sparse_key_set_exactly(spark, count):
    range_filter = build_key_range_filter(
        spark.range(count).selectExpr("3 * id * id + 1 AS id"), "id"
    )
    matched_rows = spark.range(20_000).filter(range_filter).collect()
    assert [row.id for row in matched_rows] == [3 * n * n + 1 for n in range(count)]


def test_filter_excludes_null_keys_and_matches_invalid_utf8_keys(spark):
    null_keys_df = spark.sql("SELECT CAST(NULL AS STRING) AS key")
    assert null_keys_df.filter(build_key_range_filter(null_keys_df, "key")).isEmpty()
    # Intentionally corrupt: these bytes are not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'53FF31' AS STRING) AS key")
    assert (
        invalid_utf8_df.filter(build_key_range_filter(invalid_utf8_df, "key")).count()
        == 1
    )
