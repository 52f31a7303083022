"""Tests that erasing a small set of customers does not shuffle the target tables."""

from pyspark.sql.functions import col

from spokehouse.plans.erasure import _Erasure
from tests.comparison import assert_rows_equal
from tests.feeds import make_change, deliver
from tests.running import crash, get_warehouse_path, get_physical_plan


def test_small_set_of_erased_customers_is_broadcast(spark, warehouse, like_a_cluster):
    delete_event = make_change(1, "2024-01-01", "D", cst_id="1", cst_key="KD2")
    deliver(get_warehouse_path(warehouse) / "bronze", "customer_info", [delete_event])
    rule = _Erasure(warehouse, crash).of_person(col("id"), "number")
    remaining_df, erasure_counts = rule.apply(
        spark.range(4).selectExpr("id", "concat('KD', id) AS number")
    )
    assert erasure_counts == [2, 0]
    assert_rows_equal(remaining_df, [(0, "KD0"), (3, "KD3")])
    assert "SortMergeJoin" not in get_physical_plan(remaining_df)
