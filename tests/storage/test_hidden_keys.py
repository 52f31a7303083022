"""Tests that a layer's delete keys are broadcast only when the key count is small."""

from spokehouse.operators.merge import upsert
from tests.running import get_physical_plan


def test_large_delete_key_set_is_not_broadcast_despite_small_files(spark, warehouse):
    table = warehouse.table("silver", "keyed")
    for row_count in (5, 10):
        upsert(table, spark.range(row_count), ["id"])
    assert "Broadcast" in get_physical_plan(table.read())
    upsert(table, spark.range(3), ["id"], scope=spark.range(1_000_000))
    assert "Broadcast" not in get_physical_plan(table.read())
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
