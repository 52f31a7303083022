"""Tests that building the star schema avoids unnecessary I/O. All orders are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from spokehouse.operators.ordered import add_surrogate_key
from spokehouse.plans import gold
from spokehouse.storage.scratch import materialize, get_scratch_root
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def measure_scratch_bytes(spark, build):
    """Call ``build`` and return its result and the total size of the scratch files it writes."""
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_dirs = set(scratch_dir.iterdir())
    result = build()
    files = (
        file
        for new_dir in set(scratch_dir.iterdir()) - existing_dirs
        for file in new_dir.glob("part*")
    )
    return result, sum(file.stat().st_size for file in files)


def test_fact_key_generation_writes_less_than_half_of_checkpoint_size(spark):
    order_lines_df = spark.range(40_000).selectExpr(
        "concat('SO', id DIV 3) AS order_id",
        "id DIV 3 % 100 AS customer_id",
        "STRING(id % 50) AS product_number",
        *(
            f"date_from_unix_date(id DIV 300) AS {name}_date"
            for name in ("order", "ship", "due")
        ),
        "id % 50 AS total_amount",
        "1L AS order_qty",
        "DOUBLE(id % 50) AS product_unit_price",
        "id AS cdc_lsn",
    )
    customers_df = spark.range(100).selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    products_df = spark.range(50).selectExpr(
        "id AS product_key", "STRING(id) AS product_number"
    )
    fact_df, scratch_bytes = measure_scratch_bytes(
        spark, lambda: gold.build_fact_orders(order_lines_df, customers_df, products_df)
    )
    _, checkpoint_bytes = measure_scratch_bytes(spark, lambda: materialize(fact_df))
    assert 0 < scratch_bytes < checkpoint_bytes / 2


@pytest.mark.parametrize("count", [0, 1000])
def test_compact_surrogate_keys_follow_sort_order_across_partitions(spark, count):
    df = spark.range(0, count, numPartitions=3).selectExpr("id % 7 AS value")
    expected = enumerate(sorted((n % 7 for n in range(count)), reverse=True), start=5)
    assert_rows_equal(
        add_surrogate_key(df, [desc("value")], "key", start=5, compact=True), expected
    )
