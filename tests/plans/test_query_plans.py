"""Tests for column pruning and the physical plan properties that jobs need in order to scale."""

import re

from pyspark.sql import functions as F

from spokehouse.plans.models import FeedModels
from spokehouse.reports.products import top_products_by_category
from tests.running import get_physical_plan

# The JVM never JIT-compiles methods above this bytecode size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_report_prunes_unused_feeds_and_columns(spark, odd_dir):
    star_df = FeedModels(spark, odd_dir).star()
    scanned_columns = get_scanned_columns(
        get_physical_plan(star_df.groupBy("customer_country").agg(F.sum("order_qty")))
    )
    assert {"sls_quantity", "cntry"} <= scanned_columns
    assert not scanned_columns & {
        "sls_sales",
        "sls_order_dt",
        "landed_at",
        "bdate",
        "subcat",
    }


def test_star_join_with_large_dimensions_avoids_broadcast_and_single_partition(
    spark, odd_dir, like_a_cluster
):
    plan = get_physical_plan(FeedModels(spark, odd_dir).star())
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_star_join_codegen_stays_below_jit_limit(spark, odd_dir, configure):
    star_df = FeedModels(spark, odd_dir).star()
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": "1p",
        }
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(star_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(top_products_by_category(spark, odd_dir))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)
