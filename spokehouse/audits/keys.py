"""Join key audits: duplicate, missing, late-arriving and skewed keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from spokehouse.functions.dates import month_label
from spokehouse.functions.measures import first_matching_label, total
from spokehouse.functions.parsing import parse_integer
from spokehouse.operators.checks import Relationship, Tables, failing_values
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import FanOutError, find_fan_out_keys, lookup_join
from spokehouse.operators.statistics import find_heavy_hitters
from spokehouse.plans import gold, silver
from spokehouse.plans.models import Models, open_models
from spokehouse.sources.feeds import CUSTOMER_FEED, SALES_FEED, read_feed

# The joins that build the gold tables, each mapping a foreign key to its lookup key.
GOLD_JOINS = {
    "location": Relationship("customers", "cst_key", "locations", "cid"),
    "demographics": Relationship("customers", "cst_key", "demographics", "cst_id"),
    "category": Relationship("products", "cat_id", "categories", "id"),
    "customer": Relationship("lines", "customer_id", "customers", "cst_id"),
    "product": Relationship("lines", "product_number", "products", "prd_key"),
}

# Midpoint between the key frequency that must be detected (1%) and one safe to ignore (0.5%).
HEAVY_KEY_SHARE = 0.0075


def _gold_join_inputs(models: Models) -> dict[str, DataFrame]:
    """Return the inputs to the gold joins. Each dimension has the grain of its main silver table."""
    return {
        "customers": models.silver(silver.CUSTOMERS),
        "locations": models.silver(silver.LOCATIONS),
        "demographics": models.silver(silver.DEMOGRAPHICS),
        "products": gold.filter_current_products(models.silver(silver.PRODUCTS)),
        "categories": models.silver(silver.CATEGORIES),
        "lines": models.order_lines(),
    }


def _union_join_keys(
    tables: Tables, join_keys: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Union the keys on one side of each join, given as (table, column), in one scan per table."""
    keys_by_table = defaultdict(list)
    for join_name, (table, column) in join_keys.items():
        keys_by_table[table].append(col(column).cast("string").alias(join_name))
    return union_all(
        tables[table].select(*keys).unpivot([], None, "join_name", "key_value")
        for table, keys in keys_by_table.items()
    )


def join_fanout_audit(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """List duplicate lookup keys in the gold joins and the extra rows a plain join would produce.

    With ``strict``, any duplicate key raises :class:`FanOutError` before the join is attempted.
    """
    tables = _gold_join_inputs(open_models(spark, location))
    left = {name: (join.table, join.column) for name, join in GOLD_JOINS.items()}
    right = {
        name: (join.parent, join.parent_column) for name, join in GOLD_JOINS.items()
    }
    keys = ["join_name", "key_value"]
    audit_df = find_fan_out_keys(
        _union_join_keys(tables, left), _union_join_keys(tables, right), keys
    )
    if strict and (example := audit_df.first()):
        raise FanOutError(
            f"the {example.join_name} join repeats the key {example.key_value!r}"
        )
    return audit_df


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """List the customers, products and categories that are referenced but do not exist.

    Surrogate key checks cannot detect these, because an unmatched order line gets a null key.
    """
    joins = {name: GOLD_JOINS[name] for name in ("customer", "product", "category")}
    relationship = first_matching_label(
        {name: col("column_name") == join.column for name, join in joins.items()}
    )
    tables = _gold_join_inputs(open_models(spark, location))
    return failing_values(tables, list(joins.values())).select(
        relationship.alias("relationship"),
        col("failing_value").alias("missing_key"),
        col("row_count").alias("child_rows"),
    )


def fact_match_rates(spark: SparkSession, location: str) -> DataFrame:
    """Report the monthly count and revenue of fact rows with no matching customer or product."""
    no_customer = col("customer_key").isNull()
    no_product = col("product_key").isNull()
    is_unmatched = no_customer | no_product
    facts_df = open_models(spark, location).facts()
    return facts_df.groupBy(month_label(col("order_date")).alias("order_month")).agg(
        count("*").alias("row_count"),
        count_if(no_customer).alias("no_customer_rows"),
        count_if(no_product).alias("no_product_rows"),
        (count_if(is_unmatched) / count("*")).alias("unmatched_ratio"),
        total(when(is_unmatched, col("total_amount"))).alias("unmatched_revenue"),
    )


def late_arriving_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find customers whose orders landed on an earlier day than their customer record.

    These orders have no customer in the fact table until the record lands. ``wait_days`` is the
    length of that delay.
    """
    arrivals_df = (
        read_feed(spark, feed_dir, CUSTOMER_FEED)
        .groupBy(parse_integer(col("cst_id")).alias("customer_id"))
        .agg(F.min("landed_at").alias("customer_landed_at"))
    )
    sales_df = silver.drop_missing_order_numbers(
        read_feed(spark, feed_dir, SALES_FEED)
    ).select(
        parse_integer(col("sls_cust_id")).alias("customer_id"),
        "sls_ord_num",
        "landed_at",
    )
    order_landed, customer_landed = (
        col(c).cast("date") for c in ("landed_at", "customer_landed_at")
    )
    wait_days = datediff(customer_landed, order_landed)
    early_orders_df = lookup_join(
        sales_df, arrivals_df, ["customer_id"], "inner", also=wait_days > 0
    )
    return early_orders_df.groupBy("customer_id", "customer_landed_at").agg(
        F.min("landed_at").alias("first_order_landed_at"),
        count_distinct("sls_ord_num").alias("early_orders"),
        F.max(wait_days).alias("wait_days"),
    )


def heavy_join_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the customer and product keys that skew the fact table joins, using bounded memory."""
    sales_df = read_feed(spark, feed_dir, SALES_FEED)
    return find_heavy_hitters(sales_df, ["sls_cust_id", "sls_prd_key"], HEAVY_KEY_SHARE)
