"""Order status as an accumulating snapshot: one row per order, updated as the order progresses.

The order fact keeps the lines of an order's latest extraction, including deleted ones. This table
tracks each line through the CDC log instead, so it shows which orders are still to be delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, greatest, isnull, lit, when

from spokehouse.functions.measures import first_matching_label, total
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import earliest_per_key
from spokehouse.operators.ordered import add_running_columns
from spokehouse.plans import gold, silver
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.sources.feeds import DELETE, INSERT, SALES_FEED, is_operation, read_feed
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import AUDIT, GOLD, Warehouse

ORDER_STATUS = "fact_order_status"
UNNUMBERED_CHANGES = "sales_without_order_number"

# The CRM's sentinel ship date for a line that has not shipped yet.
NOT_SHIPPED = 0

STATES = ("open", "shipped", "unclear", "deleted")

_ORDER_PRODUCT_KEY = ["order_id", "product_number"]


def derive_line_states(sales_feed: DataFrame) -> DataFrame:
    """Deduplicate the changes, and set ``state`` on the latest change of each order line.

    The source has no line number, so the line count per order and product (including a null
    product) is its number of inserts, at least one. Each delete removes a line, unless a later
    change shows that one remains. The latest non-delete changes describe the remaining lines. A line
    whose ship date is neither a valid date nor ``NOT_SHIPPED`` is ``unclear``.
    """
    is_unshipped = (col("sls_ship_dt") == NOT_SHIPPED).alias("waits")
    cleaned = silver.select_cleaned_columns(
        sales_feed, silver.sales_columns(), "cdc_op", is_unshipped
    )
    renamed = cleaned.withColumnsRenamed(gold.LINE_COLUMN_RENAMES).withColumn(
        "ends", is_operation(DELETE)
    )
    detail_columns = [
        "cdc_op",
        "ends",
        "waits",
        "ship_date",
        "due_date",
        "total_amount",
    ]
    renamed = renamed.select(
        *_ORDER_PRODUCT_KEY, *silver.LINEAGE_COLUMNS, *detail_columns
    )
    dedup_key = [*_ORDER_PRODUCT_KEY, "cdc_lsn"]
    changes = materialize(earliest_per_key(renamed, dedup_key, ["extracted_at"]))

    line_count = greatest(count_if(is_operation(INSERT)), lit(1))
    latest_is_upsert = F.max("cdc_lsn").eqNullSafe(
        F.max(when(~col("ends"), col("cdc_lsn")))
    )
    live_count = greatest(line_count - count_if("ends"), latest_is_upsert.cast("int"))
    counts = changes.groupBy(*_ORDER_PRODUCT_KEY).agg(
        live_count.alias("live"), line_count.alias("lines")
    )
    partition_by = [*_ORDER_PRODUCT_KEY, "ends"]
    ranked = add_running_columns(
        changes, partition_by, [desc("cdc_lsn")], totals={"recency": lit(1)}
    )
    state_rules = {
        "deleted": col("ends"),
        "open": col("waits"),
        "unclear": isnull("ship_date"),
    }
    is_latest_change = expr("recency <= if(ends, lines - live, live)")
    state = when(
        is_latest_change, first_matching_label(state_rules, otherwise="shipped")
    )
    return lookup_join(ranked, counts, _ORDER_PRODUCT_KEY, null_safe=True).withColumn(
        "state", state
    )


def build_order_status(sales_feed: DataFrame) -> DataFrame:
    """Aggregate line counts by state, the unshipped amount and first sync time per order number."""
    in_state = {state: col("state") == state for state in STATES}
    by_order = derive_line_states(sales_feed.filter("sls_ord_num != ''")).groupBy(
        "order_id"
    )
    orders = by_order.agg(
        F.min("extracted_at").alias("first_seen_at"),
        *(count_if(in_state[state]).alias(f"{state}_lines") for state in STATES),
        total(when(in_state["open"], col("total_amount"))).alias("open_amount"),
        F.min(when(in_state["open"], col("due_date"))).alias("next_due_date"),
        F.max(when(in_state["shipped"], col("ship_date"))).alias("last_ship_date"),
    )
    has_lines = {
        state: col(f"{state}_lines") > 0 for state in ("open", "unclear", "shipped")
    }
    status_rules = {
        "partly shipped": has_lines["open"] & has_lines["shipped"],
        **has_lines,
    }
    return orders.withColumn(
        "order_status", first_matching_label(status_rules, otherwise="deleted")
    )


def write_order_status(warehouse: Warehouse, feed_dir: str, run: Run) -> DataFrame:
    """Overwrite the order status table from the changes visible to the run, and return it.

    Changes without an order number cannot be attributed to an order and go to an audit table.
    """
    sales = run.sees(read_feed(warehouse.spark, feed_dir, SALES_FEED))
    unnumbered = sales.filter("coalesce(sls_ord_num, '') = ''")
    warehouse.table(AUDIT, UNNUMBERED_CHANGES).replace(unnumbered)
    return warehouse.table(GOLD, ORDER_STATUS).replace(build_order_status(sales))


def fact_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the table of open, partly shipped, shipped and deleted orders."""
    return write_order_status(Warehouse.scratch(spark), feed_dir, LATEST_RUN)
