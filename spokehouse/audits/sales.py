"""Sales audits: cleaning rule impact, quarantined rows and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, split, trunc, try_multiply

from spokehouse.functions.keys import is_filled
from spokehouse.functions.measures import all_matching_labels, total
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.statistics import exact_median
from spokehouse.plans import silver
from spokehouse.plans.models import open_models
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import SALES_FEED, read_feed
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import AUDIT, SILVER, Warehouse

OUTLIER_FACTOR = 3
MIN_LINES_FOR_MEDIAN = 5

# Maps each validation rule to its (raw column, cleaned column) pair.
_DATE_CHECK_COLUMNS = {
    "order_date_invalid": ("sls_order_dt", "sales_order_date"),
    "ship_date_invalid": ("sls_ship_dt", "sales_ship_date"),
    "due_date_invalid": ("sls_due_dt", "sales_due_date"),
    "customer_id_invalid": ("sls_cust_id", "sales_cst_id"),
}


def sales_repair_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the sales rows changed by each cleaning rule and the revenue impact, per month.

    A row is counted under every rule it matches, so the totals are not additive across rules.
    """
    amount, quantity, price = silver.parse_sales_measures()
    cleaned_cols = silver.sales_columns()
    rules = {
        "amount_missing": amount.isNull(),
        "amount_not_positive": amount <= 0,
        "amount_mismatch": (amount > 0) & (try_multiply(quantity, price) != amount),
        "price_derived": price.isNull() | (price <= 0),
    }
    for name, (raw_col, cleaned_col) in _DATE_CHECK_COLUMNS.items():
        rules[name] = col(raw_col).isNotNull() & cleaned_cols[cleaned_col].isNull()

    sales_df = silver.drop_missing_order_numbers(
        silver.filter_after_initial_watermark(read_feed(spark, feed_dir, SALES_FEED))
    )
    by_rule_set_df = sales_df.groupBy(
        trunc(col("extracted_at").cast("date"), "month").alias("extracted_month"),
        all_matching_labels(rules).alias("rules"),
    ).agg(
        count("*").alias("row_count"),
        total(amount).alias("amount_before"),
        total(cleaned_cols["sales_amount"]).alias("amount_after"),
    )
    by_rule_df = by_rule_set_df.withColumn("rule_name", explode(split("rules", ",")))
    sums = (
        F.sum(name).alias(name)
        for name in ("row_count", "amount_before", "amount_after")
    )
    return (
        by_rule_df.filter("rule_name != ''")
        .groupBy("extracted_month", "rule_name")
        .agg(*sums)
    )


def quarantine_sales(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Write each cleaned row to either the accepted or the quarantine table; return the latter."""
    reasons = all_matching_labels(
        {
            "no_customer": col("sales_cst_id").isNull(),
            "no_product": ~is_filled(col("sales_prd_key")),
            "no_order_date": col("sales_order_date").isNull(),
            "no_quantity": col("sales_qty").isNull(),
            "no_amount": col("sales_amount").isNull(),
            "shipped_before_order": col("sales_ship_date") < col("sales_order_date"),
        }
    )
    flagged_df = materialize(sales_df.withColumn("reasons", reasons))
    quarantine_table = warehouse.table(AUDIT, "sales_quarantine")
    outputs = {
        warehouse.table(SILVER, "sales_accepted"): flagged_df.filter(
            "reasons = ''"
        ).drop("reasons"),
        quarantine_table: flagged_df.filter("reasons != ''"),
    }
    parallel_map(warehouse.spark, lambda table: table.replace(outputs[table]), outputs)
    return quarantine_table.read()


def sales_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the sales rows that cleaning could not repair and return them with the reasons."""
    models = open_models(spark, location)
    quarantine_df = quarantine_sales(models.warehouse, models.silver(silver.SALES))
    return quarantine_df.select(
        "sales_order_id", "sales_prd_key", *silver.LINEAGE_COLUMNS, "reasons"
    )


def unit_price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Flag order lines priced far from the product median, which amount repair cannot detect."""
    lines_df = open_models(spark, location).order_lines()
    price = col("unit_price")
    median = col("median_price")
    prices_df = materialize(
        lines_df.select(
            "order_id",
            "product_number",
            "cdc_lsn",
            col("product_unit_price").alias("unit_price"),
        ).filter(col("product_number").isNotNull() & (price > 0))
    )
    medians_df = (
        exact_median(prices_df, ["product_number"], "unit_price")
        .filter(col("value_count") >= MIN_LINES_FOR_MEDIAN)
        .select("product_number", col("median").alias("median_price"))
    )
    is_outlier = (price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median)
    return lookup_join(
        prices_df, medians_df, ["product_number"], "inner", also=is_outlier
    )
