"""Product sales and margin reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    trunc,
    try_divide,
    try_multiply,
    try_subtract,
    when,
    year,
)

from spokehouse.functions.codes import or_unknown
from spokehouse.functions.measures import first_matching_label, total
from spokehouse.operators.joins import lookup_join, point_in_time_join
from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.ordered import add_running_columns
from spokehouse.plans import gold, silver
from spokehouse.plans.models import Models, open_models
from spokehouse.sources.feeds import SYNC_ORDER
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import GOLD

# Cumulative revenue thresholds in percent. A product gets the first class whose threshold the
# higher-ranked products have not reached.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _build_cost_versions(products_df: DataFrame) -> DataFrame:
    """Build one cost version per product number and start date, valid until the next one starts.

    Deduplicating first limits each window partition to one row per calendar day.
    """
    versions_df = products_df.dropna(subset=["prd_key", "prd_start_date"]).select(
        col("prd_key").alias("product_number"),
        col("prd_start_date").alias("valid_from"),
        col("prd_id").alias("product_id"),
        col("cat_id").alias("category_id"),
        col("prd_cost").alias("unit_cost"),
        *SYNC_ORDER,
    )
    deduplicated_df = latest_per_key(
        versions_df, ["product_number", "valid_from"], ["product_id", *SYNC_ORDER]
    )
    version_window = Window.partitionBy("product_number").orderBy("valid_from")
    return deduplicated_df.drop(*SYNC_ORDER).withColumn(
        "valid_to", lead("valid_from").over(version_window)
    )


def compute_line_margins(models: Models) -> DataFrame:
    """Return every current order line with its unit cost as of the order date and its margin."""
    lines_df = models.order_lines().select(
        "order_id", "product_number", "order_date", "order_qty", "total_amount"
    )
    versions_df = materialize(_build_cost_versions(models.silver(silver.PRODUCTS)))
    line_costs_df = point_in_time_join(
        lines_df, versions_df, "product_number", col("order_date")
    )
    margin = try_subtract("total_amount", try_multiply("order_qty", "unit_cost"))
    return line_costs_df.drop("valid_from", "valid_to").withColumn("margin", margin)


def orders_cost_at_order_date(spark: SparkSession, location: str) -> DataFrame:
    """Look up each order line's cost from the product version effective on its order date.

    This is the latest version starting on or before that date; end dates are ignored. Lines with
    no matching version have a null cost and margin.
    """
    return compute_line_margins(open_models(spark, location))


def gross_margin_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Report quarterly revenue, cost and margin per category and subcategory.

    Costs are as of the order date. Lines with a null margin are excluded.
    """
    models = open_models(spark, location)
    quarterly_df = (
        compute_line_margins(models)
        .dropna(subset="margin")
        .groupBy(trunc("order_date", "quarter").alias("order_quarter"), "category_id")
        .agg(
            F.sum("total_amount").alias("sold"),
            F.sum("margin").alias("earned"),
            count_if(col("margin") < 0).alias("losses"),
        )
    )
    categories_df = gold.get_latest_records(
        models.silver(silver.CATEGORIES), "id", "cat", "subcat"
    )
    category_cols = or_unknown("cat").alias("category"), or_unknown("subcat").alias(
        "subcategory"
    )
    revenue, margin = F.sum("sold"), F.sum("earned")
    return (
        lookup_join(quarterly_df, categories_df, {"category_id": "id"})
        .groupBy("order_quarter", *category_cols)
        .agg(
            revenue.alias("revenue"),
            (revenue - margin).alias("total_cost"),
            margin.alias("margin"),
            try_divide(margin, revenue).alias("margin_rate"),
            F.sum("losses").alias("loss_lines"),
        )
    )


def top_products_by_category(
    spark: SparkSession, location: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` products by revenue for each category and year.

    Spark applies the rank limit within each task, before the window's shuffle.
    """
    models = open_models(spark, location)
    yearly_df = (
        models.facts()
        .groupBy(year("order_date").alias("order_year"), "product_key")
        .agg(
            total("order_qty").alias("quantity"), total("total_amount").alias("revenue")
        )
        .dropna(subset="order_year")
    )
    sales_df = yearly_df.join(models.dim_products(), "product_key")
    sales_df = sales_df.withColumn("category", or_unknown("product_category_name"))
    product_cols = ["product_key", "product_number", "product_name"]
    category_window = Window.partitionBy("order_year", "category")
    rank_window = category_window.orderBy(desc("revenue"), "product_key")
    ranked_df = sales_df.withColumn("sales_rank", row_number().over(rank_window))
    return ranked_df.filter(col("sales_rank") <= places).select(
        "order_year", "category", "sales_rank", *product_cols, "quantity", "revenue"
    )


def product_abc_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the product mart: every current product's sales, cumulative share and ABC class.

    In descending revenue order, class A covers the first 80% of revenue and B the next 15%. All
    other products, including those with no sales, are class C.
    """
    models = open_models(spark, location)
    facts_df = models.facts()
    sales_df = facts_df.groupBy("product_key").agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_key").alias("customer_count"),
        F.sum("total_amount").alias("revenue"),
    )
    product_cols = ["product_key", "product_number", "product_category_name"]
    products_df = models.dim_products().select(*product_cols)
    report_df = materialize(products_df.join(sales_df, "product_key", "left").fillna(0))

    has_revenue = col("revenue") > 0
    total_revenue = report_df.filter(has_revenue).agg(total("revenue")).first()[0]
    cumulative_df = add_running_columns(
        report_df.withColumn("earns", has_revenue),
        ["earns"],
        [desc("revenue"), "product_key"],
        totals={"up_to": col("revenue")},
    )
    preceding_revenue = (col("up_to") - col("revenue")).cast("decimal(30)")
    grand_total = lit(total_revenue).cast("decimal(30)")
    class_conditions = {
        name: has_revenue & (preceding_revenue * 100 < grand_total * pct)
        for name, pct in ABC_THRESHOLDS.items()
    }
    mart_df = cumulative_df.select(
        *report_df.columns,
        when(has_revenue, try_divide("up_to", lit(total_revenue))).alias(
            "cumulative_share"
        ),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )
    return models.warehouse.table(GOLD, "product_report").replace(mart_df)
