"""Customer reports on purchasing behaviour, order frequency and retention.

Order lines can be heavily skewed towards one account, so they are aggregated first. Plain windows
partitioned by customer are used only where the number of dates bounds the partition size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    inline,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from spokehouse.functions.codes import UNKNOWN
from spokehouse.functions.dates import date_literal, month_index
from spokehouse.functions.measures import total
from spokehouse.operators.ordered import (
    drop_consecutive_duplicates,
    add_running_columns,
)
from spokehouse.operators.statistics import fill_calendar, add_quantile_scores
from spokehouse.plans import silver
from spokehouse.plans.models import FeedModels, open_models
from spokehouse.plans.runs import LATEST_RUN
from spokehouse.sources.feeds import SYNC_ORDER
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import GOLD

REPORT_DATE = LATEST_RUN.time.date()
ACTIVITY_WINDOW_DAYS = (1, 30, 90)


def _aggregate_lifetime_orders(lines_df: DataFrame) -> DataFrame:
    order_count = count_distinct("order_id")
    revenue = total("total_amount")
    return lines_df.groupBy("customer_key").agg(
        order_count.alias("order_count"),
        revenue.alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        (revenue / order_count).alias("avg_order_value"),
    )


def _aggregate_product_preferences(lines_df: DataFrame) -> DataFrame:
    """Compute each customer's distinct product count and favourite category.

    Each product belongs to one category, so the per-category distinct counts can be summed.
    """
    category = col("product_category_name")
    by_category_df = lines_df.groupBy("customer_key", category).agg(
        count("*").alias("lines"), count_distinct("product_key").alias("products")
    )
    top_category = F.min(when(category.isNotNull(), struct(-col("lines"), category)))
    return by_category_df.groupBy("customer_key").agg(
        F.sum("products").alias("product_count"),
        top_category["product_category_name"].alias("favourite_category"),
    )


def customer_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the customer mart: lifetime orders, revenue, products and favourite category.

    Customers without orders are included. The favourite category is the one with the most lines,
    with ties broken alphabetically.
    """
    models = open_models(spark, location)
    input_cols = [
        "order_id",
        "order_date",
        "total_amount",
        "product_key",
        "product_category_name",
    ]
    lines_df = materialize(
        models.star().select("customer_key", *input_cols).dropna(subset="customer_key")
    )
    mart_df = (
        models.dim_customers()
        .join(_aggregate_lifetime_orders(lines_df), "customer_key", "left")
        .join(_aggregate_product_preferences(lines_df), "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "revenue"])
        .select(
            "customer_key",
            "customer_id",
            "customer_fullname",
            "customer_country",
            "order_count",
            "product_count",
            "revenue",
            "first_order_date",
            "last_order_date",
            "avg_order_value",
            "favourite_category",
        )
    )
    return models.warehouse.table(GOLD, "customer_report").replace(mart_df)


def customer_order_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's orders by date, with days since the previous one and running spend."""
    lines_df = open_models(spark, location).customer_lines()
    orders_df = lines_df.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        total("total_amount").alias("order_value"),
    )
    sequenced_df = add_running_columns(
        orders_df,
        ["customer_id"],
        ["order_date", "order_id"],
        totals={"order_seq": lit(1), "running_revenue": col("order_value")},
        previous={"previous_date": col("order_date")},
    )
    gap_days = datediff("order_date", "previous_date").alias("days_since_previous")
    return sequenced_df.select(
        *orders_df.columns, "order_seq", gap_days, "running_revenue"
    )


def compute_rfm(lines_df: DataFrame, today: date) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend."""
    return lines_df.groupBy("customer_id").agg(
        datediff(date_literal(today), F.max("order_date")).alias("recency_days"),
        count_distinct("order_id").alias("frequency"),
        total("total_amount").alias("monetary"),
    )


def customer_rfm_scores(
    spark: SparkSession, location: str, today: date = REPORT_DATE
) -> DataFrame:
    """Score every customer with orders from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles over all buyers, with 5 the best. Ties get the same score, so the
    quintiles may differ in size.
    """
    rfm_df = compute_rfm(open_models(spark, location).customer_lines(), today)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return add_quantile_scores(rfm_df, measures, levels=5)


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly retention and revenue for customer cohorts based on first order month."""
    lines_df = open_models(spark, location).customer_lines()
    monthly_df = lines_df.groupBy(
        "customer_id", trunc("order_date", "month").alias("month")
    ).agg(total("total_amount").alias("spend"))
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    activity_df = (
        monthly_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("revenue"))
    )
    # The whole cohort is active in its first month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (col("active_customers") / cohort_size).alias("retention_rate"),
    )


def rolling_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact daily counts of customers who ordered in the last 1, 30 and 90 days.

    Each of a customer's order dates emits +1, then -1 when the window expires or on their next
    order date, whichever is first. For any window length, the daily count is the running sum of
    these deltas.
    """
    lines_df = open_models(spark, location).customer_lines()
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_dates_df = (
        lines_df.select("customer_id", "order_date")
        .distinct()
        .withColumn("next_day", next_order_date)
    )
    gap_days = least(datediff("next_day", "order_date"), lit(max(ACTIVITY_WINDOW_DAYS)))
    gap_counts_df = materialize(
        order_dates_df.groupBy("order_date", gap_days.alias("pause")).count()
    )

    def build_delta(window_days: int, offset_days: Column, sign: int) -> Column:
        return struct(
            lit(window_days).alias("span"),
            date_add("order_date", offset_days).alias("report_date"),
            (col("count") * sign).alias("change"),
        )

    increments = (build_delta(days, lit(0), 1) for days in ACTIVITY_WINDOW_DAYS)
    decrements = (
        build_delta(days, least("pause", lit(days)), -1)
        for days in ACTIVITY_WINDOW_DAYS
    )
    deltas_df = gap_counts_df.select(inline(array(*increments, *decrements)))
    daily_deltas_df = deltas_df.groupBy("span", "report_date").agg(
        F.sum("change").alias("change")
    )

    last_order_date = gap_counts_df.agg(F.max("order_date")).first()[0] or date.min
    active_count = F.sum("change").over(
        Window.partitionBy("span").orderBy("report_date")
    )
    counts_by_window = (
        total(when(col("span") == days, col("active"))).alias(f"active_{days}d")
        for days in ACTIVITY_WINDOW_DAYS
    )
    calendar_df = fill_calendar(daily_deltas_df, ["span"], "report_date")
    calendar_df = calendar_df.filter(
        col("report_date") <= date_literal(last_order_date)
    )
    return (
        calendar_df.withColumn("active", active_count)
        .groupBy("report_date")
        .agg(*counts_by_window)
    )


def country_moves(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count customer moves between countries, with the average number of days before a move.

    Unknown countries are skipped, and a different spelling of the same country is not a move.
    """
    locations_df = (
        FeedModels(spark, feed_dir)
        .silver(silver.LOCATIONS)
        .filter(col("cntry") != UNKNOWN)
    )
    history_df = drop_consecutive_duplicates(
        locations_df.drop("dwh_create_date"), ["cid"], SYNC_ORDER, "cntry"
    )
    start_date = col("extracted_at").cast("date")
    lag_cols = {"from_country": col("cntry"), "began_before": start_date}
    moves_df = add_running_columns(
        history_df, ["cid"], SYNC_ORDER, previous=lag_cols
    ).dropna(subset="from_country")
    return moves_df.groupBy("from_country", col("cntry").alias("to_country")).agg(
        count("*").alias("move_count"),
        count_distinct("cid").alias("customer_count"),
        avg(datediff(start_date, "began_before")).alias("avg_days_before_move"),
    )
