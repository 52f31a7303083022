"""Revenue reports over time and by dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    year,
)

from spokehouse.functions.codes import or_unknown
from spokehouse.functions.dates import completed_years
from spokehouse.functions.measures import first_matching_label, total
from spokehouse.operators.joins import lookup_join, point_in_time_join
from spokehouse.operators.statistics import cube, fill_calendar
from spokehouse.plans.backfill import build_history_from_feeds
from spokehouse.plans.models import FeedModels, open_models
from spokehouse.storage.scratch import materialize

# Minimum age for each band, oldest first.
AGE_BANDS = {"60+": 60, "45-59": 45, "30-44": 30, "under 30": 0}


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build the cube of lines, orders, customers and revenue by year, country and category.

    All subtotals are included. The ``grouping_level`` bitmask distinguishes them from groups of
    unknown values: 4 is set if year is rolled up, 2 for country and 1 for category.
    """
    dimensions = {
        "order_year": year("order_date"),
        "country": col("customer_country"),
        "category": col("product_category_name"),
    }
    sums = {
        "line_count": lit(1),
        "quantity": col("order_qty"),
        "revenue": col("total_amount"),
    }
    distinct_counts = {"order_count": "order_id", "customer_count": "customer_key"}
    lines_df = open_models(spark, location).star().withColumns(dimensions)
    return cube(lines_df, list(dimensions), sums, distinct_counts).select(
        "grouping_level",
        *dimensions,
        "line_count",
        *distinct_counts,
        "quantity",
        "revenue",
    )


def monthly_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly and year-to-date revenue, with month-over-month and year-over-year growth.

    Months without orders are filled with 0. Growth is null if the base month is zero or missing.
    """
    lines_df = open_models(spark, location).order_lines()
    monthly_df = materialize(
        lines_df.groupBy(trunc("order_date", "month").alias("order_month")).agg(
            count_distinct("order_id").alias("order_count"),
            total("total_amount").alias("revenue"),
        )
    ).dropna(subset="order_month")

    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    trend_df = fill_calendar(monthly_df, [], "order_month", monthly=True)
    trend_df = trend_df.withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    for name, lag_months in {"growth_month": 1, "growth_year": 12}.items():
        prior_period_df = monthly_df.select(
            add_months("order_month", lag_months).alias("order_month"),
            col("revenue").alias("base"),
        )
        growth = try_divide(col("revenue") - col("base"), col("base"))
        trend_df = (
            trend_df.join(prior_period_df, "order_month", "left")
            .withColumn(name, growth)
            .drop("base")
        )
    return trend_df


def revenue_by_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Break down each product line's revenue by customer age band, gender and marital status.

    Age is calculated as of the order date. Lines without a customer or a product are excluded.
    """
    age = completed_years(col("customer_birth_date"), col("order_date"))
    age_band = first_matching_label(
        {name: col("age") >= min_age for name, min_age in AGE_BANDS.items()}
    )
    lines_df = (
        open_models(spark, location)
        .star()
        .dropna(subset=["customer_key", "product_key"])
    )
    segments_df = (
        lines_df.withColumn("age", age)
        .withColumn("age_band", or_unknown(age_band))
        .groupBy(
            "product_line", "age_band", "customer_gender", "customer_marital_status"
        )
        .agg(
            count_distinct("customer_key").alias("customer_count"),
            total("total_amount").alias("revenue"),
        )
    )
    product_line_revenue = F.sum("revenue").over(Window.partitionBy("product_line"))
    return segments_df.withColumn(
        "revenue_share", try_divide("revenue", product_line_revenue)
    )


def revenue_as_was_as_is(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare yearly revenue by the customer's country at order time and by their current country.

    The star schema stores only the current country, so a move restates historical revenue; this
    report shows by how much. Both columns sum to the same total in every year.
    """
    history_df = build_history_from_feeds(spark, feed_dir).withColumnRenamed(
        "customer_country", "former"
    )
    history_df = materialize(
        history_df.select("customer_id", "former", "valid_from", "valid_to")
    )
    current_df = history_df.filter("valid_to IS NULL").selectExpr(
        "customer_id", "former AS present"
    )

    lines_df = FeedModels(spark, feed_dir).order_lines().dropna(subset="order_date")
    daily_df = lines_df.groupBy("customer_id", "order_date").agg(
        total("total_amount").alias("revenue")
    )
    as_was_df = point_in_time_join(
        daily_df, history_df, "customer_id", col("order_date")
    )

    def attribute_revenue(country_col: str, as_was: int, as_is: int) -> Column:
        return struct(
            or_unknown(country_col).alias("country"),
            (col("revenue") * as_was).alias("as_was"),
            (col("revenue") * as_is).alias("as_is"),
        )

    attributions = array(
        attribute_revenue("former", as_was=1, as_is=0),
        attribute_revenue("present", as_was=0, as_is=1),
    )
    return (
        lookup_join(as_was_df, current_df, ["customer_id"])
        .select(year("order_date").alias("order_year"), inline(attributions))
        .groupBy("order_year", "country")
        .agg(
            F.sum("as_was").alias("revenue_as_was"),
            F.sum("as_is").alias("revenue_as_is"),
        )
    )
