"""Shipping lead time and late shipment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    trunc,
    try_divide,
    when,
)

from spokehouse.functions.codes import or_unknown
from spokehouse.plans.models import open_models


def shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Report days to ship and the number of late order lines per month and country.

    The 90th percentile is exact, computed from a histogram with one row per lead time in days.
    """
    is_shipped = col("ship_date") >= col("order_date")
    lines_df = open_models(spark, location).star().dropna(subset="order_date")
    histogram_df = lines_df.groupBy(
        trunc("order_date", "month").alias("order_month"),
        or_unknown("customer_country").alias("country"),
        when(is_shipped, datediff("ship_date", "order_date")).alias("days"),
    ).agg(
        count("*").alias("lines"),
        count_if(is_shipped).alias("shipped"),
        count_if(is_shipped & (col("ship_date") > col("due_date"))).alias("late"),
    )
    window = Window.partitionBy("order_month", "country")
    shipped_lines = F.sum("shipped")
    reaches_p90 = (
        shipped_lines.over(window.orderBy("days")) * 10
        >= shipped_lines.over(window) * 9
    )
    return (
        histogram_df.withColumn("covers_most", reaches_p90)
        .groupBy("order_month", "country")
        .agg(
            F.sum("lines").alias("line_count"),
            shipped_lines.alias("shipped_lines"),
            F.sum("late").alias("late_lines"),
            try_divide(F.sum(col("days") * col("shipped")), shipped_lines).alias(
                "avg_days"
            ),
            F.min(when(col("covers_most"), col("days"))).alias("p90_days"),
        )
    )
