"""Approximate metrics from sketches, accepting a small, bounded error to avoid a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
)

from spokehouse.functions.codes import or_unknown
from spokehouse.functions.dates import month_label
from spokehouse.functions.measures import total
from spokehouse.plans.models import open_models
from spokehouse.storage.warehouse import GOLD

ALL_TIME = "all"

# 2**15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error near 0.6%.
REGISTER_BITS = 15

QUANTILE_PERCENTS = (50, 90, 95, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_buyer_sketches(star_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers and a line count per category and month."""
    return (
        star_df.dropna(subset=["customer_key", "order_date"])
        .groupBy(
            or_unknown("product_category_name").alias("category"),
            month_label(col("order_date")).alias("month"),
        )
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_key", REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates per month, per year and for all time."""
    periods = array("month", substring("month", 1, 4), lit(ALL_TIME))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per category and period, from stored monthly sketches."""
    models = open_models(spark, location)
    sketches_df = models.warehouse.table(GOLD, "buyer_sketches").replace(
        build_buyer_sketches(models.star())
    )
    return estimate_buyers_by_period(sketches_df)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and the upper quantiles of order value, per month and for all time."""
    lines_df = open_models(spark, location).order_lines().dropna(subset="order_date")
    orders_df = lines_df.groupBy("order_id").agg(
        month_label(F.min("order_date")).alias("month"),
        total("total_amount").alias("value"),
    )
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    periods_df = (
        orders_df.withColumn("period", explode(array("month", lit(ALL_TIME))))
        .groupBy("period")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(QUANTILE_PERCENTS)), "values"))
    exploded_df = periods_df.select(
        "*", quantiles.alias("quantile_pct", "approx_value")
    )
    return exploded_df.select("period", "quantile_pct", "order_count", "approx_value")
