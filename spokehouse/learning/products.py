"""Product demand forecasting and product line imputation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    concat,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    substring_index,
    try_divide,
    when,
)

from spokehouse.functions.codes import UNKNOWN
from spokehouse.functions.dates import date_literal, month_index
from spokehouse.functions.keys import is_filled
from spokehouse.functions.measures import total
from spokehouse.operators.frames import literal_rows
from spokehouse.plans.models import open_models
from spokehouse.storage.scratch import materialize

# Exponential decay factor: each month's weight relative to the following month.
MONTHLY_DECAY = 0.85

# Number of recent months used to measure year-over-year growth.
GROWTH_MONTHS = 6

NUM_HASH_FEATURES = 2**16


def forecast_total_demand(
    monthly_totals: Mapping[int, int], months: int
) -> list[float]:
    """Forecast total monthly demand from totals keyed by lag in months (1 is the latest).

    Uses a seasonal naive forecast scaled by recent year-over-year growth. Falls back to the
    mean of the recent months when prior-year data is missing.
    """
    recent_lags = range(1, GROWTH_MONTHS + 1)
    recent_mean = sum(monthly_totals.get(lag, 0) for lag in recent_lags) / min(
        GROWTH_MONTHS, max(monthly_totals, default=1)
    )
    comparable_lags = [lag for lag in recent_lags if lag + 12 in monthly_totals]
    if not comparable_lags:
        return [recent_mean] * months
    prior_year_total = sum(monthly_totals[lag + 12] for lag in comparable_lags)
    growth = (
        sum(monthly_totals.get(lag, 0) for lag in comparable_lags) / prior_year_total
    )
    seasonal_lags = (12 - step % 12 for step in range(months))
    return [
        monthly_totals[lag] * growth if lag in monthly_totals else recent_mean
        for lag in seasonal_lags
    ]


def product_demand_forecast(
    spark: SparkSession,
    location: str,
    first_month: date = date(2025, 7, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast monthly demand per product, alongside actuals and a naive last-month baseline.

    Most products' sales are too sparse to estimate seasonality, so the forecast is top-down:
    total demand multiplied by the product's recency-weighted share since its first sale.
    """
    lines_df = open_models(spark, location).order_lines().dropna(subset="order_date")
    sales_df = lines_df.filter(
        (col("order_qty") > 0) & is_filled(col("product_number"))
    )
    months_ago = month_index(date_literal(first_month)) - month_index(col("order_date"))
    grouped_sales = sales_df.groupBy("product_number", months_ago.alias("ago"))
    demand_df = materialize(grouped_sales.agg(F.sum("order_qty").alias("units")))

    lag, units = col("ago"), col("units")
    monthly_totals = dict(
        sorted(demand_df.filter(lag > 0).groupBy("ago").agg(F.sum(units)).collect())
    )
    cumulative_weighted_units = accumulate(
        qty * MONTHLY_DECAY**month_lag for month_lag, qty in monthly_totals.items()
    )
    exposures_df = literal_rows(
        spark,
        zip(monthly_totals, cumulative_weighted_units),
        "first_sale int, exposure double",
    )

    products_df = demand_df.groupBy("product_number").agg(
        F.max(lag).alias("first_sale"),
        F.sum(when(lag > 0, units * F.pow(MONTHLY_DECAY, lag))).alias("weighted_units"),
        total(when(lag == 1, units)).alias("naive_qty"),
        array(*(total(when(lag == -step, units)) for step in range(months))).alias(
            "actuals"
        ),
    )
    share = coalesce(try_divide("weighted_units", "exposure"), lit(0.0))
    total_forecast = lit(forecast_total_demand(monthly_totals, months))[col("ahead")]
    product_months_df = products_df.select(
        "*", posexplode("actuals").alias("ahead", "actual_qty")
    )
    return product_months_df.join(exposures_df, "first_sale").select(
        "product_number",
        add_months(date_literal(first_month), "ahead").alias("forecast_month"),
        "actual_qty",
        "naive_qty",
        (share * total_forecast).alias("forecast_qty"),
    )


def product_line_imputation(
    spark: SparkSession, location: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict product lines for new and unlabelled products, training on older product names."""
    name = lower(coalesce("product_name", lit("")))
    tokens = regexp_extract_all(name, lit(r"\p{L}{2,}"), 0)
    # Product names start with the series, so add the first word as a separate feature.
    series_token = array(concat(lit("^"), substring_index(name, " ", 1)))
    products_df = open_models(spark, location).dim_products()
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="words", outputCol="features"
    )
    products_df = hashing_tf.transform(
        products_df.withColumn("words", concat(series_token, tokens))
    )

    is_train = (col("product_line") != UNKNOWN) & (
        col("product_start_date") < date_literal(cut_off)
    )
    train_df = products_df.filter(is_train)
    scoring_df = products_df.filter(~is_train.eqNullSafe(True))
    product_lines = sorted(
        line for (line,) in train_df.select("product_line").distinct().collect()
    )
    if len(product_lines) < 2:
        predicted_line = lit(product_lines[0] if product_lines else None).cast("string")
    else:
        label = array_position(lit(product_lines), col("product_line")) - 1
        model = NaiveBayes(smoothing=0.5).fit(train_df.withColumn("label", label))
        scoring_df = model.transform(scoring_df)
        predicted_line = lit(product_lines)[col("prediction").cast("int")]
    product_cols = ["product_key", "product_number", "product_line"]
    return scoring_df.select(*product_cols, predicted_line.alias("predicted_line"))
