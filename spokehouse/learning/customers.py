"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from spokehouse.functions.dates import date_literal
from spokehouse.functions.measures import total
from spokehouse.learning.classifier import fit_probability
from spokehouse.plans.models import open_models
from spokehouse.reports.customers import REPORT_DATE, compute_rfm
from spokehouse.storage.scratch import materialize

SEED = 7


def _log_features(*columns: Column | str) -> Column:
    """Build a vector of log-scaled counts and amounts so very large accounts do not dominate."""
    return array_to_vector(
        array(*(log1p(greatest(column, lit(0))) for column in columns))
    )


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5, today: date = REPORT_DATE
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) using k-means."""
    rfm_df = compute_rfm(open_models(spark, location).customer_lines(), today)
    features_df = rfm_df.withColumn(
        "logs", _log_features("recency_days", "frequency", "monetary")
    )
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.select(*rfm_df.columns, lit(0).alias("segment"))
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(
        k=segments, seed=SEED, maxIter=60, tol=5e-3, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*rfm_df.columns, "segment")


def _build_customer_features(
    lines_df: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Build customer features from before the cut-off and label repurchases within the horizon."""
    age_days = datediff(date_literal(cut_off), "order_date")
    orders_df = lines_df.groupBy("customer_id", "order_id").agg(
        F.min(when(age_days > 0, age_days)).alias("age"),
        total(when(age_days > 0, col("total_amount"))).alias("spend"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("in_horizon"),
    )
    age_days = col("age")
    features = _log_features(
        F.min(age_days),
        F.max(age_days),
        count(age_days),
        count_if(age_days <= 90),
        count_if(age_days <= 180),
        count_if(age_days <= 365),
        F.sum("spend"),
    )
    return (
        orders_df.groupBy("customer_id")
        .agg(
            count(age_days).alias("past_orders"),
            bool_or("in_horizon").alias("bought_again"),
            features.alias("features"),
        )
        .filter("past_orders > 0")
    )


def repeat_purchase_model(
    spark: SparkSession,
    location: str,
    cut_off: date = date(2025, 4, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's repeat purchase probability over the horizon, alongside actuals.

    Training uses a cut-off one horizon earlier to avoid leaking data from ``cut_off`` onward.
    """
    lines_df = open_models(spark, location).customer_lines()
    lines_df = materialize(
        lines_df.select("customer_id", "order_id", "order_date", "total_amount")
    )
    train_df = _build_customer_features(
        lines_df, cut_off - timedelta(horizon_days), horizon_days
    )
    probability = fit_probability(train_df.withColumn("count", lit(1)), "bought_again")
    scoring_df = _build_customer_features(lines_df, cut_off, horizon_days)
    return scoring_df.withColumn("probability", probability).drop("features")
