"""Late shipment prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    datediff,
    lit,
    log,
    month,
    sort_array,
)

from spokehouse.functions.dates import date_literal
from spokehouse.learning.classifier import fit_probability
from spokehouse.plans.models import open_models
from spokehouse.storage.scratch import materialize

_ORDER_TIME_FEATURES = ("allowed_days", "lines", "traits")


def _categorical_feature(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value)


def _build_labelled_orders(star_df: DataFrame) -> DataFrame:
    """Build the label and order-time features for orders with order, ship and due dates.

    ``traits`` holds the order month and distinct countries and categories as ``name=value`` tokens.
    """
    orders_df = (
        star_df.filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("ship_date"),
            F.max("due_date").alias("due_date"),
            count("*").alias("lines"),
            collect_set(_categorical_feature("country", col("customer_country"))).alias(
                "countries"
            ),
            collect_set(
                _categorical_feature("category", col("product_category_name"))
            ).alias("categories"),
        )
        .dropna(subset=["order_date", "ship_date", "due_date"])
    )
    month_feature = array(_categorical_feature("month", month("order_date")))
    return orders_df.select(
        "order_id",
        "order_date",
        "lines",
        (col("ship_date") > col("due_date")).alias("was_late"),
        datediff("due_date", "order_date").alias("allowed_days"),
        sort_array(concat(month_feature, "countries", "categories")).alias("traits"),
    )


def _with_features(orders_df: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Assemble the feature vector, log-scaling allowed days and line counts to dampen outliers."""
    scaled_df = orders_df.withColumns(
        {"time": asinh("allowed_days"), "size": log("lines")}
    )
    assembler = VectorAssembler(
        inputCols=["time", "size", "present"], outputCol="features"
    )
    return assembler.transform(vectorizer.transform(scaled_df))


def late_shipment_model(
    spark: SparkSession, location: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on orders before the cut-off and predict late shipment probability for the rest.

    Orders with identical features and labels are aggregated into weighted rows first, so training
    cost barely grows with the number of orders.
    """
    orders_df = materialize(_build_labelled_orders(open_models(spark, location).star()))
    is_train = col("order_date") < date_literal(cut_off)
    train_df = (
        orders_df.filter(is_train).groupBy(*_ORDER_TIME_FEATURES, "was_late").count()
    )
    # Add a placeholder token so the vocabulary is non-empty even without training data.
    tokens_df = train_df.select("traits").union(
        spark.range(1).select(array(lit("country")))
    )
    vectorizer = CountVectorizer(inputCol="traits", outputCol="present").fit(tokens_df)
    probability = fit_probability(_with_features(train_df, vectorizer), "was_late")
    scoring_df = _with_features(orders_df.filter(~is_train), vectorizer)
    return scoring_df.select(
        "order_id", "order_date", "was_late", probability.alias("probability")
    )
