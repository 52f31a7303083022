"""Binary classifier that also handles empty and single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    lit,
    transform,
    unwrap_udt,
)

from spokehouse.functions.measures import total
from spokehouse.operators.frames import literal_array
from spokehouse.storage.scratch import materialize


def fit_probability(train_df: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression on ``features`` and return the positive-class probability column.

    The label is boolean and ``count`` is the sample weight. If either class is missing from the
    training data, return the Laplace-smoothed positive rate for every row.
    """
    labelled_df = materialize(
        train_df.select("features", "count", col(label_col).cast("int"))
    )
    num_examples, num_positives = labelled_df.agg(
        total("count"), total(col("count") * col(label_col))
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    estimator = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=1e-4, maxIter=50, tol=1e-4
    )
    return _probability_expression(estimator.fit(labelled_df))


def _probability_expression(model: LogisticRegressionModel) -> Column:
    """Convert the model to a column expression that scores dense and sparse vectors.

    ``model.transform`` would serialise the training summary, including the SparkSession, into
    every task. That fails in any session that has used an ``Observation``.
    """
    weights = literal_array(model.coefficients.toArray().tolist(), "double")
    vector = unwrap_udt("features")
    terms = transform(
        vector["values"],
        lambda value, i: value * weights[coalesce(vector["indices"][i], i)],
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))
