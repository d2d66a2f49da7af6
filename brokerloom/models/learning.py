"""Fit a Spark ML model on one DataFrame and score another."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.session import materialize_with_count
from brokerloom.sources.scratch import ScratchSpace

# L2 regularisation strength in equivalent rows, so it shrinks rare categories and weakens as the data grows.
PRIOR_STRENGTH = 4.0
# Spark ML requires an iteration limit. This one is effectively unbounded, so only the tolerance stops training.
MAX_ITERATIONS = 2**31 - 1
TOLERANCE = 1e-7


def with_chance(
    training: DataFrame, scoring: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the probability that the boolean ``label_col`` is true, using logistic regression on ``features``.

    If the training set is empty, every probability is 0.5.
    """
    examples, count = materialize_with_count(
        training.select("features", F.col(label_col).cast("double").alias("label"))
    )
    if not count:
        return scoring.withColumn(output_col, F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=PRIOR_STRENGTH / count, standardization=False
    )
    estimator.setParams(maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    # A newly fitted model references the session through its training summary, and a session that has
    # observed a metric is not serializable. Saving and reloading the model drops the summary.
    with ScratchSpace(training.sparkSession) as scratch:
        estimator.fit(examples).save(path := scratch.new_path())
        scored = LogisticRegressionModel.load(path).transform(scoring)
    return scored.select(
        *scoring.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def with_forecast(
    training: DataFrame, scoring: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add a prediction of the non-negative ``label_col``, using linear regression of its log1p on ``features``.

    The normal equation solver needs a single pass over the training set. If that is empty, every prediction is 0.
    """
    examples, count = materialize_with_count(
        training.select("features", F.log1p(label_col).alias("label"))
    )
    if not count:
        return scoring.withColumn(output_col, F.lit(0.0))
    scored = (
        LinearRegression(solver="normal", regParam=PRIOR_STRENGTH / count)
        .fit(examples)
        .transform(scoring)
    )
    # Clamp the prediction because exp overflows a double above 709.
    return scored.select(
        *scoring.columns,
        F.expr("expm1(least(greatest(prediction, 0), 700))").alias(output_col),
    )
