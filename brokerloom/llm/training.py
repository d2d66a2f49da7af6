"""What the classifiers share: a bounded sample of labelled texts, and turning a scorer into columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.arrays import MEGABYTE, slice_texts

CLASSES = (0, 1)
SCORING_BYTES = MEGABYTE // 4


class LabelledSample(NamedTuple):
    """Whole texts of each class, and how many labels each class has in all."""

    rows: DataFrame  # label, text and ticket, a hash of the text that orders the sample
    class_sizes: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Weights with a mean of 1 that give sampled rows the class proportions of all labels."""
        weights = (
            self.class_sizes
            / np.maximum(np.bincount(labels, minlength=len(CLASSES)), 1)
        )[labels]
        return weights * len(weights) / max(weights.sum(), 1e-9)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> LabelledSample:
    """Draw distinct texts by a hash of their ids, so that the sample is the same under any partitioning.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a null text counts as empty.
    """

    def first_of_each_class(rows: DataFrame, *order: str) -> DataFrame:
        parts = (
            rows.filter(F.col("label") == label)
            .orderBy(*order)
            .limit(max_rows_per_class)
            for label in CLASSES
        )
        return reduce(DataFrame.unionByName, parts)

    usable = labels.filter(F.col("label").isin(*CLASSES) & F.col("doc_id").isNotNull())
    usable = usable.select(
        "doc_id", F.col("label").cast("int"), F.xxhash64("doc_id").alias("draw")
    )
    sizes = dict(usable.groupBy("label").count().collect())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    drawn = texts.join(
        F.broadcast(first_of_each_class(usable, "draw", "doc_id")), "doc_id"
    )
    # One text per id keeps the bound when ids repeat, and one row per text keeps copies out of each other's folds.
    rows = (
        drawn.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text")
        .distinct()
    )
    return LabelledSample(
        rows.withColumn("ticket", F.xxhash64("text")),
        np.array([sizes.get(c, 0) for c in CLASSES]),
    )


def collect_in_order(sampled: DataFrame, column: str) -> tuple[pa.Array, np.ndarray]:
    """One column of a sample's rows and their labels, in an order that does not depend on the partitioning."""
    rows = sampled.select("label", "ticket", column).toArrow()
    rows = rows.sort_by(
        [("label", "ascending"), ("ticket", "ascending")]
    ).combine_chunks()
    pa.default_memory_pool().release_unused()
    return (
        rows[column].chunk(0) if len(rows) else pa.array([], rows[column].type)
    ), rows["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Weighted logistic regression by damped Newton steps. A weak penalty pulls the result towards ``prior``."""
    penalty, coefficients = 0.1, prior.astype(float)

    def loss(trial: np.ndarray) -> float:
        logits = features @ trial
        return weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalty / 2 * np.sum((trial - prior) ** 2)

    while True:
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + penalty * (
            coefficients - prior
        )
        curvature = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(curvature, gradient)
        before = loss(coefficients)
        while loss(coefficients - step) > before:
            step /= 2
        coefficients = coefficients - step
        if before - loss(coefficients) < 1e-9:
            return coefficients


def with_scores(
    docs: DataFrame, probabilities: Callable[[pa.Array], np.ndarray], threshold: float
) -> DataFrame:
    """``docs`` with the ``score`` of each ``text`` and ``predicted``, which replace columns of these names."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = (
            probabilities(texts[part]) for part in slice_texts(texts, SCORING_BYTES)
        )
        return pa.array(np.concatenate([[], *parts]))

    # Marked as nondeterministic, the function is not copied into a later filter and run twice.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
