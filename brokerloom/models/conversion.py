"""Predict first-deposit conversion for new customers, using only features available at registration."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.functions.money import or_zero
from brokerloom.functions.movements import is_deposit
from brokerloom.functions.parsing import whole_number
from brokerloom.functions.times import (
    timestamp_literal,
    interval_literal,
    in_date_range,
)
from brokerloom.models.learning import with_chance
from brokerloom.operators.skew import join_many_to_one
from brokerloom.periods import DayRange
from brokerloom.session import materialize, materialize_with_metrics

CONVERSION_WINDOW = timedelta(days=6)
# Low-cardinality features are one-hot encoded. Affiliate cardinality grows with the data, so it is target-encoded.
CATEGORICAL_FEATURES = ("platform", "country", "currency", "aff_model", "age_decade")
NUM_FOLDS = 5
# Smoothing pseudo-count: each affiliate starts with this many customers converting at the overall rate.
PRIOR_CUSTOMERS = 20


def predict_first_deposit(
    users: DataFrame,
    deposits: DataFrame,
    train_before: date,
    scoring_period: DayRange,
    window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Return the conversion ``score`` and actual ``converted`` label of customers registered in ``scoring_period``."""
    training = _build_examples(
        users.filter(F.col("registered") < timestamp_literal(train_before)),
        deposits,
        window,
    )
    scoring = _build_examples(
        users.filter(in_date_range("registered", scoring_period)), deposits, window
    )
    training, (overall_rate,) = materialize_with_metrics(
        training, "(count_if(converted) + 1) / (count(*) + 2)"
    )
    encoder = CountVectorizer(
        inputCol="categories", outputCol="one_hot", vocabSize=2**31 - 1
    ).fit(training)
    assembler = VectorAssembler(
        inputCols=["one_hot", "affiliate_odds"], outputCol="features"
    )
    target_encoded = with_affiliate_log_odds(training, scoring, overall_rate)
    training, scoring = (
        assembler.transform(encoder.transform(df)) for df in target_encoded
    )
    return with_chance(training, scoring, "converted", "score").select(
        "user_id", "converted", "score"
    )


def with_affiliate_log_odds(
    training: DataFrame, scoring: DataFrame, overall_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Target-encode ``affiliate`` as its conversion log odds in the training set, smoothed towards the overall rate.

    Training rows use out-of-fold counts so that a row's own label does not leak into its feature.
    """
    fold_key = F.struct(
        "affiliate", F.pmod(F.xxhash64("user_id"), F.lit(NUM_FOLDS)).alias("fold")
    )
    training = training.withColumn("cell", fold_key)
    by_fold = materialize(
        training.groupBy("cell").agg(
            F.count("*").alias("seen"), F.count_if("converted").alias("won")
        )
    )
    count_cols = ("seen", "won")
    by_affiliate = by_fold.groupBy("cell.affiliate").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    out_of_fold = {
        name: F.sum(name).over(Window.partitionBy("cell.affiliate")) - F.col(name)
        for name in count_cols
    }
    rate = (or_zero("won") + PRIOR_CUSTOMERS * overall_rate) / (
        or_zero("seen") + PRIOR_CUSTOMERS
    )

    def encode(df: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
        return join_many_to_one(df, totals, join_key, "left").withColumn(
            "affiliate_odds", F.log(rate / (1 - rate))
        )

    return encode(training, by_fold.withColumns(out_of_fold), "cell"), encode(
        scoring, by_affiliate, "affiliate"
    )


def _build_examples(
    users: DataFrame, deposits: DataFrame, window: timedelta
) -> DataFrame:
    deposit_times = deposits.filter(is_deposit()).select(
        "user_id", "transaction_created"
    )
    registered = F.col("registered")
    conversions = join_many_to_one(
        deposit_times, users.select("user_id", "registered"), "user_id"
    ).filter(
        F.col("transaction_created").between(
            registered, registered + interval_literal(window)
        )
    )
    labelled = users.join(
        conversions.selectExpr("user_id", "true AS paid").distinct(), "user_id", "left"
    )
    category_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in CATEGORICAL_FEATURES
    )
    # Wrap the affiliate in a struct to make the join key null-safe for customers without one.
    return labelled.withColumn(
        "age_decade", F.floor(whole_number(F.col("age")) / 10)
    ).selectExpr(
        "user_id",
        "paid IS TRUE AS converted",
        f"array({category_exprs}) AS categories",
        "struct(aff) AS affiliate",
    )
