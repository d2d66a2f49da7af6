"""Metrics for comparing payment gateways and methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.money import exact_sum
from brokerloom.functions.movements import is_deposit_or_withdrawal, movement_type
from brokerloom.functions.times import seconds_between
from brokerloom.operators.running import RangeBuckets, running_sum
from brokerloom.operators.skew import join_many_to_one
from brokerloom.session import materialize

WAIT_PERCENTILES = {"median_wait": 50, "p95_wait": 95}


def payment_channel_totals(deposits: DataFrame) -> DataFrame:
    """Compute volume, customer count and exact settlement-time percentiles per transaction type, gateway and method."""
    channel_cols = ["transaction_type", "paygate", "payment_method"]
    transactions = deposits.filter(is_deposit_or_withdrawal()).withColumn(
        "transaction_type", movement_type()
    )
    totals = transactions.groupBy(*channel_cols).agg(
        F.count("*").alias("movements"),
        F.countDistinct("user_id").alias("user_count"),
        exact_sum("transaction_amount").alias("amount_sum"),
    )
    # Serialize the channel columns to JSON to get a null-safe join key.
    join_key = F.to_json(F.array(*channel_cols)).alias("channel")
    wait_seconds = seconds_between("transaction_created", "transaction_updated").alias(
        "wait"
    )
    wait_times = transactions.select(join_key, wait_seconds).filter("wait >= 0")
    percentiles = _exact_percentiles(wait_times, "channel", "wait", WAIT_PERCENTILES)
    return (
        totals.select("*", join_key)
        .join(percentiles, "channel", "left")
        .drop("channel")
    )


def _exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles from a histogram. Spark's built-in would hold a group's values in one task."""
    histogram = materialize(df.groupBy(key_col, value_col).count())
    with_group_size = join_many_to_one(
        histogram, histogram.groupBy(key_col).agg(F.sum("count").alias("size")), key_col
    )
    cumulative = RangeBuckets(histogram, [key_col], [value_col]).with_running(
        with_group_size, reached=running_sum("count")
    )
    percentile_exprs = (
        F.expr(
            f"min(IF(reached * 100 >= size * {percentile}, {value_col}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return cumulative.groupBy(key_col).agg(*percentile_exprs)
