"""Approximate aggregations using mergeable sketches. Each needs one scan, with shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.movements import is_deposit_or_withdrawal, movement_type
from brokerloom.functions.times import (
    to_date,
    is_in_dates,
    format_month,
    truncate_to_month,
    in_date_range,
)
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.totals import build_day_calendar
from brokerloom.periods import DayRange

# 2^15 registers give a standard error of 0.6%.
HLL_BITS = 15
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# The error in a customer's trade count is at most 3.5 times the monthly total divided by this value.
MAX_TRACKED_TRADERS = 4_000


def active_traders(
    trades: DataFrame, date_range: DayRange, horizons: Sequence[int] = (1, 7, 15, 30)
) -> DataFrame:
    """Estimate distinct traders per date and lookback horizon by merging daily HyperLogLog sketches."""
    scan_range = DayRange(
        date_range.first - timedelta(max(horizons) - 1), date_range.last
    )
    in_range = trades.filter(in_date_range("position_created", scan_range)).withColumn(
        "day", to_date("position_created")
    )
    daily_sketches = in_range.groupBy("day").agg(
        F.hll_sketch_agg("user_id", HLL_BITS).alias("sketch")
    )
    horizon = F.explode(F.lit(list(horizons)))
    exploded_sketches = daily_sketches.withColumn("horizon_days", horizon).selectExpr(
        "explode(sequence(day, day + horizon_days - 1)) AS event_date",
        "horizon_days",
        "sketch",
    )
    date_spine = build_day_calendar(
        trades.sparkSession, date_range, "event_date"
    ).withColumn("horizon_days", horizon)
    sketches = union_by_name(
        [date_spine, exploded_sketches.filter(is_in_dates("event_date", date_range))]
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("event_date", "horizon_days").agg(estimate.alias("traders"))


def amount_quantiles(
    deposits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of deposit and withdrawal amounts per country."""
    transactions = deposits.filter(
        is_deposit_or_withdrawal() & F.isnotnull("transaction_amount")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("transaction_amount", fractions, QUANTILE_ACCURACY)
    aggregated = transactions.groupBy(
        "country_name", movement_type().alias("transaction_type")
    ).agg(
        F.count("*").alias("movements"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("amounts"),
    )
    exploded = aggregated.selectExpr("*", "explode(amounts) AS (pct, amount)")
    return exploded.select(
        "country_name", "transaction_type", "pct", "movements", "amount"
    )


def heavy_traders(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters, such as bots, with more than ``min_share`` of a month's trades.

    There are no false negatives. Accounts below ``min_share`` by less than twice the sketch error may be included.
    """
    error_bound = 3.5 / MAX_TRACKED_TRADERS
    if min_share < 2 * error_bound:
        raise ValueError(f"min_share must be at least {2 * error_bound}")
    threshold = min_share - error_bound
    valid_trades = trades.filter("user_id IS NOT NULL AND position_created IS NOT NULL")
    monthly_top_k = valid_trades.groupBy(
        truncate_to_month("position_created").alias("month")
    ).agg(
        F.expr(
            f"approx_top_k(user_id, {int(2 / threshold)}, {MAX_TRACKED_TRADERS}) AS busiest"
        ),
        F.count("*").alias("month_trades"),
    )
    candidates = monthly_top_k.select(
        format_month("month").alias("month"),
        F.inline("busiest").alias("user_id", "trade_count"),
        "month_trades",
    )
    return candidates.filter(F.col("trade_count") >= F.col("month_trades") * threshold)
