"""Sessionization: group each customer's trades into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.functions.money import SUBTOTAL_SCHEMA, subtotal, sum_subtotals
from brokerloom.functions.times import interval_literal, time_bucket
from brokerloom.schemas import BIGINT, TIMESTAMP_NTZ, schema

SESSION_GAP = timedelta(minutes=30)
SESSIONS = schema(
    user_id=BIGINT,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    trade_count=BIGINT,
    invested=SUBTOTAL_SCHEMA,
    net_pnl_real=SUBTOTAL_SCHEMA,
)


def build_partial_sessions(
    trades: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate trades per customer and time bucket of width ``gap``, which cannot span two sessions.

    The aggregation runs map-side and leaves one row per bucket even for bots, so the size of the downstream
    window is bounded by the time range.
    """
    valid_trades = trades.filter("user_id IS NOT NULL AND position_created IS NOT NULL")
    partial_sessions = valid_trades.groupBy(
        "user_id", time_bucket("position_created", gap).alias("slot")
    ).agg(
        F.min("position_created").alias("session_start"),
        F.max("position_created").alias("session_end"),
        F.count("*").alias("trade_count"),
        subtotal("total_investment").alias("invested"),
        subtotal("net_pnl_real").alias("net_pnl_real"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial or previously computed sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "is_new", F.col("session_start") > prev_max_end + interval_literal(gap)
    )
    numbered = flagged.withColumn("session_no", F.count_if("is_new").over(window))
    sessions = numbered.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trade_count").alias("trade_count"),
        sum_subtotals("invested").alias("invested"),
        sum_subtotals("net_pnl_real").alias("net_pnl_real"),
    )
    return sessions.drop("session_no")
