"""The nine marketing segments: winners and losers over three horizons, and three kinds of new customer.

Every rule takes an explicit ``as_of`` and uses only records created at or before it, so a run can be
reproduced for any point in time. Labels overlap: a 7-day winner is also a 30-day winner.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import exact_sum, grand_sum, or_zero, subtotal
from brokerloom.functions.movements import is_deposit
from brokerloom.functions.times import ceil_to_date, is_at_or_before, in_lookback_window
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.merging import filter_known_users
from brokerloom.operators.totals import sum_by_keys, build_day_calendar
from brokerloom.periods import DayRange

HORIZON_DAYS = (7, 15, 30)
MIN_DEPOSITS = 2
# The new-user label says 24 hours, but marketing defined the window as 48.
NEW_USER_WINDOW = timedelta(hours=48)
DEMO_WINDOW = timedelta(days=6)
DEMO_START_BALANCE = 10_000

# Segment labels used by the marketing campaigns.
WINNERS_LABEL = "Ganhadores {days} Dias"
LOSERS_LABEL = "Perdedores {days} Dias"
NEW_USER_LABEL = "Novo - Últimas 24h"
DEMO_WINNING_LABEL = "Novo - Ganhando na Demo"
DEMO_LOSING_LABEL = "Novo - Perdendo na Demo"

SEGMENT_TABLES = {
    "winners": [WINNERS_LABEL.format(days=days) for days in HORIZON_DAYS],
    "losers": [LOSERS_LABEL.format(days=days) for days in HORIZON_DAYS],
    "new_users": [NEW_USER_LABEL, DEMO_WINNING_LABEL, DEMO_LOSING_LABEL],
}


def build_activity_events(
    deposits: DataFrame, trades: DataFrame, as_of: datetime
) -> DataFrame:
    """Union deposits and trades up to ``as_of`` into one narrow table, so a single aggregation covers both."""
    deposit_events = deposits.filter(is_deposit()).selectExpr(
        "user_id", "transaction_created AS time", "false AS is_trade"
    )
    trade_events = trades.selectExpr(
        "user_id", "position_created AS time", "true AS is_trade", "net_pnl_real"
    )
    return union_by_name([deposit_events, trade_events]).filter(
        is_at_or_before("time", as_of) & F.isnotnull("user_id")
    )


def aggregate_user_metrics(as_of: datetime) -> Column:
    """Aggregate activity events into a struct of ``deposit_count``, ``last_trade`` and ``net_pnl_real``."""
    within_cutoff = is_at_or_before("time", as_of)
    is_trade = F.col("is_trade")
    return F.struct(
        F.count_if(within_cutoff & ~is_trade).alias("deposit_count"),
        F.max(F.when(within_cutoff & is_trade, F.col("time"))).alias("last_trade"),
        exact_sum(F.when(within_cutoff, F.col("net_pnl_real"))).alias("net_pnl_real"),
    )


def trading_labels(metrics: Column, as_of: datetime) -> Column:
    """Return the array of winner or loser labels for an ``aggregate_user_metrics`` struct."""
    last_trade = metrics.last_trade
    pnl = F.when(metrics.deposit_count >= MIN_DEPOSITS, metrics.net_pnl_real)
    labels = (
        F.when(
            in_lookback_window(last_trade, timedelta(days), as_of),
            _result_label(pnl, days),
        )
        for days in HORIZON_DAYS
    )
    return F.array_compact(F.array(*labels))


def _result_label(pnl: Column, days: int) -> Column:
    return F.when(pnl > 0, WINNERS_LABEL.format(days=days)).when(
        pnl < 0, LOSERS_LABEL.format(days=days)
    )


def _new_user_labels(deposit_count: Column, as_of: datetime) -> Column:
    demo_pnl = F.col("training_balance") - DEMO_START_BALANCE
    is_demo_user = in_lookback_window("registered", DEMO_WINDOW, as_of) & (
        or_zero(deposit_count) == 0
    )
    demo_label = F.when(demo_pnl > 0, DEMO_WINNING_LABEL).when(
        demo_pnl < 0, DEMO_LOSING_LABEL
    )
    new_user_label = F.when(
        in_lookback_window("registered", NEW_USER_WINDOW, as_of), NEW_USER_LABEL
    )
    return F.array_compact(F.array(new_user_label, F.when(is_demo_user, demo_label)))


def _labels_at(tables: BrokerTables, cutoffs: Mapping[str, datetime]) -> DataFrame:
    """Return each customer with one label array per named cutoff time, in a single pass over the fact tables."""
    events = build_activity_events(
        tables.deposits, tables.trades, max(cutoffs.values())
    )
    user_metrics = events.groupBy("user_id").agg(
        *(aggregate_user_metrics(as_of).alias(name) for name, as_of in cutoffs.items())
    )
    labels = (
        F.concat(
            trading_labels(F.col(name), as_of),
            _new_user_labels(F.col(name).deposit_count, as_of),
        ).alias(name)
        for name, as_of in cutoffs.items()
    )
    return tables.users.join(user_metrics, "user_id", "left").select(
        "user_id", "email", *labels
    )


def trading_segments(tables: BrokerTables, as_of: datetime) -> DataFrame:
    """Label repeat depositors who traded recently by the sign of their lifetime real-money PnL."""
    events = build_activity_events(tables.deposits, tables.trades, as_of)
    user_metrics = filter_known_users(
        events.groupBy("user_id").agg(aggregate_user_metrics(as_of).alias("now")),
        tables.users,
    )
    return user_metrics.select(
        "user_id", F.explode(trading_labels(F.col("now"), as_of)).alias("segment")
    )


def new_user_segments(
    users: DataFrame, deposits: DataFrame, as_of: datetime
) -> DataFrame:
    """Label new registrations, and segment recently registered non-depositors by demo account PnL."""
    deposit_counts = (
        deposits.filter(is_deposit() & is_at_or_before("transaction_created", as_of))
        .groupBy("user_id")
        .count()
    )
    recent_users = users.filter(
        in_lookback_window("registered", max(NEW_USER_WINDOW, DEMO_WINDOW), as_of)
    )
    labels = _new_user_labels(F.col("count"), as_of)
    return recent_users.join(deposit_counts, "user_id", "left").select(
        "user_id", F.explode(labels).alias("segment")
    )


def segment_table(tables: BrokerTables, table_name: str, as_of: datetime) -> DataFrame:
    """Return the ``user_id`` and ``segment`` rows for one of ``SEGMENT_TABLES``."""
    if table_name == "new_users":
        return new_user_segments(tables.users, tables.deposits, as_of)
    return trading_segments(tables, as_of).filter(
        F.col("segment").isin(SEGMENT_TABLES[table_name])
    )


def select_audience(tables: BrokerTables, label: str, as_of: datetime) -> DataFrame:
    """Return the ``user_id`` and ``segment`` rows for one label, to target a single campaign."""
    table_by_label = {
        segment: table_name
        for table_name, labels in SEGMENT_TABLES.items()
        for segment in labels
    }
    return segment_table(tables, table_by_label[label], as_of).filter(
        F.col("segment") == label
    )


def all_segments(tables: BrokerTables, as_of: datetime) -> DataFrame:
    """Compute all nine segments in one pass, including the segment table name and customer email."""
    labelled = _labels_at(tables, {"labels": as_of}).withColumn(
        "segment", F.explode("labels")
    )
    table_name_exprs = (
        F.when(F.col("segment").isin(labels), name)
        for name, labels in SEGMENT_TABLES.items()
    )
    return labelled.select(
        "user_id",
        "segment",
        F.coalesce(*table_name_exprs).alias("segment_table"),
        "email",
    )


def segment_changes(
    tables: BrokerTables, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the customers who ``entered`` or ``left`` each segment between two points in time."""
    changes = _labels_at(tables, {"before": start_time, "after": end_time}).selectExpr(
        "user_id",
        """stack(2, 'entered', array_except(after, before),
                    'left', array_except(before, after)) AS (movement, labels)""",
    )
    return changes.selectExpr("user_id", "explode(labels) AS segment", "movement")


def segments_by_recent_result(tables: BrokerTables, as_of: datetime) -> DataFrame:
    """Label customers by their PnL within each horizon. A winner in one horizon can be a loser in another."""

    def aggregate_horizon(days: int) -> Column:
        is_recent_trade = F.col("is_trade") & in_lookback_window(
            "time", timedelta(days), as_of
        )
        pnl = exact_sum(F.when(is_recent_trade, F.col("net_pnl_real")))
        return F.struct(
            _result_label(pnl, days).alias("segment"),
            F.count_if(is_recent_trade).alias("trade_count"),
            pnl.alias("net_pnl_real"),
        )

    recent_trades = tables.trades.filter(
        in_lookback_window("position_created", timedelta(max(HORIZON_DAYS)), as_of)
    )
    events_by_user = build_activity_events(
        tables.deposits, recent_trades, as_of
    ).groupBy("user_id")
    totals = events_by_user.agg(
        F.expr("count_if(NOT is_trade) AS deposit_count"),
        F.array(*map(aggregate_horizon, HORIZON_DAYS)).alias("horizons"),
    )
    eligible = filter_known_users(
        totals.filter(f"deposit_count >= {MIN_DEPOSITS}"), tables.users
    )
    return eligible.selectExpr("user_id", "inline(horizons)").filter(
        "segment IS NOT NULL"
    )


def daily_segment_sizes(tables: BrokerTables, date_range: DayRange) -> DataFrame:
    """Compute the size of each winner and loser segment at 00:00:00 on every date in the range.

    The fact tables are scanned once. A customer's metrics change only on days with activity, and each such day
    yields a date interval during which a label applies. Sizes are running sums of +1/-1 deltas at the interval
    boundaries, so each window partition has at most one row per date.
    """
    intervals = _label_intervals(tables, date_range)
    deltas = intervals.selectExpr(
        "segment", "stack(2, start, 1, stop, -1) AS (as_of_date, change)"
    )
    labels = F.explode(F.lit(SEGMENT_TABLES["winners"] + SEGMENT_TABLES["losers"]))
    date_spine = build_day_calendar(
        tables.users.sparkSession, date_range, "as_of_date"
    ).withColumn("segment", labels)
    daily = sum_by_keys(
        ["as_of_date", "segment"],
        date_spine,
        deltas.filter(F.col("as_of_date") <= date_range.last),
    )
    segment_size = F.sum("change").over(
        Window.partitionBy("segment").orderBy("as_of_date")
    )
    return daily.select("as_of_date", "segment", segment_size.alias("user_count"))


def _label_intervals(tables: BrokerTables, date_range: DayRange) -> DataFrame:
    """Return one row per customer, label and half-open date interval ``[start, stop)``."""
    events = build_activity_events(
        tables.deposits, tables.trades, datetime.combine(date_range.last, time.min)
    )
    start = F.greatest(ceil_to_date("time"), F.lit(date_range.first))
    daily = events.groupBy("user_id", start.alias("start")).agg(
        F.expr("count_if(NOT is_trade) AS deposit_count"),
        F.expr("max(IF(is_trade, date(time), NULL)) AS last_trade_day"),
        subtotal("net_pnl_real").alias("result"),
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    running_metrics = filter_known_users(daily, tables.users).select(
        "start",
        F.lead("start").over(user_window).alias("next_change"),
        F.sum("deposit_count").over(user_window).alias("deposit_count"),
        F.max("last_trade_day").over(user_window).alias("last_trade_day"),
        grand_sum("result", user_window).alias("result"),
    )
    intervals = (
        F.struct(
            _result_label(F.col("result"), horizon).alias("segment"),
            F.least("next_change", F.date_add("last_trade_day", horizon + 1)).alias(
                "stop"
            ),
        )
        for horizon in HORIZON_DAYS
    )
    eligible = running_metrics.filter(f"deposit_count >= {MIN_DEPOSITS}")
    return eligible.select("start", F.inline(F.array(*intervals))).filter(
        "segment IS NOT NULL AND start < stop"
    )
