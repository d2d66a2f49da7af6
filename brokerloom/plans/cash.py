"""Reports on each customer's cash flow over time.

Matching trades to deposits with a range join would produce nearly a Cartesian product for highly active
customers. These reports instead union both into one timeline per customer and use running aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.functions.money import (
    amount_to_subtotal,
    exact_total,
    grand_sum,
    combine_amount_parts,
    or_zero,
)
from brokerloom.functions.movements import (
    is_deposit,
    is_withdrawal,
    movement_type,
    net_inflow,
)
from brokerloom.functions.times import (
    interval_literal,
    interval_since_epoch,
    time_bucket,
)
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.running import (
    RunningAggregate,
    RangeBuckets,
    running_max,
    running_money_sums,
    running_sum,
)
from brokerloom.operators.totals import subtotal_by_keys
from brokerloom.schemas import DOUBLE, columns_of_type
from brokerloom.session import materialize

LOOKBACK_WINDOW = timedelta(days=7)
FOLLOW_UP_WINDOW = timedelta(hours=48)


def running_ledger(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Build each customer's ledger of distinct cash movements and closed trades, with a running real-money balance."""
    cash_entries = deposits.select(
        "user_id",
        movement_type(),
        "transaction_id",
        "transaction_created",
        net_inflow(),
    )
    trade_entries = trades.selectExpr(
        "user_id", "'trade'", "position_id", "position_closed", "net_pnl_real"
    )
    entries = cash_entries.union(trade_entries).toDF(
        "user_id", "kind", "entry_id", "entry_time", "amount"
    )
    entries = entries.filter(
        "user_id IS NOT NULL AND entry_time IS NOT NULL AND amount IS NOT NULL"
    )
    buckets = RangeBuckets(
        entries, ["user_id"], ["entry_time", "kind", "entry_id", "amount"]
    )
    deduplicated = entries.distinct().withColumn(
        "balance", amount_to_subtotal("amount")
    )
    ledger = buckets.with_running(
        deduplicated, entry_no=running_sum(F.lit(1)), **running_money_sums("balance")
    )
    balance = combine_amount_parts("balance_dollars", "balance_millionths")
    return ledger.select(
        "user_id", "entry_no", *entries.columns[1:], balance.alias("running_balance")
    )


def trading_after_deposit(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Summarize a customer's trades from each deposit until the next. Deposits with the same timestamp count as one."""
    deposit_events = deposits.filter(is_deposit()).selectExpr(
        "user_id",
        "transaction_created AS time",
        "1 AS fundings",
        "transaction_amount AS deposited",
    )
    trade_events = trades.selectExpr(
        "user_id",
        "position_created AS time",
        "1 AS trades",
        "total_investment AS invested",
        "net_pnl_real",
    )
    events = _compute_running_aggregates(
        [deposit_events, trade_events],
        funded_at=running_max(F.expr("IF(fundings > 0, time, NULL)")),
    )
    funded_events = events.filter("funded_at IS NOT NULL")
    return funded_events.groupBy("user_id", "funded_at").agg(
        or_zero(grand_sum("deposited")).alias("deposited"),
        or_zero(F.sum("trades")).alias("trade_count"),
        F.expr("min(IF(trades > 0, time, NULL)) AS first_trade"),
        or_zero(grand_sum("invested")).alias("invested"),
        or_zero(grand_sum("net_pnl_real")).alias("net_pnl_real"),
    )


def withdrawals_without_trading(
    deposits: DataFrame, trades: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Find withdrawals where less than half of the recently deposited amount was invested, a sign of money laundering.

    A total over the lookback window is the difference between the running totals at its bounds, so each
    withdrawal adds two probe rows: sign 1 at the withdrawal time, and sign -1 just before the window starts.
    """
    movements = deposits.withColumnsRenamed(
        {"transaction_created": "time", "transaction_amount": "amount"}
    )
    withdrawals = movements.filter(is_withdrawal()).groupBy(
        "user_id", F.col("time").alias("withdrawn_at")
    )
    exclusive_start = F.col("withdrawn_at") - interval_literal(
        lookback + timedelta.resolution
    )
    probes = materialize(
        withdrawals.agg(exact_total("amount").alias("withdrawn"))
    ).withColumn("before", exclusive_start)
    probes = probes.selectExpr(
        "* EXCEPT (before)", "stack(2, withdrawn_at, 1, before, -1) AS (time, sign)"
    )
    events = _compute_running_aggregates(
        [
            movements.filter(is_deposit()).selectExpr(
                "user_id", "time", "amount AS paid"
            ),
            trades.selectExpr(
                "user_id", "position_created AS time", "investment_real AS staked"
            ),
        ],
        probes,
        **running_money_sums("paid"),
        **running_money_sums("staked"),
    )

    def sum_over_lookback(measure: str) -> Column:
        return combine_amount_parts(
            F.expr(f"sum(sign * {measure}_dollars)"),
            F.expr(f"sum(sign * {measure}_millionths)"),
        )

    boundary_rows = events.filter("sign IS NOT NULL")
    totals = boundary_rows.groupBy("user_id", "withdrawn_at", "withdrawn").agg(
        sum_over_lookback("paid").alias("deposited"),
        sum_over_lookback("staked").alias("invested"),
    )
    return totals.filter("deposited > 0 AND 2 * invested < deposited")


def _compute_running_aggregates(
    event_dfs: Sequence[DataFrame], *probes: DataFrame, **measures: RunningAggregate
) -> DataFrame:
    """Compute running aggregates per ``user_id``, ordered by ``time``. All other event columns must be additive.

    Amounts are converted to subtotals. ``probes`` are extra rows used only to look up the running values at
    given times, and are never pre-aggregated.
    """

    def with_probes(events: DataFrame) -> DataFrame:
        return union_by_name([events, *probes]).filter(
            "user_id IS NOT NULL AND time IS NOT NULL"
        )

    events = union_by_name(event_dfs)
    events = events.withColumns(
        {
            name: amount_to_subtotal(name)
            for name in columns_of_type(events.schema, DOUBLE)
        }
    )
    buckets = RangeBuckets(with_probes(events), ["user_id"], ["time"])
    if buckets.has_large_tie:
        events = subtotal_by_keys(["user_id", "time"], events)
    return buckets.with_running(with_probes(events), **measures)


def deposit_follow_up(
    deposits: DataFrame, trades: DataFrame, window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count the distinct positions opened within ``window`` after each deposit, and find the first trade time.

    ``deposits`` must contain only deposits, with no duplicates. Events are processed in reverse time order, and
    a position counts from its timestamp for the length of the window. Versions of a position with different
    timestamps are first split into non-overlapping intervals to avoid double counting.
    """
    valid_trades = trades.filter("user_id IS NOT NULL AND position_created IS NOT NULL")
    intervals = valid_trades.groupBy(
        "user_id", "position_id", time_bucket("position_created", window)
    ).agg(
        F.min("position_created").alias("first"),
        F.max("position_created").alias("last"),
    )
    previous_end = F.lag("last").over(
        Window.partitionBy("user_id", "position_id").orderBy("first")
    )
    lower_bound = F.greatest(
        previous_end, F.col("first") - interval_literal(window + timedelta.resolution)
    )
    intervals = materialize(
        intervals.select("user_id", "last", lower_bound.alias("stop"))
    )

    def reverse_timeline(df: DataFrame, time_column: str, *columns: str) -> DataFrame:
        return df.withColumn("time", -interval_since_epoch(time_column)).selectExpr(
            "user_id", "time", *columns
        )

    events = _compute_running_aggregates(
        [
            reverse_timeline(
                intervals.selectExpr(
                    "user_id", "stack(2, last, 1, stop, -1) AS (at, change)"
                ),
                "at",
                "change",
            ),
            reverse_timeline(valid_trades, "position_created", "1 AS trades"),
        ],
        reverse_timeline(
            deposits, "transaction_created", "transaction_id", "transaction_created"
        ),
        positions=running_sum("change"),
        next_trade=running_max(F.expr("IF(trades > 0, time, NULL)")),
    )
    return events.filter("transaction_created IS NOT NULL").selectExpr(
        "transaction_id",
        "user_id",
        "transaction_created",
        "positions",
        "IF(positions > 0, transaction_created + (time - next_trade), NULL) AS first_trade",
    )
