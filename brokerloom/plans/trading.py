"""Platform-wide reports by day, download chunk and asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import (
    exact_sum,
    grand_sum,
    or_zero,
    platform_pnl,
    safe_divide,
    subtotal,
)
from brokerloom.functions.movements import deposited, is_deposit, withdrawn
from brokerloom.functions.times import (
    chunk_start_date,
    to_date,
    ceil_to_date,
    in_date_range,
)
from brokerloom.operators.columns import fill_nulls_with_zero
from brokerloom.operators.merging import latest_per_key
from brokerloom.operators.totals import (
    build_chunk_calendar,
    build_day_calendar,
    subtotal_by_keys,
    finalize_subtotals,
    rollup_by_levels,
)
from brokerloom.periods import CHUNK_DAYS, DayRange

DAYS_PER_WEEK = 7


def daily_kpis(tables: BrokerTables, date_range: DayRange) -> DataFrame:
    """Compute dashboard KPIs with one row per date, zero-filling dates with no activity."""

    def group_by_day(df: DataFrame, time_col: str) -> GroupedData:
        return df.filter(in_date_range(time_col, date_range)).groupBy(
            to_date(time_col).alias("event_date")
        )

    user_deposits = tables.deposits.filter(is_deposit() & F.isnotnull("user_id"))
    first_deposits = user_deposits.groupBy("user_id").agg(
        F.min("transaction_created").alias("time")
    )
    daily = subtotal_by_keys(
        ["event_date"],
        build_day_calendar(tables.users.sparkSession, date_range, "event_date"),
        group_by_day(tables.users, "registered").agg(
            F.count("*").alias("registrations")
        ),
        group_by_day(first_deposits, "time").agg(
            F.count("*").alias("first_depositors")
        ),
        group_by_day(tables.deposits, "transaction_created").agg(
            subtotal(deposited()).alias("total_deposited"),
            subtotal(withdrawn()).alias("total_withdrawn"),
        ),
        group_by_day(tables.trades, "position_created").agg(
            F.count("*").alias("trade_count"),
            F.countDistinct("user_id").alias("traders"),
            subtotal(platform_pnl()).alias("pnl"),
        ),
    )
    # This unpartitioned window holds only one row per date, regardless of table size.
    trailing_week = Window.orderBy("event_date").rowsBetween(1 - DAYS_PER_WEEK, 0)
    return finalize_subtotals(
        daily.withColumn("pnl_7_days", or_zero(grand_sum("pnl", trailing_week)))
    )


def trades_by_chunk(
    trades: DataFrame, date_range: DayRange, chunk_days: int = CHUNK_DAYS["trades"]
) -> DataFrame:
    """Aggregate trades per download chunk for reconciliation with the source."""
    chunk_start = chunk_start_date(
        "position_created", date_range.first, chunk_days
    ).alias("chunk_start")
    in_range = trades.filter(in_date_range("position_created", date_range))
    totals = in_range.groupBy(chunk_start).agg(
        F.count("*").alias("trade_count"),
        F.countDistinct("user_id").alias("traders"),
        exact_sum("total_investment").alias("invested"),
        exact_sum("gross_pnl").alias("gross_pnl"),
    )
    chunks = build_chunk_calendar(trades.sparkSession, date_range, chunk_days).join(
        totals, "chunk_start", "left"
    )
    return fill_nulls_with_zero(chunks, *totals.columns[1:])


def asset_totals(trades: DataFrame) -> DataFrame:
    """Roll up platform PnL and volume per asset, per instrument type and overall."""
    # Pre-aggregate per customer, because the rollup triples its input rows.
    user_totals = trades.groupBy("instrument_type", "asset", "user_id").agg(
        F.count("*").alias("trades"),
        subtotal("total_investment").alias("invested"),
        subtotal("total_volume").alias("volume"),
        subtotal(platform_pnl()).alias("pnl"),
        F.expr("count_if(gross_pnl > 0) AS won"),
        F.count("gross_pnl").alias("decided"),
    )
    measures = [
        or_zero(F.sum("trades")).alias("trade_count"),
        F.countDistinct("user_id").alias("traders"),
        *(grand_sum(name).alias(name) for name in ("invested", "volume", "pnl")),
        safe_divide(F.sum("won"), F.sum("decided")).alias("win_rate"),
    ]
    levels = {"instrument_type": "instrument", "asset": "asset"}
    return rollup_by_levels(user_totals, levels, measures)


def open_exposure(trades: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute open positions, their distinct traders and their volume at each midnight, per instrument type.

    Each position emits one delta when it opens and one when it closes, regardless of duration. Deltas are
    aggregated per day before windowing, so each window partition has at most one row per date.
    """
    order_cols = [
        "position_closed",
        "position_created",
        "total_volume",
        "user_id",
        "instrument_type",
    ]
    valid_trades = trades.filter("position_created IS NOT NULL")
    intervals = latest_per_key(valid_trades, ["position_id"], order_cols).select(
        "instrument_type",
        "user_id",
        F.col("total_volume").alias("size"),
        F.greatest(ceil_to_date("position_created"), F.lit(date_range.first)).alias(
            "start"
        ),
        F.least(
            ceil_to_date("position_closed"), F.date_add(F.lit(date_range.last), 1)
        ).alias("stop"),
    )
    deltas = intervals.filter("start < stop").selectExpr(
        "instrument_type",
        "user_id",
        "stack(2, start, 1, size, stop, -1, -size) AS (day, positions, volume)",
    )
    open_count = F.sum("positions").over(
        Window.partitionBy("instrument_type", "user_id").orderBy("day")
    )
    user_deltas = subtotal_by_keys(
        ["instrument_type", "user_id", "day"], deltas
    ).withColumn("held", open_count)
    user_deltas = user_deltas.selectExpr(
        "* EXCEPT (user_id, held)",
        "IF(user_id IS NULL, 0, int(held > 0) - int(held - positions > 0)) AS traders",
    )
    instrument_window = Window.partitionBy("instrument_type").orderBy("day")
    running_totals = subtotal_by_keys(["instrument_type", "day"], user_deltas).select(
        "day",
        F.lead("day").over(instrument_window).alias("next_change"),
        "instrument_type",
        F.sum("positions").over(instrument_window).alias("open_positions"),
        F.sum("traders").over(instrument_window).alias("traders"),
        or_zero(grand_sum("volume", instrument_window)).alias("open_volume"),
    )
    date_expr = "explode(sequence(day, next_change - 1)) AS as_of_date"
    return running_totals.filter("open_positions > 0").selectExpr(
        date_expr, "* EXCEPT (day, next_change)"
    )
