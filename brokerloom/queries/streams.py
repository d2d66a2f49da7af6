"""Queries that replay a dataset through the streaming jobs in micro-batches and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerloom.periods import Period
from brokerloom.plans.depositors import depositor_report
from brokerloom.queries.standard import (
    AS_OF,
    AS_OF_AFTER_LOADS,
    HISTORY_RANGE,
    REPORT_PERIOD,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from brokerloom.schemas import ENTITIES
from brokerloom.sources.dataset import read_table
from brokerloom.streaming.ingestion import (
    RoiStream,
    TradeExportStream,
    TradeRouter,
    UserStream,
    WarehouseStream,
)
from brokerloom.streaming.replay import replay_stream
from brokerloom.streaming.reports import (
    CashflowStream,
    DepositFollowUpStream,
    SegmentStream,
    SessionStream,
)

# Trade columns required by the streaming reports.
TRADE_FEED_COLUMNS = (
    "position_id",
    "user_id",
    "position_created",
    "total_investment",
    "net_pnl_real",
)


def _read_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades").select(*TRADE_FEED_COLUMNS)


def stream_trade_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trades table incrementally from a stream of export lines."""
    job = TradeExportStream(
        create_empty_warehouse(spark),
        read_table(spark, data_dir, "export_files"),
        HISTORY_RANGE,
    )
    return replay_stream(job, read_table(spark, data_dir, "export_lines"))


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the users table, handling out-of-order arrivals."""
    job = UserStream(create_seeded_warehouse(spark, data_dir, "users"))
    return replay_stream(job, read_table(spark, data_dir, "staged_users"))


def stream_trades_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status or quarantine reason for each streamed trade."""
    job = TradeRouter(
        create_empty_warehouse(spark), read_table(spark, data_dir, "users")
    )
    return replay_stream(job, read_table(spark, data_dir, "staged_trades"))


def stream_load_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the warehouse from three streams, then build the depositor report through the last staged day."""
    warehouse = create_seeded_warehouse(spark, data_dir, *ENTITIES)
    period = Period(REPORT_PERIOD.start, AS_OF_AFTER_LOADS)
    replay_stream(
        WarehouseStream(warehouse),
        *(read_table(spark, data_dir, f"staged_{name}") for name in ENTITIES),
    )
    return depositor_report(warehouse.books(period.days), period)


def stream_roi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest ROI record per affiliate and month as new and restated pages arrive."""
    job = RoiStream(create_empty_warehouse(spark))
    return replay_stream(job, read_table(spark, data_dir, "roi_pages"))


def stream_daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cash flow per affiliate from a stream with duplicates and late-arriving rows."""
    job = CashflowStream(create_empty_warehouse(spark))
    return replay_stream(job, read_table(spark, data_dir, "deposits"))


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the winner and loser segments from the cash transaction and trade streams."""
    job = SegmentStream(
        create_empty_warehouse(spark), read_table(spark, data_dir, "users"), AS_OF
    )
    return replay_stream(
        job, read_table(spark, data_dir, "deposits"), _read_trade_feed(spark, data_dir)
    )


def stream_deposit_to_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deposit to the positions opened in the following 48 hours."""
    job = DepositFollowUpStream(create_empty_warehouse(spark))
    return replay_stream(
        job, read_table(spark, data_dir, "deposits"), _read_trade_feed(spark, data_dir)
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's trades, with amount invested and P&L per session."""
    job = SessionStream(create_empty_warehouse(spark))
    return replay_stream(job, _read_trade_feed(spark, data_dir))
