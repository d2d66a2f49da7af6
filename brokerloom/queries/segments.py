"""Queries for marketing segments, their history and membership changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brokerloom.jobs import marketing
from brokerloom.plans import segments
from brokerloom.queries.standard import (
    AS_OF,
    AS_OF_AFTER_LOADS,
    SNAPSHOT_DAYS,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from brokerloom.schemas import ENTITIES
from brokerloom.sources.dataset import read_warehouse_tables, read_staged


def segment_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment of repeat depositors with recent trades and positive real-money P&L."""
    return marketing.publish_segment_table(
        create_empty_warehouse(spark),
        read_warehouse_tables(spark, data_dir),
        "winners",
        AS_OF,
    )


def segment_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment of repeat depositors with recent trades and negative real-money P&L."""
    return marketing.publish_segment_table(
        create_empty_warehouse(spark),
        read_warehouse_tables(spark, data_dir),
        "losers",
        AS_OF,
    )


def segment_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new registrations, plus recent non-depositors segmented by demo account P&L."""
    return marketing.publish_segment_table(
        create_empty_warehouse(spark),
        read_warehouse_tables(spark, data_dir),
        "new_users",
        AS_OF,
    )


def segment_demo_winning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience of recent non-depositors with positive demo account P&L."""
    return segments.select_audience(
        read_warehouse_tables(spark, data_dir), segments.DEMO_WINNING_LABEL, AS_OF
    )


def segment_demo_losing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience of recent non-depositors with negative demo account P&L."""
    return segments.select_audience(
        read_warehouse_tables(spark, data_dir), segments.DEMO_LOSING_LABEL, AS_OF
    )


def load_then_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged batch, then publish all three segment tables."""
    warehouse_dir = create_seeded_warehouse(spark, data_dir, *ENTITIES).root
    return marketing.load_and_publish_segments(
        spark, read_staged(spark, data_dir), warehouse_dir, AS_OF_AFTER_LOADS
    )


def segment_sizes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each winner and loser segment per day."""
    return segments.daily_segment_sizes(
        read_warehouse_tables(spark, data_dir), SNAPSHOT_DAYS
    )


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who entered or left each segment in the last week."""
    return segments.segment_changes(
        read_warehouse_tables(spark, data_dir), AS_OF - timedelta(weeks=1), AS_OF
    )


def segment_by_recent_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment winners and losers by P&L within each lookback window instead of lifetime P&L."""
    return segments.segments_by_recent_result(
        read_warehouse_tables(spark, data_dir), AS_OF
    )
