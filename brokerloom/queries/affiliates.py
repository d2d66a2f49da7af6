"""Exports, summaries and data quality checks for the affiliate programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerloom.jobs import csv_exports
from brokerloom.operators.records import parse_page_records, explode_leaf_fields
from brokerloom.plans import affiliate_tables, affiliates
from brokerloom.queries.standard import AFFILIATE_MONTHS, create_empty_warehouse, stored
from brokerloom.session import work_folder
from brokerloom.sources.archive import restore_pages
from brokerloom.sources.dataset import (
    read_warehouse_tables,
    read_table,
    read_tables,
    read_unparsed,
)
from brokerloom.sources.scratch import ScratchSpace

PREVIEW_ROWS = 10


def load_default_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid affiliate directory records."""
    return affiliate_tables.parse_directory_records(
        read_unparsed(spark, data_dir, "affiliate_pages")
    ).accepted()


def load_default_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid monthly ROI records for ``AFFILIATE_MONTHS``."""
    pages = affiliate_tables.filter_pages_by_month(
        read_unparsed(spark, data_dir, "roi_pages"), AFFILIATE_MONTHS
    )
    return affiliate_tables.parse_roi_records(pages).accepted()


def affiliate_directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the affiliate directory from JSON pages to CSV and read the output back."""
    with ScratchSpace(spark) as scratch:
        pages_dir = scratch.new_path()
        restore_pages(read_table(spark, data_dir, "affiliate_pages"), pages_dir)
        return csv_exports.export_affiliate_directory(
            spark, pages_dir, work_folder(spark, "directory")
        )


def affiliate_roi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly ROI per affiliate from JSON pages to CSV and read the output back."""
    with ScratchSpace(spark) as scratch:
        pages_dir = scratch.new_path()
        restore_pages(read_table(spark, data_dir, "roi_pages"), pages_dir)
        return csv_exports.export_affiliate_roi(
            spark, pages_dir, work_folder(spark, "roi"), AFFILIATE_MONTHS
        )


def affiliate_roi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the monthly ROI report."""
    return affiliate_tables.sort_roi_report(load_default_roi(spark, data_dir)).limit(
        PREVIEW_ROWS
    )


def affiliate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distinct affiliates, deposits and PnL per month."""
    return affiliates.monthly_summary(load_default_roi(spark, data_dir))


def affiliate_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grand totals across all months."""
    return affiliates.overall_summary(load_default_roi(spark, data_dir))


def affiliate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank affiliates by profit, including their funnel totals and directory attributes."""
    return affiliates.scorecard(
        load_default_roi(spark, data_dir), load_default_directory(spark, data_dir)
    )


def affiliate_manager_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate referred customers and their cash flow per manager and programme, with subtotals."""
    users, deposits = read_tables(spark, data_dir, "users", "deposits")
    return affiliates.manager_totals(
        load_default_directory(spark, data_dir), users, deposits
    )


def affiliate_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each affiliate's monthly deposits, with month-over-month change, share and cumulative profit."""
    return affiliates.monthly_trend(
        load_default_roi(spark, data_dir), AFFILIATE_MONTHS.last
    )


def affiliate_month_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each affiliate's monthly metrics from the warehouse tables."""
    return affiliates.monthly_results_from_facts(
        read_warehouse_tables(spark, data_dir), AFFILIATE_MONTHS
    )


def affiliate_roi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the affiliate system's monthly metrics with the warehouse."""
    return affiliates.reconcile_roi(
        load_default_roi(spark, data_dir),
        read_warehouse_tables(spark, data_dir),
        AFFILIATE_MONTHS,
    )


def flatten_affiliate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten directory records into one row per leaf field, identified by its dotted path."""
    return explode_leaf_fields(
        parse_page_records(
            read_unparsed(spark, data_dir, "affiliate_pages").drop("fetched_at")
        ).accepted()
    )


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected pages and records with their raw text, and return them with the rejection reason."""
    pages = (
        read_unparsed(spark, data_dir, name)
        for name in ("affiliate_pages", "roi_pages")
    )
    rejected = affiliate_tables.find_rejected_pages_and_records(*pages)
    return stored(create_empty_warehouse(spark).quarantine("pages"), rejected).drop(
        "text"
    )


def roi_records_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched pages and records per month and in total."""
    return affiliate_tables.count_records_per_month(
        read_unparsed(spark, data_dir, "roi_pages"), AFFILIATE_MONTHS
    )
