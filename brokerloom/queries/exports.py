"""Queries that ingest and audit the CSV exports in a dataset's download archive."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.jobs import refresh
from brokerloom.jobs.backfill import FACT_TABLES, backfill
from brokerloom.operators.cleaning import infer_types
from brokerloom.operators.exports import Exports, extract_raw_users, find_rejected_lines
from brokerloom.plans import export_audits
from brokerloom.plans.depositors import depositor_report
from brokerloom.plans.warehouse_audits import control_rows, control_totals
from brokerloom.queries.standard import (
    BACKFILL_DAYS,
    HISTORY_RANGE,
    REPORT_PERIOD,
    create_empty_warehouse,
    stored,
)
from brokerloom.schemas import ENTITIES
from brokerloom.session import materialize, work_folder
from brokerloom.sources.archive import exports_from_archive, restore_exports
from brokerloom.sources.dataset import read_table, read_tables, read_unparsed
from brokerloom.sources.scratch import ScratchSpace
from brokerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_archive(spark: SparkSession, data_dir: str) -> Exports:
    files = read_table(spark, data_dir, "export_files")
    return exports_from_archive(files, read_unparsed(spark, data_dir, "export_lines"))


@contextmanager
def _temporary_landing(archive: Exports) -> Iterator[str]:
    """Restore archived exports to a temporary landing directory and yield its path."""
    with ScratchSpace(archive.files.sparkSession) as scratch:
        restore_exports(archive, landing_dir := scratch.new_path())
        yield landing_dir


def _landing_for_reports(
    spark: SparkSession, data_dir: str, *reports: str
) -> AbstractContextManager[str]:
    archive = exports_from_archive(
        *read_tables(spark, data_dir, "export_files", "export_lines")
    )
    return _temporary_landing(archive.only(reports, HISTORY_RANGE))


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    with _landing_for_reports(spark, data_dir, *ENTITIES) as landing_dir:
        return refresh.full_refresh(
            spark,
            landing_dir,
            work_folder(spark, "warehouse"),
            HISTORY_RANGE.first,
            HISTORY_RANGE.last,
        )


def _ingest_raw_snapshot(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    with _landing_for_reports(spark, data_dir, report) as landing_dir:
        refresh.ingest_exports(warehouse, landing_dir, report, HISTORY_RANGE)
    return warehouse.raw_snapshot(report).read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the exports and return its control totals per table and day."""
    return control_totals(_build_refreshed_warehouse(spark, data_dir).books())


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a populated warehouse's refresh after one table, then resume it."""
    with _landing_for_reports(spark, data_dir, *ENTITIES) as landing_dir:
        refresh_through = partial(
            refresh.full_refresh,
            spark,
            landing_dir,
            work_folder(spark, "warehouse"),
            HISTORY_RANGE.first,
        )
        refresh_through(date(2025, 3, 28))
        refresh_through(HISTORY_RANGE.last, stop_after="users")
        return control_rows(refresh_through(HISTORY_RANGE.last).books())


def exports_to_depositor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the exports and generate the depositor report."""
    return depositor_report(
        _build_refreshed_warehouse(spark, data_dir).books(REPORT_PERIOD.days),
        REPORT_PERIOD,
    )


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact tables from first download attempts, backfill a quarter from all attempts, and return control rows."""
    files, lines = read_tables(spark, data_dir, "export_files", "export_lines")
    files = files.filter(F.col("report").isin(*FACT_TABLES))
    warehouse_dir = work_folder(spark, "warehouse")
    with _temporary_landing(
        exports_from_archive(files.filter("attempt = 1"), lines).only(
            FACT_TABLES, HISTORY_RANGE
        )
    ) as landing_dir:
        refresh.full_refresh(
            spark, landing_dir, warehouse_dir, HISTORY_RANGE.first, HISTORY_RANGE.last
        )

    files = files.filter(
        (F.col("chunk_start") <= BACKFILL_DAYS.last)
        & (F.col("chunk_end") >= BACKFILL_DAYS.first)
    )
    (max_chunk_days,) = files.selectExpr(
        "greatest(max(datediff(chunk_end, chunk_start)), 0) + 1"
    ).first()
    with _temporary_landing(exports_from_archive(files, lines)) as landing_dir:
        return control_rows(
            backfill(
                spark, landing_dir, warehouse_dir, BACKFILL_DAYS, max_chunk_days
            ).books(),
            FACT_TABLES,
        )


def ingest_user_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer exports and return the raw snapshot, excluding malformed files."""
    return _ingest_raw_snapshot(spark, data_dir, "users")


def ingest_deposit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the cash transaction exports and return the raw snapshot with exact duplicates removed."""
    return _ingest_raw_snapshot(spark, data_dir, "deposits")


def ingest_trade_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade exports and return the raw snapshot with exact duplicates removed."""
    return _ingest_raw_snapshot(spark, data_dir, "trades")


def infer_user_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each customer export."""
    return export_audits.user_export_types(
        _read_archive(spark, data_dir).only(["users"], HISTORY_RANGE)
    )


def user_exports_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer exports with columns cast to their inferred types, for exploratory analysis."""
    exports = _read_archive(spark, data_dir).only(["users"], HISTORY_RANGE)
    return infer_types(
        materialize(extract_raw_users(exports, find_rejected_lines(exports)))
    )


def export_chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected five-day chunk had data, was empty or failed. Also write and log a summary."""
    coverage = export_audits.chunk_coverage(
        _read_archive(spark, data_dir), HISTORY_RANGE
    )
    warehouse = create_empty_warehouse(spark)
    coverage = stored(warehouse.report("chunk_coverage"), coverage)
    summary = stored(
        warehouse.report("chunk_tally"), export_audits.summarize_coverage(coverage)
    )
    log.info("Download chunks: %s", summary.first().asDict())
    return coverage


def export_irregular_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every line that does not match its file's header."""
    malformed_lines = export_audits.irregular_lines(_read_archive(spark, data_dir))
    return stored(
        create_empty_warehouse(spark).quarantine("irregular_lines"), malformed_lines
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export columns added, removed or reordered between chunks, along with column fill rates."""
    return export_audits.detect_schema_drift(_read_archive(spark, data_dir))
