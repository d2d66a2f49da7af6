"""CSV export jobs. Each writes to a new output directory and never overwrites an existing one."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.operators.columns import select_and_rename
from brokerloom.operators.ranking import with_row_number
from brokerloom.operators.screening import ValidationResult
from brokerloom.periods import DayRange
from brokerloom.plans.affiliate_tables import (
    FETCH_ORDER,
    ROI_LABELS,
    parse_directory_records,
    sort_roi_report,
    parse_roi_records,
)
from brokerloom.schemas import AFFILIATES
from brokerloom.session import run_concurrently, materialize
from brokerloom.sources.csv_files import read_csv, write_csv
from brokerloom.sources.pages import read_monthly_pages, read_pages


def export_affiliate_directory(
    spark: SparkSession, pages_path: str, output_path: str
) -> DataFrame:
    """Export the affiliate directory to ``<output_path>/csv``, sorted by descending id, and read it back.

    Rejected pages and records are written to ``<output_path>/quarantine``.
    """

    def format_output(df: DataFrame) -> DataFrame:
        return df.orderBy(F.desc("id"), *FETCH_ORDER).selectExpr(*AFFILIATES.names)

    return _export_csv(
        parse_directory_records(read_pages(spark, pages_path)),
        format_output,
        output_path,
    )


def export_affiliate_roi(
    spark: SparkSession, pages_path: str, output_path: str, date_range: DayRange
) -> DataFrame:
    """Export monthly ROI for a date range to ``<output_path>/csv`` with display labels, and read it back.

    Rejected pages and records are written to ``<output_path>/quarantine``.
    """

    def format_output(df: DataFrame) -> DataFrame:
        return select_and_rename(sort_roi_report(df), ROI_LABELS)

    records = parse_roi_records(read_monthly_pages(spark, pages_path, date_range))
    return _export_csv(records, format_output, output_path).toDF(*ROI_LABELS)


def _export_csv(
    records: ValidationResult,
    format_output: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    # Materialize so the quarantine write, sort sampling and sort do not each reparse every page.
    parsed = ValidationResult(materialize(records.without_spare_raw().rows))
    spark = parsed.rows.sparkSession
    output_df = format_output(parsed.accepted())
    run_concurrently(
        spark,
        partial(write_csv, output_df, f"{output_path}/csv"),
        partial(parsed.rejected().write.parquet, f"{output_path}/quarantine"),
    )
    return read_csv(spark, f"{output_path}/csv", output_df.schema)


def export_users(users_df: DataFrame, output_path: str) -> DataFrame:
    """Export all customers, numbered by descending registration time, and read them back."""
    numbered_df = with_row_number(users_df, [F.desc("registered"), "user_id"], "row_no")
    write_csv(numbered_df, output_path)
    return read_csv(users_df.sparkSession, output_path, numbered_df.schema)
