"""Parse JSON pages into the typed affiliate directory and monthly ROI tables without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.operators.cleaning import (
    GROUPED_AMOUNT_RULE,
    DECIMAL_RULE,
    INTEGER_RULE,
    apply_rules,
    build_rules_by_type,
)
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.merging import latest_per_key
from brokerloom.operators.records import parse_page_records, extract_json_fields
from brokerloom.operators.screening import ValidationResult
from brokerloom.operators.totals import build_affiliate_month_calendar
from brokerloom.periods import DayRange
from brokerloom.schemas import AFFILIATE_ROI, AFFILIATES, BIGINT, DOUBLE

# Among records with the same key, the one with higher values in these columns was fetched later.
FETCH_ORDER = ("page_id", "record_no")

# (JSON field, output column, display label) for each field of a monthly ROI record.
ROI_FIELDS = (
    ("group_by.aff_id", "affiliate_id", "Affiliate"),
    ("hits", "hits", "Hits"),
    ("uniques", "uniques", "Uniques"),
    ("installs", "installs", "Installs"),
    ("registrations", "registrations", "Registrations"),
    ("ftd", "ftd", "FTD"),
    ("pnl.amount", "pnl", "PNL"),
    ("inout.amount", "in_out", "In-Out"),
    ("our_profit.amount", "our_profit", "Our Profit"),
    ("aff_profit.amount", "aff_profit", "Aff Profit"),
    ("roi", "roi", "ROI"),
    ("roas", "roas", "ROAS"),
    ("clicks", "clicks", "Clicks"),
    ("deposits_count", "deposit_count", "Deposit count"),
    ("deposits_amount.amount", "deposit_sum", "Deposit sum"),
)
ROI_COLUMN_MAPPING = {json_field: name for json_field, name, _ in ROI_FIELDS}
ROI_LABELS = {"month": "Month"} | {name: label for _, name, label in ROI_FIELDS}

DIRECTORY_RULES = build_rules_by_type(AFFILIATES, {BIGINT: INTEGER_RULE})
ROI_RULES = {
    **build_rules_by_type(
        AFFILIATE_ROI, {BIGINT: INTEGER_RULE, DOUBLE: GROUPED_AMOUNT_RULE}
    ),
    "roi": DECIMAL_RULE,
    "roas": DECIMAL_RULE,
}


def parse_directory_records(pages: DataFrame) -> ValidationResult:
    """Parse each directory record into its ``FETCH_ORDER`` columns and 16 attributes, keeping duplicate IDs."""
    attributes = extract_json_fields(
        parse_page_records(pages.select("page_id", "body")).rows, AFFILIATES.names
    )
    return ValidationResult(apply_rules(attributes, DIRECTORY_RULES).drop("unreadable"))


def parse_roi_records(pages: DataFrame) -> ValidationResult:
    """Parse each ROI record with its page's month, rejecting those with an unparseable amount as ``bad_amount``.

    ``roi`` and ``roas`` come from the affiliate system and are not recomputed.
    """
    records = parse_page_records(
        pages.selectExpr("page_id", "month_year AS month", "body")
    )
    renamed = extract_json_fields(
        records.rows, list(ROI_COLUMN_MAPPING)
    ).withColumnsRenamed(ROI_COLUMN_MAPPING)
    validated = ValidationResult(apply_rules(renamed, ROI_RULES)).reject(
        F.col("unreadable"), "bad_amount"
    )
    return ValidationResult(validated.rows.drop("unreadable"))


def filter_pages_by_month(pages: DataFrame, date_range: DayRange) -> DataFrame:
    """Return the pages whose requested month overlaps the date range."""
    return pages.filter(F.col("month_year").isin(date_range.months()))


def find_rejected_pages_and_records(
    directory_pages: DataFrame, roi_pages: DataFrame
) -> DataFrame:
    """Return the pages and records rejected from both tables, with their raw text and rejection reason."""
    results_by_table = {
        "affiliate_pages": parse_directory_records(directory_pages),
        "roi_pages": parse_roi_records(roi_pages),
    }
    return union_by_name(
        result.rejected().selectExpr(
            f"'{table_name}' AS table_name", *FETCH_ORDER, "reason", "text"
        )
        for table_name, result in results_by_table.items()
    )


def get_latest_directory(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each affiliate."""
    return latest_per_key(records.filter("id IS NOT NULL"), ["id"], FETCH_ORDER)


def get_latest_roi(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record per month and affiliate, since a later page may restate a month."""
    return latest_per_key(
        records.filter("affiliate_id IS NOT NULL"),
        ["month", "affiliate_id"],
        FETCH_ORDER,
    )


def sort_roi_report(records: DataFrame) -> DataFrame:
    """Return the monthly ROI table sorted by month, then by descending affiliate ID."""
    return records.orderBy("month", F.desc("affiliate_id"), *FETCH_ORDER).selectExpr(
        *AFFILIATE_ROI.names
    )


def count_records_per_month(pages: DataFrame, date_range: DayRange) -> DataFrame:
    """Count pages, records and valid records for each month of the range and in total, with the period covered."""
    pages_in_range = filter_pages_by_month(pages, date_range)
    records = parse_roi_records(pages_in_range).rows.filter("record_no > 0")
    dfs = [
        build_affiliate_month_calendar(pages.sparkSession, date_range),
        pages_in_range.selectExpr("month_year AS month", "true AS is_page"),
        records.selectExpr("month", "reason IS NULL AS is_kept"),
    ]
    monthly_rollup = union_by_name(dfs).rollup("month")
    totals = monthly_rollup.agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.count("is_page").alias("page_count"),
        F.count("is_kept").alias("record_count"),
        F.count_if("is_kept").alias("kept_count"),
    )
    return totals.fillna({"month": "total"})
