"""Compare each exact query with its DuckDB reference SQL on realistic, edge-case, skewed and empty tables."""

from __future__ import annotations

import inspect
from collections import Counter

import pytest

from brokerloom.queries import (
    affiliates,
    audits,
    exports,
    reports,
    segments,
    sql,
    standard,
    streams,
)
from brokerloom.sources.warehouse import Warehouse
from tests.comparing import assert_tables_equal, run_sql
from tests.datasets import write_extreme_dataset

QUERIES = {
    name: function
    for module in (affiliates, audits, exports, reports, segments, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and sql.has_statement(name)
}
ORDERED_QUERIES = {
    "affiliate_monthly_summary",
    "affiliate_roi_preview",
    "depositor_report",
    "exports_to_depositor_report",
    "stream_load_to_report",
    "top_depositors",
}
SKEW_HANDLING_QUERIES = [
    "affiliate_scorecard",
    "filter_trades",
    "linked_accounts",
    "payment_channel_totals",
    "registration_funnel",
    "staged_user_changes",
    "stream_deposit_to_trade",
    "trading_after_deposit",
    "user_running_ledger",
    "users_sorted_export",
    "withdrawals_without_trading",
]
EMPTY_INPUT_QUERIES = [
    "affiliate_manager_totals",
    "affiliate_overall_summary",
    "affiliate_roi_export",
    "asset_pnl_totals",
    "backfill_date_range",
    "daily_kpis",
    "export_chunk_coverage",
    "full_refresh",
    "linked_accounts",
    "roi_records_per_month",
    "segment_sizes_daily",
    "stream_trading_sessions",
    "table_row_counts",
    "trades_by_chunk",
    "users_sorted_export",
]
BOUNDARY_VALUE_QUERIES = [
    "depositor_report_by_affiliate",
    "first_time_deposits",
    "flatten_affiliate_records",
    "stream_deposit_to_trade",
    "stream_trading_sessions",
    "top_depositors_per_affiliate_month",
    "withdrawals_without_trading",
]


def check(spark, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, sql.statement(query_name))
    assert_tables_equal(
        QUERIES[query_name](spark, data_dir),
        expected,
        ordered=query_name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_query_matches_duckdb_with_skew_handling(spark, awkward_dir, as_if_large, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_duckdb_on_empty_tables(spark, empty_dir, name):
    check(spark, empty_dir, name)


@pytest.mark.parametrize("name", BOUNDARY_VALUE_QUERIES)
def test_query_matches_duckdb_on_boundary_values(spark, tmp_path, name):
    check(spark, write_extreme_dataset(tmp_path), name)


def test_export_chunk_coverage_writes_status_counts(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(standard, "work_folder", lambda *_: str(tmp_path))
    exports.export_chunk_coverage(spark, sample_dir)
    status_counts = Counter(
        run_sql(sample_dir, sql.statement("export_chunk_coverage"))[
            "status"
        ].to_pylist()
    )
    status_counts["expected"] = status_counts.total()
    expected = {
        f"{status}_chunks": status_counts[status]
        for status in ("expected", "data", "empty", "failed")
    }
    assert (
        Warehouse(spark, tmp_path).report("chunk_tally").read().first().asDict()
        == expected
    )
