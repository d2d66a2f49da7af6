"""Test the physical plan properties that queries need in order to scale to large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from brokerloom.operators.cleaning import clean
from brokerloom.operators.merging import latest_per_key
from brokerloom.periods import DayRange
from brokerloom.plans.affiliate_tables import parse_roi_records
from brokerloom.plans.warehouse_audits import find_duplicate_ids
from brokerloom.queries import affiliates, audits, reports, segments
from brokerloom.sources.dataset import read_table
from brokerloom.sources.warehouse import Warehouse

FACT_TABLE_QUERIES = [
    affiliates.affiliate_month_from_facts,
    audits.key_violations,
    audits.orphan_facts,
    audits.user_totals_reconciliation,
    reports.cohort_retention,
    reports.depositor_report,
    reports.first_time_deposits,
    reports.open_exposure_daily,
    reports.trading_after_deposit,
    reports.user_features,
    reports.user_running_ledger,
    reports.withdrawals_without_trading,
    segments.segment_changes,
    segments.segment_sizes_daily,
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("query", FACT_TABLE_QUERIES)
def test_query_scans_trades_at_most_once_without_udf_broadcast_or_single_partition(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("trades.parquet") <= 1
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize("query", FACT_TABLE_QUERIES)
def test_query_scans_trades_at_most_once_with_skew_handling(
    spark, sample_dir, as_if_large, query
):
    df = query(spark, sample_dir)
    df.collect()
    plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    assert plan.count("trades.parquet") <= 1
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_find_duplicate_ids_applies_semi_join_before_shuffle(spark, sample_dir):
    deposits = read_table(spark, sample_dir, "deposits")
    plan = get_executed_plan(
        find_duplicate_ids(deposits, deposits.limit(5), "transaction_id")
    )
    assert plan.count("Exchange hash") == 1 and plan.index(
        "Exchange hash"
    ) < plan.index("LeftSemi")


def test_depositor_report_prunes_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(reports.depositor_report(spark, sample_dir)),
    )
    assert sorted(schema.count(":") for schema in schemas) == [3, 4, 4]


def test_clean_parses_amounts_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        clean("trades", read_table(spark, sample_dir, "staged_trades")).accepted()
    )
    assert plan.count("nanvl") == 1 and not re.search("Exchange|Python", plan)


def test_parse_roi_records_uses_one_python_udf_pass_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        parse_roi_records(read_table(spark, sample_dir, "roi_pages")).accepted()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_latest_per_key_drops_old_versions_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        latest_per_key(
            read_table(spark, sample_dir, "trades"), ["user_id"], ["position_id"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_date_filter_is_pushed_down_to_parquet_scan(spark, sample_dir, tmp_path):
    table = Warehouse(spark, tmp_path).table("trades")
    table.replace(read_table(spark, sample_dir, "trades"))
    plan = get_executed_plan(table.read(DayRange(date(2025, 1, 1), date(2025, 1, 2))))
    assert "GreaterThanOrEqual(_event_day,2025-01-01)" in plan
