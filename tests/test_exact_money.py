"""Test that monetary sums stay exact when subtotals exceed double precision. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from brokerloom.functions.money import exact_sum
from brokerloom.queries import affiliates, reports, segments, streams
from tests.datasets import make_df, collect_sorted, write_dataset

HUGE, SMALL = 5e10, 12.34
MONDAY = datetime(2025, 5, 5, 10)
TUESDAY = datetime(2025, 5, 6, 10)
LATER = datetime(2025, 5, 5, 10, 30)


@pytest.fixture(scope="module")
def cancelling_dir(tmp_path_factory) -> str:
    """Write small amounts alongside large ones that cancel across customers 1 and 2, and within customer 3."""
    amounts = [(1, MONDAY, HUGE), (1, MONDAY, SMALL), (2, TUESDAY, -HUGE)]
    amounts += [
        (3, MONDAY, HUGE),
        (3, MONDAY, SMALL),
        *[(3, MONDAY, 0.0)] * 40,
        (3, LATER, -HUGE),
    ]
    users = [
        {"user_id": user_id, "aff": 7, "registered": datetime(2025, 5, 2)}
        for user_id in (1, 2, 3)
    ]
    deposits = [
        {
            "transaction_id": transaction_id,
            "user_id": user_id,
            "transaction_created": timestamp,
            "transaction_amount": amount,
        }
        | {"transaction_type": "deposit", "aff_id": user_id}
        for transaction_id, (user_id, timestamp, amount) in enumerate(amounts)
    ]
    trades = [
        {
            "position_id": position_id,
            "user_id": user_id,
            "position_created": timestamp,
            "total_volume": abs(amount),
        }
        | {"position_closed": TUESDAY if abs(amount) == HUGE else None}
        | dict.fromkeys(("gross_pnl", "net_pnl_real", "total_investment"), amount)
        for position_id, (user_id, timestamp, amount) in enumerate(amounts)
    ]
    pages = [{"page_id": 1, "body": '{"id": 7}'}]
    data_dir = tmp_path_factory.mktemp("cancelling")
    return write_dataset(
        data_dir, users=users, deposits=deposits, trades=trades, affiliate_pages=pages
    )


@pytest.mark.parametrize(
    ("query", "column", "amount"),
    [
        (reports.open_exposure_daily, "open_volume", 24.68),
        (reports.daily_kpis, "pnl_7_days", -24.68),
        (reports.asset_pnl_totals, "pnl", -24.68),
        (reports.cohort_retention, "net_deposits", 24.68),
        (reports.depositor_report_by_affiliate, "total_deposited", 24.68),
        (affiliates.affiliate_month_from_facts, "deposit_sum", 24.68),
        (affiliates.affiliate_manager_totals, "total_deposited", 24.68),
        (streams.stream_daily_cashflow, "total_deposited", SMALL),
        (streams.stream_trading_sessions, "invested", SMALL),
    ],
)
def test_small_amounts_are_preserved_when_large_amounts_cancel(
    spark, cancelling_dir, query, column, amount
):
    assert {
        value
        for (value,) in collect_sorted(query(spark, cancelling_dir), column)
        if 0 < abs(value) < 100
    } == {amount}


def test_break_even_customer_is_in_no_segment(spark, tmp_path):
    trade_pnls = [
        (MONDAY, HUGE),
        (MONDAY, SMALL),
        (TUESDAY, -HUGE),
        (datetime(2025, 5, 7, 10), -SMALL),
    ]
    data_dir = write_dataset(
        tmp_path,
        users=[{"user_id": 1}],
        deposits=[
            {"user_id": 1, "transaction_type": "deposit", "transaction_created": MONDAY}
        ]
        * 2,
        trades=[
            {"user_id": 1, "position_created": timestamp, "net_pnl_real": pnl}
            for timestamp, pnl in trade_pnls
        ],
    )
    assert (
        segments.segment_sizes_daily(spark, data_dir)
        .filter("as_of_date > '2025-05-07' AND user_count > 0")
        .isEmpty()
    )


def test_preaggregating_tied_timestamps_preserves_precision(
    spark, tmp_path, as_if_large
):
    investments = [
        (MONDAY, HUGE),
        (MONDAY, SMALL),
        *[(MONDAY, 0.0)] * 200,
        (LATER, -HUGE),
    ]
    data_dir = write_dataset(
        tmp_path,
        deposits=[
            {"user_id": 1, "transaction_type": "deposit", "transaction_created": MONDAY}
        ],
        trades=[
            {"user_id": 1, "position_created": timestamp, "total_investment": amount}
            for timestamp, amount in investments
        ],
    )
    assert collect_sorted(
        reports.trading_after_deposit(spark, data_dir), "invested"
    ) == [(SMALL,)]


def test_large_total_rounds_to_the_nearest_double(spark):
    dollars = range(10**13, 10**13 + 200)
    df = make_df(
        spark,
        "key BIGINT, amount DOUBLE",
        [(key, float(amount)) for key in dollars for amount in (key, 0.37)],
    )
    assert collect_sorted(df.groupBy("key").agg(exact_sum("amount"))) == [
        (key, float(f"{key}.37")) for key in dollars
    ]


def test_totals_do_not_depend_on_the_number_of_partitions(
    spark, sample_dir, as_if_large, configure
):
    results = []
    for num_partitions in (2, 7):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(
            collect_sorted(affiliates.affiliate_manager_totals(spark, sample_dir))
        )
    assert results[0] == results[1]
