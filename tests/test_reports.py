"""Test the business rules of reports and segments on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from brokerloom.periods import DayRange, Period
from brokerloom.plans import (
    affiliates,
    cash,
    depositors,
    extracts,
    segments,
    warehouse_audits,
)
from tests.datasets import books, make_df, collect_sorted

NOW = datetime(2025, 5, 31)
MAY = Period.between(date(2025, 5, 1), date(2025, 5, 31))


def movement(
    user_id: int, txn_type: str = "deposit", amount: float | None = 1.0, **overrides
) -> dict:
    row = {
        "user_id": user_id,
        "transaction_type": txn_type,
        "transaction_amount": amount,
        "transaction_created": NOW,
    }
    return row | overrides


def trade(user_id: int, pnl: float | None = 0.0, days_ago: float = 0) -> dict:
    created_at = NOW - timedelta(days_ago)
    return {
        "user_id": user_id,
        "gross_pnl": pnl,
        "net_pnl_real": pnl,
        "position_created": created_at,
    }


def test_depositor_report_requires_known_user_with_trade_and_any_transaction(spark):
    data = books(
        spark,
        users=[{"user_id": user_id} for user_id in (1, 2, 3, 4)],
        deposits=[
            *(
                movement(1, "Deposit", 0.1),
                movement(1, amount=0.2),
                movement(1, "withdrawal", 5.0),
            ),
            *(
                movement(2, "refund"),
                movement(3, amount=None),
                movement(4),
                movement(9),
            ),
        ],
        trades=[
            trade(1, 2.5),
            trade(2, None),
            trade(3),
            trade(4, days_ago=-0.001),
            trade(9),
        ],
    )
    report = depositors.depositor_report(data, MAY).drop(
        "affiliate_id", "registered", "email"
    )
    assert list(map(tuple, report.collect())) == [
        (3, 1, None, 0, 0.0, 0.0),
        (2, 0, 0.0, 0, 0.0, None),
        (1, 2, 0.3, 1, 5.0, -2.5),
    ]


def test_trading_segments_require_two_deposits_and_nonzero_pnl(spark):
    data = books(
        spark,
        users=[{"user_id": user_id} for user_id in range(1, 6)],
        deposits=[movement(user_id) for user_id in (1, 1, 2, 2, 3, 4, 4, 5, 5)],
        trades=[
            *(
                trade(1, 5.0, days_ago=100),
                trade(1, -1.0, days_ago=7),
                trade(1, -50.0, days_ago=-1),
            ),
            *(trade(2, -1.0, days_ago=16), trade(3, 1.0), trade(5, 1.0, days_ago=31)),
            *(trade(4, pnl) for pnl in (0.1, 0.2, -0.3)),
        ],
    )
    assert collect_sorted(segments.trading_segments(data, NOW)) == [
        (1, "Ganhadores 15 Dias"),
        (1, "Ganhadores 30 Dias"),
        (1, "Ganhadores 7 Dias"),
        (2, "Perdedores 30 Dias"),
    ]


def test_new_user_segment_lasts_48_hours_and_demo_segments_last_6_days(spark):
    user_specs = {
        1: (36, 10000.0),
        2: (144, 10001.0),
        3: (145, 1.0),
        4: (48, 1.0),
        5: (60, 1.0),
        6: (-1, 1.0),
    }
    users = [
        {
            "user_id": user_id,
            "registered": NOW - timedelta(hours=hours_ago),
            "training_balance": balance,
        }
        for user_id, (hours_ago, balance) in user_specs.items()
    ]
    data = books(spark, users=users, deposits=[movement(2, "withdrawal"), movement(5)])
    assert collect_sorted(segments.segment_table(data, "new_users", NOW)) == [
        (1, "Novo - Últimas 24h"),
        (2, "Novo - Ganhando na Demo"),
        (4, "Novo - Perdendo na Demo"),
        (4, "Novo - Últimas 24h"),
    ]


def test_large_deposit_outside_lookback_window_causes_no_precision_loss(spark):
    old_deposit = movement(
        1, amount=1e14, transaction_created=NOW - timedelta(days=7, microseconds=1)
    )
    data = books(
        spark,
        deposits=[old_deposit, movement(1, amount=0.01), movement(1, "withdrawal")],
    )
    assert collect_sorted(
        cash.withdrawals_without_trading(data.deposits, data.trades)
    ) == [(1, NOW, 1.0, 0.01, 0.0)]


def test_key_violations_reports_duplicate_emails_and_ignores_nulls(spark):
    emails = [None, None, "a@example.test", "A@example.test", "a@example.test "]
    data = books(
        spark,
        users=[
            {"user_id": user_id, "email": email} for user_id, email in enumerate(emails)
        ],
    )
    assert collect_sorted(warehouse_audits.key_violations(data)) == [
        ("users", "duplicate_email", "a@example.test", 2)
    ]


def test_overall_summary_returns_zero_for_null_values_and_null_for_missing_columns(
    spark,
):
    roi = make_df(
        spark,
        "month STRING, affiliate_id BIGINT, pnl DOUBLE",
        [("2025-01", 1, None), ("2025-02", 1, None)],
    )
    assert collect_sorted(affiliates.overall_summary(roi)) == [
        (2, 1, None, None, 0.0, None, "$0.00")
    ]


def test_filter_deposits_ignores_unset_filters(spark):
    deposits = books(spark, deposits=[movement(1), movement(2, "DEPOSIT"), {}]).deposits
    assert (
        extracts.filter_deposits(
            deposits, **dict.fromkeys(extracts.DEPOSIT_FILTERS)
        ).count()
        == 3
    )
    today = DayRange(NOW.date(), NOW.date())
    filtered = extracts.filter_deposits(
        deposits, transaction_type="Deposit", user_id=[2, 3], transaction_created=today
    )
    assert collect_sorted(filtered, "user_id") == [(2,)]


def test_filter_trades_by_user_acquisition_source(spark):
    data = books(
        spark,
        users=[{"user_id": 1, "aff": 7}, {"user_id": 2, "aff": 7}],
        deposits=[movement(user_id, traffic_group="paid") for user_id in (1, 1, 3)],
        trades=[trade(1), trade(2), trade(3)],
    )
    filtered = extracts.filter_trades(
        data.trades, data.users, data.deposits, aff_id=7, traffic_group="PAID"
    )
    assert collect_sorted(filtered, "user_id") == [(1,)]
    with pytest.raises(ValueError, match="users table"):
        extracts.filter_trades(data.trades, aff_id=7)
    with pytest.raises(ValueError, match="Unknown filters"):
        extracts.filter_trades(data.trades, colour="red")
