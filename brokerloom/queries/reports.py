"""Reports on customers, cash and trading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerloom.jobs.csv_exports import export_users
from brokerloom.periods import LAUNCH_DAY, DayRange
from brokerloom.plans import (
    cash,
    customers,
    depositors,
    estimates,
    extracts,
    payments,
    trading,
)
from brokerloom.queries.standard import (
    AS_OF,
    HISTORY_END_DAY,
    HISTORY_RANGE,
    REPORT_PERIOD,
    SNAPSHOT_DAYS,
)
from brokerloom.session import work_folder
from brokerloom.sources.dataset import read_warehouse_tables, read_table, read_tables


def depositor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits, withdrawals and platform P&L per active customer, ordered by amount deposited."""
    return depositors.depositor_report(
        read_warehouse_tables(spark, data_dir), REPORT_PERIOD
    )


def labelled_depositor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depositor report with Portuguese column labels."""
    return depositors.depositor_report(
        read_warehouse_tables(spark, data_dir), REPORT_PERIOD, labelled=True
    )


def pnl_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute platform P&L per user who traded in the report period, with or without cash transactions."""
    return depositors.pnl_by_user(read_table(spark, data_dir, "trades"), REPORT_PERIOD)


def cashflow_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report period's deposits and withdrawals by user, including users with no trades."""
    return depositors.cashflow_by_user(
        read_table(spark, data_dir, "deposits"), REPORT_PERIOD
    )


def trading_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count, latest trade and lifetime P&L per trader, including those with no customer record."""
    return customers.trading_activity(read_table(spark, data_dir, "trades"), AS_OF)


def top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 active customers by amount deposited in the report period."""
    return depositors.top_depositors(
        read_warehouse_tables(spark, data_dir), REPORT_PERIOD
    )


def depositor_report_by_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the depositor report by affiliate, including the top depositor's share."""
    return depositors.depositors_by_affiliate(
        read_warehouse_tables(spark, data_dir), REPORT_PERIOD
    )


def top_depositors_per_affiliate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three depositors per affiliate and month."""
    return depositors.top_depositors_per_affiliate_month(
        *read_tables(spark, data_dir, "users", "deposits")
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime cash and trading features, used by the segmentation rules."""
    return customers.user_features(read_warehouse_tables(spark, data_dir), AS_OF)


def non_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who never deposited, including those with only withdrawals."""
    return customers.non_depositors(*read_tables(spark, data_dir, "users", "deposits"))


def first_time_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first deposit and the time from registration to that deposit."""
    return customers.first_time_deposits(
        *read_tables(spark, data_dir, "users", "deposits")
    )


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel (registration, deposit, trade, second deposit) by month and affiliate model."""
    return customers.registration_funnel(read_warehouse_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading retention and cumulative deposits for each monthly cohort of new customers."""
    return customers.cohort_retention(
        read_warehouse_tables(spark, data_dir), HISTORY_END_DAY
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by a shared email, phone or device."""
    return customers.linked_accounts(read_table(spark, data_dir, "users"))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs: registrations, first-time depositors, cash flow, traders and P&L."""
    return trading.daily_kpis(read_warehouse_tables(spark, data_dir), HISTORY_RANGE)


def trades_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by five-day download chunk through 2025-05-28."""
    return trading.trades_by_chunk(
        read_table(spark, data_dir, "trades"), DayRange(LAUNCH_DAY, date(2025, 5, 28))
    )


def asset_pnl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate platform P&L and volume by instrument type and asset, with subtotals."""
    return trading.asset_totals(read_table(spark, data_dir, "trades"))


def open_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open positions and volume at each midnight, per instrument type."""
    return trading.open_exposure(read_table(spark, data_dir, "trades"), SNAPSHOT_DAYS)


def payment_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, customer count and settlement time by payment gateway and method."""
    return payments.payment_channel_totals(read_table(spark, data_dir, "deposits"))


def user_running_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's ledger with a running real-money balance."""
    return cash.running_ledger(*read_tables(spark, data_dir, "deposits", "trades"))


def trading_after_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading activity between each deposit and the customer's next deposit."""
    return cash.trading_after_deposit(
        *read_tables(spark, data_dir, "deposits", "trades")
    )


def withdrawals_without_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals made soon after a deposit with little trading in between, for compliance review."""
    return cash.withdrawals_without_trading(
        *read_tables(spark, data_dir, "deposits", "trades")
    )


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active traders per day and over trailing 7-, 15- and 30-day windows."""
    return estimates.active_traders(
        read_table(spark, data_dir, "trades"), HISTORY_RANGE
    )


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of deposit and withdrawal amounts per country."""
    return estimates.amount_quantiles(read_table(spark, data_dir, "deposits"))


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that place more than 1% of a month's trades."""
    return estimates.heavy_traders(read_table(spark, data_dir, "trades"))


def filter_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mobile deposits made by card or instant transfer within the report date range."""
    return extracts.filter_deposits(
        read_table(spark, data_dir, "deposits"),
        transaction_type="deposit",
        payment_method=["card", "instant_transfer"],
        transaction_platform_group="mobile",
        transaction_created=REPORT_PERIOD.days,
    )


def filter_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leveraged trades closed by revshare and CPA customers within the report date range."""
    return extracts.filter_trades(
        *read_tables(spark, data_dir, "trades", "users"),
        instrument_type=["forex", "cfd", "crypto"],
        position_created=DayRange(LAUNCH_DAY, REPORT_PERIOD.days.last),
        position_closed=REPORT_PERIOD.days,
        aff_model=["revshare", "cpa"],
    )


def users_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all customers to CSV, newest first, and read the export back."""
    return export_users(
        read_table(spark, data_dir, "users"), work_folder(spark, "users-csv")
    )
