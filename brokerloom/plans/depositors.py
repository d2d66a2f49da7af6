"""The depositor report and the rankings built on it.

Both fact tables are aggregated to one row per customer before any join to avoid skew. Even a customer with a
third of all trades is partially aggregated map-side and contributes only one row to the joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import (
    subtotal_to_amount,
    exact_sum,
    grand_sum,
    or_zero,
    platform_pnl,
    safe_divide,
    subtotal,
)
from brokerloom.functions.movements import is_deposit, is_withdrawal
from brokerloom.functions.times import (
    truncate_to_affiliate_month,
    in_period,
    format_month,
)
from brokerloom.operators.columns import select_and_rename
from brokerloom.operators.merging import top_n_per_key
from brokerloom.periods import Period

# The report's columns and their Portuguese display labels.
REPORT_LABELS = {
    "user_id": "ID Usuário",
    "affiliate_id": "ID Afiliado",
    "registered": "Data de Cadastro",
    "email": "E-mail",
    "deposit_count": "Qtd de Depósitos",
    "total_deposited": "Total Depositado",
    "withdrawal_count": "Qtd de Saques",
    "total_withdrawn": "Total Sacado",
    "pnl": "PNL",
}

# Sums a customer's amounts to a final total, or to a subtotal if they will be aggregated further.
SumFunction = Callable[[Column], Column]


def pnl_by_user(
    trades: DataFrame, period: Period, sum_fn: SumFunction = exact_sum
) -> DataFrame:
    """Return the platform's PnL on each customer's trades in a period, i.e. the customer's gross PnL negated."""
    period_trades = trades.filter(in_period("position_created", period))
    return period_trades.groupBy("user_id").agg(sum_fn(platform_pnl()).alias("pnl"))


def cashflow_by_user(
    deposits: DataFrame, period: Period, sum_fn: SumFunction = exact_sum
) -> DataFrame:
    """Aggregate deposits and withdrawals for each customer with any cash movement in a period.

    Movements of other types contribute 0, so a total is null only if every row is of its type and has a null amount.
    """

    def sum_amount_if(condition: Column) -> Column:
        return sum_fn(F.when(condition, F.col("transaction_amount")).otherwise(0))

    period_movements = deposits.filter(in_period("transaction_created", period))
    return period_movements.groupBy("user_id").agg(
        F.count_if(is_deposit()).alias("deposit_count"),
        sum_amount_if(is_deposit()).alias("total_deposited"),
        F.count_if(is_withdrawal()).alias("withdrawal_count"),
        sum_amount_if(is_withdrawal()).alias("total_withdrawn"),
    )


def active_depositors(
    tables: BrokerTables, period: Period, sum_fn: SumFunction = exact_sum
) -> DataFrame:
    """Return the customers with both a trade and a cash movement in a period, unsorted."""
    activity = cashflow_by_user(tables.deposits, period, sum_fn).join(
        pnl_by_user(tables.trades, period, sum_fn), "user_id"
    )
    customers = tables.users.selectExpr(
        "user_id", "aff AS affiliate_id", "registered", "email"
    )
    return customers.join(activity, "user_id")


def depositor_report(
    tables: BrokerTables, period: Period, labelled: bool = False
) -> DataFrame:
    """Return all active customers in ascending order of total deposits, optionally with display labels."""
    # A refreshed users table can contain duplicate IDs, so the other customer columns act as tie-breakers.
    sort_order = ("total_deposited", "user_id", "affiliate_id", "registered", "email")
    report = active_depositors(tables, period).orderBy(*sort_order)
    return select_and_rename(report, REPORT_LABELS) if labelled else report


def top_depositors(tables: BrokerTables, period: Period, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` active customers by total deposits, with their rank in ``place``."""
    sort_order = [F.desc("total_deposited"), F.asc("user_id")]
    top_customers = active_depositors(tables, period).orderBy(*sort_order).limit(top_n)
    # The unpartitioned window is safe because the limit leaves at most ``top_n`` rows.
    return top_customers.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def depositors_by_affiliate(tables: BrokerTables, period: Period) -> DataFrame:
    """Aggregate the depositor report by affiliate, with the top depositor's share of each affiliate's deposits."""
    customers = active_depositors(tables, period, subtotal).withColumn(
        "own", subtotal_to_amount("total_deposited")
    )
    return customers.groupBy("affiliate_id").agg(
        F.count("*").alias("user_count"),
        F.sum("deposit_count").alias("deposit_count"),
        or_zero(grand_sum("total_deposited")).alias("total_deposited"),
        F.sum("withdrawal_count").alias("withdrawal_count"),
        or_zero(grand_sum("total_withdrawn")).alias("total_withdrawn"),
        or_zero(grand_sum("pnl")).alias("pnl"),
        # The bitwise NOT breaks ties by lowest user ID.
        F.expr("max_by(user_id, struct(own, ~user_id)) AS top_user_id"),
        safe_divide(F.max("own"), grand_sum("total_deposited")).alias("top_share"),
    )


def top_depositors_per_affiliate_month(
    users: DataFrame, deposits: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` depositors per affiliate and month, using the affiliate system's calendar."""
    deposit_txns = deposits.filter(is_deposit()).dropna(
        subset=["transaction_amount", "transaction_created"]
    )
    monthly_totals = deposit_txns.groupBy(
        "user_id", truncate_to_affiliate_month("transaction_created").alias("month")
    ).agg(
        F.count("*").alias("deposit_count"),
        exact_sum("transaction_amount").alias("total_deposited"),
    )
    referred_users = users.filter("aff IS NOT NULL").selectExpr(
        "user_id", "aff AS affiliate_id"
    )
    sort_order = [F.desc("total_deposited"), "user_id"]
    top_customers = top_n_per_key(
        monthly_totals.join(referred_users, "user_id"),
        ["month", "affiliate_id"],
        sort_order,
        top_n,
    )
    top_customers = top_customers.withColumn("month", format_month("month"))
    return top_customers.select(
        "month", "affiliate_id", "place", "user_id", "deposit_count", "total_deposited"
    )
