"""Column expressions for the ``deposits`` table, which stores all types of cash transaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerloom.functions.money import exact_total

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
CASHFLOW_COLUMNS = (
    "deposit_count",
    "total_deposited",
    "withdrawal_count",
    "total_withdrawn",
)


def movement_type() -> Column:
    """Lowercase the transaction type for case-insensitive comparison. Whitespace is not trimmed."""
    return F.lower("transaction_type")


def is_deposit() -> Column:
    return movement_type() == DEPOSIT


def is_withdrawal() -> Column:
    return movement_type() == WITHDRAWAL


def is_deposit_or_withdrawal() -> Column:
    return movement_type().isin(DEPOSIT, WITHDRAWAL)


def deposited() -> Column:
    """Return the deposit amount, or null for other transaction types."""
    return F.when(is_deposit(), F.col("transaction_amount"))


def withdrawn() -> Column:
    """Return the withdrawal amount, or null for other transaction types."""
    return F.when(is_withdrawal(), F.col("transaction_amount"))


def net_inflow() -> Column:
    """Return the amount for deposits, the negated amount for withdrawals, and null otherwise."""
    return F.coalesce(deposited(), 0 - withdrawn())


def cashflow_totals(sum_func: Callable[[Column], Column] = exact_total) -> list[Column]:
    """Build the aggregate expressions for ``CASHFLOW_COLUMNS``. By default, each is 0 for empty input."""
    return [
        F.count_if(is_deposit()).alias("deposit_count"),
        sum_func(deposited()).alias("total_deposited"),
        F.count_if(is_withdrawal()).alias("withdrawal_count"),
        sum_func(withdrawn()).alias("total_withdrawn"),
    ]
