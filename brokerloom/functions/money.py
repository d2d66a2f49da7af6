"""Monetary arithmetic that is exact to six decimal places and independent of row order.

Summing doubles loses precision, and summing wide decimals is several times slower. Amounts are therefore split into
whole dollars and micros (millionths), each part is summed exactly, and only the final result is rounded to the
nearest double. A *subtotal* is a partial aggregate: a struct that keeps both parts for further summing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from brokerloom.functions.names import ColumnOrName, column

CENT = 0.01
MICROS_PER_DOLLAR = 1_000_000
SUBTOTAL_SCHEMA = (
    StructType().add("dollars", DoubleType()).add("millionths", LongType())
)
# Below this dollar threshold, a double can represent the amount in micros exactly.
SMALL_AMOUNT_THRESHOLD = 2.0**33


def split_amount(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into whole dollars and micros, which can be added and subtracted without rounding error."""
    amount = column(amount)
    dollars = F.rint(amount)
    return dollars, F.floor((amount - dollars) * MICROS_PER_DOLLAR + 0.5)


def combine_amount_parts(dollars: ColumnOrName, micros: ColumnOrName) -> Column:
    """Combine dollars and micros into the nearest double."""
    whole_dollars = column(dollars) + F.call_function(
        "div", column(micros), F.lit(MICROS_PER_DOLLAR)
    )
    remainder = column(micros) % MICROS_PER_DOLLAR
    return F.when(
        F.abs(whole_dollars) < SMALL_AMOUNT_THRESHOLD,
        (whole_dollars * MICROS_PER_DOLLAR + remainder) / 1e6,
    ).otherwise(whole_dollars + remainder / 1e6)


def amount_to_subtotal(amount: ColumnOrName) -> Column:
    """Convert a single amount to a subtotal struct."""
    return _subtotal_from_parts(split_amount(amount))


def subtotal_to_amount(total: ColumnOrName) -> Column:
    """Convert a subtotal to the nearest double."""
    return combine_amount_parts(*subtotal_parts(total))


def subtotal_parts(total: ColumnOrName) -> list[Column]:
    """Return the ``dollars`` and ``millionths`` fields of a subtotal."""
    return [column(total)[name] for name in SUBTOTAL_SCHEMA.names]


def subtotal(amount: ColumnOrName) -> Column:
    """Aggregate a group's amounts into a subtotal. Its fields are null if there are no amounts."""
    return _subtotal_from_parts(map(F.sum, split_amount(amount)))


def sum_subtotals(total: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum subtotals over a group or window into a single subtotal."""
    return _subtotal_from_parts(
        part.over(window) if window else part
        for part in map(F.sum, subtotal_parts(total))
    )


def grand_sum(total: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum subtotals over a group or window into a final amount, or null if they contain no amounts."""
    return _sum_parts(subtotal_parts(total), window)


def _subtotal_from_parts(parts: Iterable[Column]) -> Column:
    return F.struct(
        *(part.alias(name) for name, part in zip(SUBTOTAL_SCHEMA.names, parts))
    )


def _sum_parts(parts: Iterable[Column], window: WindowSpec | None) -> Column:
    return combine_amount_parts(
        *(total.over(window) if window else total for total in map(F.sum, parts))
    )


def exact_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning null if there are none."""
    return _sum_parts(split_amount(amount), window)


def exact_total(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning 0 if there are none."""
    return or_zero(exact_sum(amount, window))


def exact_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, or null if either amount is null."""
    return combine_amount_parts(
        *(a - b for a, b in zip(split_amount(left), split_amount(right)))
    )


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def platform_pnl() -> Column:
    """Return the platform's P&L on a trade: the customer's gross P&L, negated."""
    return F.negative("gross_pnl")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places using half-even rounding."""
    return F.bround(amount, 2)


def dollar_text(amount: ColumnOrName) -> Column:
    """Format an amount for display, such as ``$1234.50`` or ``$-7.00``."""
    return F.when(F.isnotnull(amount), F.format_string("$%.2f", round_to_cents(amount)))
