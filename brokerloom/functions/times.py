"""Column expressions for UTC timestamps stored as TIMESTAMP_NTZ.

Spark's ``date_trunc``, ``timestampdiff`` and Python datetime literals all depend on the session time
zone. These expressions do not, so daylight-saving gaps cannot shift a timestamp.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerloom.functions.names import ColumnOrName, column
from brokerloom.periods import EPOCH, DayRange, DateSelection, Period

# The affiliate system uses UTC+03:00 for month boundaries.
AFFILIATE_OFFSET_HOURS = 3


def timestamp_literal(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(length: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL '{length.total_seconds():f}' SECOND")


def to_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def in_period(timestamp: ColumnOrName, period: Period) -> Column:
    """Check whether a timestamp falls within a period, inclusive of both bounds."""
    return column(timestamp).between(
        timestamp_literal(period.start), timestamp_literal(period.end)
    )


def in_date_range(timestamp: ColumnOrName, date_range: DayRange) -> Column:
    """Check whether a timestamp falls within a date range, including the entire last day."""
    return in_period(
        timestamp,
        Period.between(date_range.first, date_range.last, whole_last_day=True),
    )


def is_in_dates(date_expr: str, dates: DateSelection) -> Column:
    """Check whether a SQL date expression matches one of the selected dates."""
    if isinstance(dates, DayRange):
        return F.expr(
            f"{date_expr} >= DATE '{dates.first}' AND {date_expr} <= DATE '{dates.last}'"
        )
    date_literals = (
        ", ".join(f"DATE '{value}'" for value in sorted(set(dates) - {None})) or "NULL"
    )
    return F.expr(
        f"{date_expr} IN ({date_literals})"
        + (f" OR {date_expr} IS NULL" if None in dates else "")
    )


def is_at_or_before(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Check whether a timestamp is at or before ``as_of``."""
    return column(timestamp) <= timestamp_literal(as_of)


def in_lookback_window(
    timestamp: ColumnOrName, length: timedelta, as_of: datetime
) -> Column:
    """Check whether a timestamp is between ``as_of - length`` and ``as_of``, inclusive."""
    return in_period(timestamp, Period(as_of - length, as_of))


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Return the date of the first midnight at or after a timestamp: the first daily snapshot to include it."""
    return F.date_add(
        to_date(column(timestamp) - interval_literal(timedelta.resolution)), 1
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (
        F.call_function(
            "div",
            column(end) - column(start),
            interval_literal(timedelta(microseconds=1)),
        )
        / 1e6
    )


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the interval since the Unix epoch. Unlike a timestamp, it can be negated."""
    return column(timestamp) - timestamp_literal(EPOCH)


def time_bucket(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index. Timestamps in one bucket are less than ``length`` apart."""
    return F.call_function(
        "div", column(timestamp) - timestamp_literal(date.min), interval_literal(length)
    )


def chunk_start_date(
    timestamp: ColumnOrName, origin_date: date, chunk_days: int
) -> Column:
    """Return the start date of the ``chunk_days``-day chunk containing a timestamp, aligned to ``origin_date``."""
    date_col = to_date(timestamp)
    return F.date_sub(
        date_col, F.pmod(F.datediff(date_col, F.lit(origin_date)), F.lit(chunk_days))
    )


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return F.trunc(to_date(timestamp), "month")


def truncate_to_affiliate_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month in the affiliate system's time zone."""
    return truncate_to_month(
        column(timestamp) + interval_literal(timedelta(hours=AFFILIATE_OFFSET_HOURS))
    )


def in_affiliate_months(timestamp: ColumnOrName, date_range: DayRange) -> Column:
    """Check whether a timestamp's month, in the affiliate system's time zone, overlaps a date range."""
    month_end = date_range.last.replace(
        day=monthrange(date_range.last.year, date_range.last.month)[1]
    )
    local_period = Period.between(
        date_range.first.replace(day=1), month_end, whole_last_day=True
    )
    offset = timedelta(hours=AFFILIATE_OFFSET_HOURS)
    return in_period(
        timestamp, Period(local_period.start - offset, local_period.end - offset)
    )


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.regexp_extract(column(date_col).cast("string"), r"\d+-\d\d", 0)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start_month: ColumnOrName, end_date: date) -> Column:
    """Return the month start dates from ``start_month`` through ``end_date``, or null if the range is empty."""
    max_offset = calendar_months_between(start_month, F.lit(end_date))
    months = F.transform(
        F.sequence(F.lit(0), max_offset),
        lambda offset: F.add_months(start_month, offset),
    )
    return F.when(max_offset >= 0, months)
