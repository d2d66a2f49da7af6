"""Parsers for exported string values. Each ignores surrounding spaces and returns null for invalid input.

The patterns are stricter than Spark's casts, which accept ``1d`` or ``NaN`` as a number and ``2025``
as a timestamp. Validating first also avoids the casts' slow exception handling for malformed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INTEGER_PATTERN = r"[+-]?+\d++(?:\.0*+)?+"
SCIENTIFIC_NOTATION_PATTERN = r"[+-]?\d+(?:\.\d{0,18})?[eE]\+?\d{1,2}"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
TIMEZONE_PATTERN = r"Z|[+-]\d\d:\d\d"

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
VALUE_TYPES = ("empty", "integer", "number", "text")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def decimal_number(text: Column) -> Column:
    """Parse a finite number with an optional sign and exponent."""
    number = F.when(_matches_pattern(text, DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns overflows such as 1e999 into NaN in a single evaluation.
    return F.nanvl(number % float("inf"), F.lit(None))


def grouped_amount(text: Column) -> Column:
    """Parse a number with optional thousands separators, such as ``1,234.50``."""
    return decimal_number(F.replace(text, F.lit(",")))


def dollar_amount(text: Column) -> Column:
    """Parse a dollar amount such as ``$12.50``, ``-$5.25`` or ``$1,234.50``."""
    return grouped_amount(F.replace(text, F.lit("$")))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, including forms like ``12.0`` or ``1.2E1``, without floating-point precision loss."""
    as_decimal = text.try_cast("decimal(38,19)")
    return F.when(
        _matches_pattern(text, INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).when(
        _matches_pattern(text, SCIENTIFIC_NOTATION_PATTERN)
        & (as_decimal == F.floor(as_decimal)),
        as_decimal.try_cast("bigint"),
    )


def zoneless_time(text: Column) -> Column:
    """Parse a date or timestamp that has no time zone offset."""
    return F.when(
        _matches_pattern(text, f"{DATE_PATTERN}(?:{TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def clock_time(text: Column) -> Column:
    """Parse a date or timestamp as wall-clock time. Any time zone offset is dropped without conversion."""
    return F.when(
        _matches_pattern(
            text, f"{DATE_PATTERN}(?:{TIME_PATTERN}(?:{TIMEZONE_PATTERN})?)?"
        ),
        text.try_cast("timestamp_ntz"),
    )


def utc_time(text: Column) -> Column:
    """Parse a date or timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    offset_text = F.substring(F.rtrim(text), -len("+00:00"), len("+00:00"))
    # An offset such as -03:30 is parsed as the integer -330.
    hhmm = F.replace(offset_text, F.lit(":")).try_cast("int")
    offset = F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return clock_time(text) - F.when(
        offset_text.rlike(r"\A[+-]\d\d:"), offset
    ).otherwise(F.make_dt_interval())


def value_type_rank(text: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that can represent a value."""
    is_integer = (
        _matches_pattern(text, r"[+-]?\d+") & text.try_cast("bigint").isNotNull()
    )
    return (
        F.when(text.isNull(), 0)
        .when(is_integer, 1)
        .when(decimal_number(text).isNotNull(), 2)
        .otherwise(3)
    )


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))
