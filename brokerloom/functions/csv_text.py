"""Column expressions for parsing raw CSV records.

``from_csv`` needs the field count in advance and cannot distinguish an empty last field from a missing one.
Export headers vary and records are checked for extra fields, so records are split into arrays instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# Matches complete fields followed by an unclosed quoted field. Any other quote is treated as a literal character.
UNCLOSED_QUOTE_PATTERN = rf'\A{BYTE_ORDER_MARK}?+(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
# Starting inside a quoted field, matches a quote that is neither escaped nor at the end of the field.
INVALID_CLOSING_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?!,|\r?\z)'
SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. An empty record yields one empty field."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_AND_COMMA_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field."""
    return record.contains('"') & record.rlike(UNCLOSED_QUOTE_PATTERN)


def classify_line_quotes(line: Column) -> Column:
    """Classify a physical line's possible role in a multiline record, or return null if its quotes have no effect.

    ``o`` can only open a multiline record, ``c`` can only close one, and ``t`` can do either. ``r`` can open one, or
    close one quoted field and open the next. ``b`` is invalid in one, so any preceding open quote was never closed.
    """
    opens_quote = has_unclosed_quote(line)
    return (
        F.when(~line.contains('"'), None)
        .when(
            line.rlike(INVALID_CLOSING_QUOTE_PATTERN),
            F.when(opens_quote, "o").otherwise("b"),
        )
        .when(has_unclosed_quote(F.concat(F.lit('"'), line)), F.when(opens_quote, "r"))
        .otherwise(F.when(opens_quote, "t").otherwise("c"))
    )


def max_field_count(record: Column) -> Column:
    """Return an upper bound on a record's field count. This is much cheaper than splitting the record."""
    return _count_occurrences(record, ",") + 1


def _count_occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def header_names(header: Column) -> Column:
    """Return trimmed, lowercase column names with underscores for spaces, or null for a blank header."""

    def normalize_name(name: Column) -> Column:
        return F.replace(
            F.lower(F.regexp_replace(name, SURROUNDING_WHITESPACE_PATTERN, "")),
            F.lit(" "),
            F.lit("_"),
        )

    text = F.replace(header, F.lit(BYTE_ORDER_MARK))
    return F.when(text.rlike(r"(?U)\S"), F.transform(csv_fields(text), normalize_name))


def nullify_duplicates(names: Column) -> Column:
    """Replace duplicate names in an array with null, keeping the first occurrence."""
    return F.transform(
        names,
        lambda name, index: F.when(F.array_position(names, name) == index + 1, name),
    )


def nullify_missing_values(field: Column, null_values: Sequence[str]) -> Column:
    """Replace a field with null if it exactly matches one of ``null_values``."""
    return F.when(~field.isin(*null_values), field)
