"""Parse CSV exports whose headers vary by file into a single table of raw strings.

Each header is resolved once to the indices of the requested columns and joined to its file's lines, so a
single scan handles any number of different headers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.csv_text import (
    csv_fields,
    has_unclosed_quote,
    nullify_duplicates,
    header_names,
    max_field_count,
    nullify_missing_values,
)
from brokerloom.functions.names import quoted
from brokerloom.operators.columns import with_pushdown_barrier
from brokerloom.operators.skew import broadcast_if_within_limit
from brokerloom.periods import DayRange
from brokerloom.schemas import ENTITIES

# Tokens treated as null in the cash movement and trade exports.
FACT_NULL_TOKENS = ("", "NULL", "null", "None")

# Tokens treated as null in the customer exports (the pandas defaults).
USER_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MAX_BROADCAST_HEADERS = 200_000


@dataclass(frozen=True)
class Exports:
    """Downloaded CSV exports. One export can be split into several files, each with its own header.

    ``files`` has ``file_id``, ``export_id``, ``report``, ``chunk_start`` and ``header_text``.
    ``lines`` has ``file_id``, ``line_id`` and ``line_text``, which holds one complete record.
    ``file_count`` is an upper bound on the row count of ``files`` and determines whether headers are broadcast.
    """

    files: DataFrame
    lines: DataFrame
    file_count: int

    def only(self, reports: Sequence[str], period: DayRange) -> Exports:
        """Filter to exports of the given reports whose ``chunk_start`` falls within ``period``."""
        condition = F.col("report").isin(*reports) & F.col("chunk_start").between(
            period.first, period.last
        )
        return replace(self, files=self.files.where(condition))

    def headers(self) -> DataFrame:
        """Return the files with a normalized ``header`` (null if absent), with duplicate names set to null."""
        parsed = with_pushdown_barrier(
            self.files, names=header_names(F.col("header_text"))
        )
        return parsed.withColumn("header", nullify_duplicates(F.col("names"))).drop(
            "header_text", "names"
        )


def split_lines(
    exports: Exports, columns: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Split each line into ``fields``, adding its file's ``header`` and the indices of ``columns`` as ``places``."""
    return _with_fields(_with_header(exports, columns, how))


def _with_header(
    exports: Exports, columns: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    names = F.split(F.lit(",".join(columns)), ",")
    indices = F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    headers = exports.headers().withColumn("places", indices)
    headers = broadcast_if_within_limit(
        headers, exports.file_count, MAX_BROADCAST_HEADERS
    )
    return exports.lines.join(headers, "file_id", how)


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_pushdown_barrier(lines, fields=csv_fields(F.col("line_text")))


def malformed_line_reason() -> Column:
    """Return the reason a split line cannot be parsed against its header, or null if it is valid."""
    return (
        F.when(F.isnull("header"), "no_header")
        .when(has_unclosed_quote(F.col("line_text")), "unclosed_quote")
        .when(F.size("fields") > F.size("header"), "too_long")
    )


def find_rejected_lines(exports: Exports) -> DataFrame:
    """Return lines that have no header, an unclosed quote or more fields than the header, with the ``reason``."""
    text = F.col("line_text")
    may_be_too_long = max_field_count(text) > F.size("header")
    candidates = _with_header(exports).where(
        F.isnull("header") | may_be_too_long | has_unclosed_quote(text)
    )
    lines = (
        _with_fields(candidates)
        .withColumn("reason", malformed_line_reason())
        .where("reason IS NOT NULL")
    )
    return lines.selectExpr(
        "string(export_id) AS export_id", "report", "chunk_start", "line_text", "reason"
    )


def find_malformed_exports(rejected: DataFrame) -> DataFrame:
    """Return the exports that contain rejected lines, with a line count per reason."""
    return rejected.groupBy("export_id", "report", "chunk_start", "reason").agg(
        F.count("*").alias("bad_lines")
    )


def parse_fact_lines(
    exports: Exports, report: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``deposits`` or ``trades`` exports into raw string columns, dropping malformed and all-null lines."""
    columns = ENTITIES[report].export_columns
    lines = _with_values(split_lines(exports, columns), FACT_NULL_TOKENS)
    return _values_to_columns(
        lines.where("exists(values, value -> value IS NOT NULL)"), columns, keep
    )


def extract_raw_facts(exports: Exports, report: str) -> DataFrame:
    """Deduplicate the output of ``parse_fact_lines``, so overlapping and repeated downloads are safe."""
    return parse_fact_lines(exports, report).distinct()


def parse_user_lines(
    exports: Exports, rejected: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Split the non-empty lines of customer exports, skipping any export with a ``rejected`` line."""
    malformed_ids = rejected.selectExpr("export_id AS malformed_id").distinct()
    valid_files = exports.files.join(
        malformed_ids, F.expr("string(export_id) = malformed_id"), "left_anti"
    )
    return split_lines(
        replace(
            exports, files=valid_files, lines=exports.lines.where("line_text != ''")
        ),
        columns,
    )


def extract_raw_users(exports: Exports, rejected: DataFrame) -> DataFrame:
    """Return customer rows as raw strings, keeping duplicates and skipping any export with a ``rejected`` line."""
    columns = ENTITIES["users"].export_columns
    return _values_to_columns(
        _with_values(parse_user_lines(exports, rejected, columns), USER_NULL_TOKENS),
        columns,
    )


def _with_values(lines: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    values = F.transform(
        "places",
        lambda index: nullify_missing_values(F.get("fields", index), null_tokens),
    )
    return with_pushdown_barrier(
        lines.where(malformed_line_reason().isNull()), values=values
    )


def _values_to_columns(
    lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return lines.selectExpr(
        *keep,
        *(f"values[{index}] AS {quoted(name)}" for index, name in enumerate(columns)),
    )
