"""Data quality checks for downloaded CSV exports: missing chunks, malformed lines and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.csv_text import nullify_missing_values
from brokerloom.functions.parsing import VALUE_TYPES, value_type_rank
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.exports import (
    FACT_NULL_TOKENS,
    USER_NULL_TOKENS,
    Exports,
    parse_fact_lines,
    malformed_line_reason,
    find_rejected_lines,
    split_lines,
    parse_user_lines,
)
from brokerloom.operators.totals import sum_by_keys, build_chunk_calendar
from brokerloom.periods import CHUNK_DAYS, DayRange

FACT_REPORTS = ("deposits", "trades")
CHUNK_STATUSES = ("data", "empty", "failed")


def chunk_coverage(exports: Exports, date_range: DayRange) -> DataFrame:
    """Return the download status (data, empty or failed) of each expected chunk in the date range."""
    keys, dfs = ["report", "chunk_start"], []
    for report in FACT_REPORTS:
        report_exports = exports.only([report], date_range)
        expected = build_chunk_calendar(
            exports.files.sparkSession, date_range, CHUNK_DAYS[report]
        )
        expected = expected.withColumn("report", F.lit(report))
        dfs += [
            expected.selectExpr(*keys, "datediff(chunk_end, chunk_start) + 1 AS days"),
            report_exports.files.selectExpr(
                *keys, "1 AS attempts", "int(header_text != '') AS answers"
            ),
            parse_fact_lines(report_exports, report, keep=keys).selectExpr(
                *keys, "1 AS data_rows"
            ),
        ]
    chunks = sum_by_keys(keys, *dfs).filter("days > 0")
    return chunks.selectExpr(
        *keys,
        "chunk_start + int(days - 1) AS chunk_end",
        "attempts",
        "data_rows",
        "CASE WHEN data_rows > 0 THEN 'data' WHEN answers > 0 THEN 'empty' ELSE 'failed' END AS status",
    )


def summarize_coverage(coverage: DataFrame) -> DataFrame:
    """Count the expected chunks, in total and by status."""
    status_counts = (
        F.expr(f"count_if(status = '{status}') AS {status}_chunks")
        for status in CHUNK_STATUSES
    )
    return coverage.agg(F.count("*").alias("expected_chunks"), *status_counts)


def irregular_lines(exports: Exports) -> DataFrame:
    """Return the lines that are skipped or padded because they do not match their file's header."""
    blank_or_short = F.expr(
        """CASE WHEN forall(fields, field -> field = '') THEN 'blank'
                WHEN size(fields) < size(header) THEN 'too_short' END"""
    )
    lines = split_lines(exports, how="left").withColumn(
        "problem", F.coalesce(malformed_line_reason(), blank_or_short)
    )
    return lines.filter("problem IS NOT NULL").selectExpr(
        "line_id",
        "coalesce(export_id, file_id) AS export_id",
        "problem",
        "array_size(fields) AS line_fields",
        "array_size(header) AS header_fields",
        "line_text",
    )


def detect_schema_drift(exports: Exports) -> DataFrame:
    """Summarize file coverage, distinct header positions and non-null counts per report and column."""
    keys = ["report", "column_name"]
    headers = exports.headers().filter("header IS NOT NULL")
    header_columns = headers.selectExpr(
        "report", "chunk_start", "posexplode(header) AS (place, column_name)"
    )
    values = _explode_fields(
        split_lines(exports).filter(malformed_line_reason().isNull()),
        "report",
        FACT_NULL_TOKENS,
    )
    grouped = (
        union_by_name([header_columns, values])
        .filter("column_name IS NOT NULL")
        .groupBy(*keys)
    )
    column_stats = grouped.agg(
        F.count("place").alias("files_with"),
        F.min("chunk_start").alias("first_chunk"),
        F.max("chunk_start").alias("last_chunk"),
        F.countDistinct("place").alias("places"),
        F.count("value").alias("filled_values"),
    )
    return column_stats.join(headers.groupBy("report").count(), "report").selectExpr(
        *keys,
        "files_with",
        "count - files_with AS files_without",
        *column_stats.columns[3:],
    )


def user_export_types(exports: Exports) -> DataFrame:
    """Infer each column's type per customer export from all its values, to expose mismatches between exports."""
    values = _explode_fields(
        parse_user_lines(exports, find_rejected_lines(exports)),
        "export_id",
        USER_NULL_TOKENS,
    )
    grouped = values.filter("column_name IS NOT NULL").groupBy(
        "export_id", "column_name"
    )
    return grouped.agg(
        F.get(F.lit(list(VALUE_TYPES)), F.max(value_type_rank(F.col("value")))).alias(
            "inferred_type"
        ),
        F.count("value").alias("value_count"),
        F.expr("count_if(value IS NULL) AS null_count"),
    )


def _explode_fields(
    lines: DataFrame, id_col: str, null_tokens: tuple[str, ...]
) -> DataFrame:
    """Explode split lines into one row per line and header position."""
    values = lines.select(
        id_col, F.inline(F.arrays_zip("header", "fields")).alias("column_name", "value")
    )
    return values.withColumn(
        "value", nullify_missing_values(F.col("value"), null_tokens)
    )
