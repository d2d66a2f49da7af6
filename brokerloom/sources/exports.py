"""Read CSV exports from a landing directory.

A landing directory contains ``report=<name>/chunk_start=<date>/`` partitions. Each entry in a partition is one
export: either a single file, or a subdirectory of files that each start with the header.

Quoted fields may contain line breaks, which Spark's CSV reader only supports by reading a whole file in one task.
This module instead reads files as splittable text and reassembles multi-line records afterwards. An unclosed
quote does not merge any lines: its own line is rejected downstream, and the following lines are read normally.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerloom.functions.csv_text import classify_line_quotes
from brokerloom.operators.columns import (
    with_pushdown_barrier,
    create_empty_df,
    union_by_name,
)
from brokerloom.operators.exports import Exports
from brokerloom.operators.skew import broadcast_if_within_limit
from brokerloom.periods import DayRange
from brokerloom.schemas import BIGINT, TEXT, schema
from brokerloom.session import cached, materialize, materialize_with_metrics
from brokerloom.sources.files import Folder

MAX_BROADCAST_LINE_IDS = 2_000_000

PHYSICAL_LINES = schema(file_id=TEXT, block=BIGINT, line_id=BIGINT, text=TEXT)
# Captures the export ID (group 1) and the chunk start date (group 2) from a file path.
EXPORT_PATH_PATTERN = r".*/(chunk_start=([^/]+)/[^/]+)"
# Strips the trailing carriage return left by a CRLF line ending.
RECORD_TEXT_SQL = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
# In a string of quote roles, matches a multi-line record (closed or not), or otherwise any single line.
LINE_ROLE_RUN_PATTERN = "[otr]r*+[tc]?|."


@contextmanager
def open_landed_exports(
    spark: SparkSession, landing_path: str, report: str, days: DayRange
) -> Iterator[Exports]:
    """Read a report's files for the chunks that start within ``days``. Files in other chunks are not listed."""
    folders = _list_chunk_folders(
        Folder(spark, f"{landing_path}/report={report}"), days
    )
    lines = _read_physical_lines(spark, folders).withColumn(
        "role", classify_line_quotes(F.col("text"))
    )
    # Line IDs depend on how the files are split into blocks, so cache to keep them stable.
    with cached(lines):
        headers, records, file_count = _split_headers_and_records(lines)
        headers = headers.selectExpr(
            "file_id",
            f"regexp_extract(file_id, '{EXPORT_PATH_PATTERN}', 1) AS export_id",
            f"date(regexp_extract(file_id, '{EXPORT_PATH_PATTERN}', 2)) AS chunk_start",
            f"{RECORD_TEXT_SQL} AS header_text",
        )
        records = records.selectExpr(
            "file_id", "line_id", f"{RECORD_TEXT_SQL} AS line_text"
        )
        yield Exports(headers.withColumn("report", F.lit(report)), records, file_count)


def _list_chunk_folders(report: Folder, days: DayRange) -> list[str]:
    names = report.names() if report.exists() else []
    start_dates = {
        name: date.fromisoformat(name.removeprefix("chunk_start=")) for name in names
    }
    return [
        report / name
        for name, start in start_dates.items()
        if days.first <= start <= days.last
    ]


def _read_physical_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read one row per physical line. ``line_id`` is consecutive within each file block."""
    if not folders:
        return create_empty_df(spark, PHYSICAL_LINES)
    return spark.read.text(folders, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS text",
    )


def _split_headers_and_records(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the file headers, the complete data records and the file count.

    A boundary candidate is a line whose quotes can open or close a multi-line record. Few of the other lines
    are marked, so their IDs are broadcast to avoid shuffling the bulk of the data.
    """
    markers, (extra_id_count, file_count) = materialize_with_metrics(
        _mark_header_and_multiline_rows(_find_block_boundaries(lines)),
        "count_if(NOT is_sure_turn)",
        "count_if(starts_file)",
    )
    extra_ids = markers.filter("NOT is_sure_turn").selectExpr("line_id AS marked_id")
    extra_ids = broadcast_if_within_limit(
        extra_ids, extra_id_count, MAX_BROADCAST_LINE_IDS
    )
    is_boundary_candidate = F.expr("coalesce(role, 'b') != 'b'")
    is_marked = F.expr("line_id = marked_id")
    fragments = lines.join(extra_ids, is_marked, "left").filter(
        is_boundary_candidate | F.isnotnull("marked_id")
    )
    assembled = materialize(
        _assemble_records(fragments.join(markers, "line_id", "left"))
    )
    single_line_records = lines.filter(~is_boundary_candidate).join(
        extra_ids, is_marked, "left_anti"
    )
    records = union_by_name([single_line_records, assembled.filter("NOT is_header")])
    return assembled.filter("is_header"), records, file_count


def _role_runs_sql(roles: str, starts_inside: str) -> str:
    """Build SQL that splits a block's quote roles into runs, prepending an opening role if it starts mid-record."""
    return f"regexp_extract_all(concat(IF({starts_inside}, 'o', ''), {roles}), '{LINE_ROLE_RUN_PATTERN}', 0)"


def _ends_inside_record_sql(roles: str, starts_inside: str) -> str:
    return f"coalesce(try_element_at({_role_runs_sql(roles, starts_inside)}, -1) RLIKE '^[otr]r*$', false)"


def _find_block_boundaries(lines: DataFrame) -> DataFrame:
    """Return each block's ``first`` and ``last`` line IDs and its multi-line record ``bounds`` as start/end pairs.

    The bounds of a record that spans several blocks are clamped to each block's first or last line.
    """
    blocks = lines.groupBy("file_id", "block").agg(
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
        F.expr(
            "sort_array(collect_list(struct(line_id, role)) FILTER (WHERE role IS NOT NULL)) AS quoted"
        ),
    )
    blocks = blocks.selectExpr(
        "* EXCEPT (quoted)",
        "quoted.line_id AS ids",
        "array_join(quoted.role, '') AS roles",
    )
    # Other blocks only need this block's end state for each start state, and whether it closes an open record.
    blocks = blocks.selectExpr(
        "*",
        f"array({_ends_inside_record_sql('roles', 'false')}, {_ends_inside_record_sql('roles', 'true')}) AS endings",
        "nullif(left(trim(LEADING 'r' FROM roles), 1), '') IN ('t', 'c') AS closes",
    )
    file_window_sql = "OVER (PARTITION BY file_id ORDER BY block {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks = blocks.selectExpr(
        "*",
        f"collect_list(endings) {file_window_sql.format('ASC')} AS earlier",
        f"last(closes, true) {file_window_sql.format('DESC')} AS closed_later",
    )
    starts_inside = F.expr(
        "aggregate(earlier, false, (inside, ending) -> ending[int(inside)])"
    )
    blocks = with_pushdown_barrier(blocks, starts_inside=starts_inside)
    blocks = blocks.selectExpr(
        "*", "endings[int(starts_inside)] AND closed_later IS TRUE AS goes_on"
    )

    runs_sql = _role_runs_sql("concat(roles, IF(goes_on, 'c', ''))", "starts_inside")
    is_bound_sql = f"""flatten(transform({runs_sql}, run -> IF(run RLIKE '.[tc]$',
        concat(array(true), array_repeat(false, length(run) - 2), array(true)), array_repeat(false, length(run)))))"""
    ids_sql = "concat(IF(starts_inside, array(first), array()), ids, IF(goes_on, array(last), array()))"
    bounds = F.expr(
        f"array_compact(zip_with({ids_sql}, {is_bound_sql}, (id, is_bound) -> IF(is_bound, id, NULL)))"
    )
    return with_pushdown_barrier(blocks, bounds=bounds).select(
        "file_id", "block", "first", "last", "bounds", "goes_on"
    )


def _mark_header_and_multiline_rows(blocks: DataFrame) -> DataFrame:
    """Return a marker for each line of a header or multi-line record. Lines of one record share a ``record_no``."""
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offset = F.coalesce(
        F.expr("sum(size(bounds) DIV 2 - int(goes_on))").over(preceding_window),
        F.lit(0),
    )
    multiline_spans_sql = """transform(bounds, (bound, i) -> IF(i % 2 = 0,
                        struct(finished + i DIV 2 AS record_no, bound AS low, bounds[i + 1] AS high), NULL))"""
    header_span_sql = """IF(block = 0 AND NOT array_contains(bounds, first),
                            struct(-1L AS record_no, first AS low, first AS high), NULL)"""
    spans = blocks.withColumn("finished", record_offset).selectExpr(
        "block",
        "first",
        "last",
        f"inline(array_compact(array_append({multiline_spans_sql}, {header_span_sql})))",
    )
    return spans.selectExpr("*", "explode(sequence(low, high)) AS line_id").selectExpr(
        "line_id",
        "record_no",
        "block = 0 AND line_id = first AS starts_file",
        "line_id IN (low, high) AND line_id NOT IN (first, last) AS is_sure_turn",
    )


def _assemble_records(marked_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record. An unmarked boundary candidate becomes a single-line record."""
    return marked_lines.groupBy(
        "file_id", F.expr("coalesce(record_no, -2 - line_id) AS record_no")
    ).agg(
        F.expr("count_if(starts_file) > 0 AS is_header"),
        F.min("line_id").alias("line_id"),
        F.expr(
            r"array_join(sort_array(collect_list(struct(block, line_id, text))).text, '\n') AS text"
        ),
    )
