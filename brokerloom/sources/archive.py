"""Read and restore files from the download archive, which stores exports and pages as table rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.operators.exports import MAX_BROADCAST_HEADERS, Exports
from brokerloom.operators.skew import broadcast_if_within_limit
from brokerloom.session import materialize_with_metrics, get_shuffle_partitions
from brokerloom.sources.pages import PAGE_SCHEMA

MIN_PART_LINES = 5_000


def exports_from_archive(export_files: DataFrame, export_lines: DataFrame) -> Exports:
    """Build ``Exports`` from the archive tables, which hold one row per header and one row per record."""
    files = export_files.selectExpr(
        "export_id AS file_id", "export_id", "report", "chunk_start", "header_text"
    )
    return Exports(
        files, export_lines.withColumnRenamed("export_id", "file_id"), files.count()
    )


def restore_exports(archive: Exports, landing_dir: str) -> None:
    """Restore archived exports to a new landing directory, splitting large exports into multiple part files."""
    num_partitions = get_shuffle_partitions(archive.files.sparkSession)
    lines_per_file = archive.lines.groupBy("file_id").count()
    files = archive.files.join(lines_per_file, "file_id", "left").filter(
        "header_text IS NOT NULL OR count > 0"
    )
    files, (file_count, line_count) = materialize_with_metrics(
        files, "count(*)", "coalesce(sum(count), 0)"
    )
    lines_per_part = max(math.ceil(line_count / num_partitions), MIN_PART_LINES)
    files = files.selectExpr(
        "*", f"int(ceil(coalesce(count, 1) / {lines_per_part})) AS parts"
    )

    partition_cols = ("report", "chunk_start", "export_id")
    headers = files.selectExpr(
        *partition_cols,
        "explode(sequence(0, parts - 1)) AS part",
        "NULL AS line_id",
        "coalesce(header_text, '') AS text",
    )
    lines = archive.lines.join(
        broadcast_if_within_limit(files, file_count, MAX_BROADCAST_HEADERS), "file_id"
    )
    lines = lines.selectExpr(
        *partition_cols, "pmod(hash(line_id), parts)", "line_id", "line_text"
    )
    # Assign each part of an export to a different shuffle partition so that each file gets exactly one header.
    partition_id = F.expr(
        f"pmod(pmod(hash(export_id), {num_partitions}) + part, {num_partitions})"
    )
    sorted_lines = (
        headers.union(lines)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*partition_cols, "line_id")
    )
    sorted_lines.select(*partition_cols, "text").write.partitionBy(
        *partition_cols
    ).option("maxRecordsPerFile", 0).text(landing_dir)


def restore_pages(pages: DataFrame, output_dir: str) -> None:
    """Restore archived pages to a new directory as JSON Lines, partitioned by ``month_year`` if present."""
    partition_cols = [name for name in pages.columns if name == "month_year"]
    pages.select(*PAGE_SCHEMA.names, *partition_cols).write.partitionBy(
        partition_cols
    ).json(output_dir)
