"""Backfill a date range in the fact tables from re-downloaded exports."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brokerloom.functions.times import in_date_range
from brokerloom.operators.cleaning import clean
from brokerloom.operators.exports import extract_raw_facts, find_rejected_lines
from brokerloom.operators.screening import ValidationResult
from brokerloom.periods import CHUNK_DAYS, DayRange
from brokerloom.session import run_concurrently, concurrent_partition_writers
from brokerloom.sources.exports import open_landed_exports
from brokerloom.sources.scratch import ScratchSpace
from brokerloom.sources.warehouse import Warehouse

FACT_TABLES = ("deposits", "trades")


def backfill(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    days: DayRange,
    chunk_days: int = CHUNK_DAYS["trades"],
) -> Warehouse:
    """Replace the cash transactions and trades created on ``days`` with those in the landed exports.

    Only ``chunk_days``-day export chunks that may overlap the range are listed, and only table directories that may
    contain those dates are rewritten. Facts outside the range or with a null timestamp are unchanged. Each table is
    updated atomically, and the backfill is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_path)
    chunk_range = DayRange(days.first - timedelta(chunk_days - 1), days.last)

    def stage_table(scratch: ScratchSpace, name: str) -> DataFrame:
        with open_landed_exports(spark, landing_path, name, chunk_range) as exports:
            warehouse.quarantine(f"backfill_{name}_lines").replace(
                find_rejected_lines(exports)
            )
            cleaned = clean(name, extract_raw_facts(exports, name)).without_spare_raw()
            # Partition by rejection reason so the quarantine and table writes each scan only their own rows.
            validated = ValidationResult(
                scratch.store(cleaned.rows, folders=["reason"])
            )
        warehouse.quarantine(f"backfill_{name}_rows").replace(validated.rejected())
        return validated.accepted()

    def overwrite_date_range(name: str, accepted_df: DataFrame) -> None:
        table = warehouse.table(name)
        parts = table.parts(days)
        in_range = in_date_range(table.dated_by, days).eqNullSafe(True)
        retained_df = table.read_parts(
            [part for part in parts if not part.lies_within(days)]
        ).filter(~in_range)
        table.rewrite(parts, retained_df.unionByName(accepted_df.filter(in_range)))

    with ScratchSpace(spark) as scratch:
        with concurrent_partition_writers(spark):
            staged_dfs = run_concurrently(
                spark, *(partial(stage_table, scratch, name) for name in FACT_TABLES)
            )
        run_concurrently(
            spark,
            *(
                partial(overwrite_date_range, name, df)
                for name, df in zip(FACT_TABLES, staged_dfs)
            ),
        )
    return warehouse
