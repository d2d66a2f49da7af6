"""Load daily batches incrementally, in order and exactly once."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.jobs.loads import Batch, load_batch, screen
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.screening import ValidationResult
from brokerloom.schemas import BIGINT, ENTITIES, INT, TEXT, schema
from brokerloom.session import run_concurrently
from brokerloom.sources.files import Journal
from brokerloom.sources.scratch import ScratchSpace
from brokerloom.sources.warehouse import Warehouse

LOAD_LOG_SCHEMA = schema(
    batch_no=INT,
    table_name=TEXT,
    staged_rows=BIGINT,
    rejected_rows=BIGINT,
    accepted_rows=BIGINT,
    table_rows=BIGINT,
)


def load_batches(
    warehouse: Warehouse,
    staged: BrokerTables,
    stop_after: tuple[int, str] | None = None,
) -> None:
    """Load pending batches in ascending ``batch_no`` order: users, deposits, then trades within each batch.

    Trades are validated against the customers present at load time. After an interruption, rerunning the call
    resumes the load. ``stop_after`` specifies the last batch and table to load.
    """
    journal = _get_batch_journal(warehouse)
    completed_steps = {
        (entry["batch_no"], entry["table_name"]) for entry in journal.entries()
    }
    row_counts = count_batch_rows(staged)
    pending_steps = sorted(row_counts.keys() - completed_steps, key=_load_order)
    if stop_after:
        pending_steps = [
            step
            for step in pending_steps
            if _load_order(step) <= _load_order(stop_after)
        ]
    if not pending_steps:
        return

    with ScratchSpace(warehouse.spark) as scratch:

        def prepare_backlog(name: str) -> tuple[str, DataFrame]:
            # Parse once and sort by batch so that each step reads only its own Parquet pages.
            is_pending = F.col("batch_no").isin(
                [batch_no for batch_no, table in pending_steps if table == name]
            )
            validated_df = screen(name, staged.by_name()[name].filter(is_pending)).rows
            return name, scratch.store(validated_df.sortWithinPartitions("batch_no"))

        backlog = dict(
            run_concurrently(
                warehouse.spark, *(partial(prepare_backlog, name) for name in ENTITIES)
            )
        )
        for batch_no, name in pending_steps:
            warehouse.table(name).discard_superseded()
            validated = ValidationResult(backlog[name].filter(f"batch_no = {batch_no}"))
            result = load_batch(
                warehouse,
                Batch(name, validated, row_counts[batch_no, name]),
                f"batch-{batch_no}",
            )
            journal.record({"batch_no": batch_no, "table_name": name} | asdict(result))


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed batch and table, with its row counts and the table size after loading."""
    return _get_batch_journal(warehouse).read(LOAD_LOG_SCHEMA)


def count_batch_rows(staged: BrokerTables) -> dict[tuple[int, str], int]:
    """Count staged rows by batch and table. Collects at most three entries per day to the driver."""
    tagged_dfs = (
        df.selectExpr("batch_no", f"'{name}' AS name")
        for name, df in staged.by_name().items()
    )
    counts_df = union_by_name(tagged_dfs).groupBy("batch_no", "name").count()
    return {
        (batch_no, name): row_count for batch_no, name, row_count in counts_df.collect()
    }


def _load_order(step: tuple[int, str]) -> tuple[int, int]:
    batch_no, name = step
    return batch_no, list(ENTITIES).index(name)


def _get_batch_journal(warehouse: Warehouse) -> Journal:
    return Journal(
        warehouse.spark, f"{warehouse.root}/batch_log/{warehouse.generation}"
    )
