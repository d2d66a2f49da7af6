"""Populate and reset warehouse tables."""

from __future__ import annotations

from functools import partial

from brokerloom.books import BrokerTables
from brokerloom.operators.columns import create_empty_df
from brokerloom.schemas import ENTITIES
from brokerloom.session import run_concurrently
from brokerloom.sources.warehouse import Warehouse


def replace_tables(warehouse: Warehouse, broker_tables: BrokerTables) -> None:
    """Overwrite the three warehouse tables with the given DataFrames."""
    write_tasks = (
        partial(warehouse.table(name).replace, df)
        for name, df in broker_tables.by_name().items()
    )
    run_concurrently(warehouse.spark, *write_tasks)


def recreate_tables(warehouse: Warehouse) -> None:
    """Create or reset a warehouse, leaving three empty tables with their declared schemas.

    Streaming tables under ``live/`` are also truncated, and a new generation starts so that every batch and
    load id can be reloaded. An interrupted reset can be completed by rerunning it.

    Old rows are logically deleted immediately. Their files are also deleted if this run wrote them; files from
    earlier runs are left to the storage retention policy and are listed by ``Table.superseded_paths``.
    """

    def truncate_table(name: str) -> None:
        table = warehouse.table(name)
        table.replace(
            create_empty_df(warehouse.spark, table.schema or table.read().schema)
        )
        table.discard_superseded()

    run_concurrently(
        warehouse.spark, *(partial(truncate_table, name) for name in ENTITIES)
    )
    for name in warehouse.table_names():
        if name.startswith("live/"):
            truncate_table(name)
    warehouse.start_generation()
