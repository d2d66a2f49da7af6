"""Publish the segment tables used by marketing campaigns."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.jobs.loads import load_all
from brokerloom.operators.columns import union_by_name
from brokerloom.plans.segments import SEGMENT_TABLES, all_segments, segment_table
from brokerloom.session import run_concurrently, materialize
from brokerloom.sources.table import Table
from brokerloom.sources.warehouse import Warehouse


def get_segment_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the ``winners``, ``losers`` or ``new_users`` warehouse table."""
    return warehouse.table(f"segments/{table_name}")


def publish_segment_table(
    warehouse: Warehouse, broker_tables: BrokerTables, table_name: str, as_of: datetime
) -> DataFrame:
    """Overwrite one segment table with the rows ``publish_segments`` would write, and return the stored labels."""
    segments_df = segment_table(broker_tables, table_name, as_of).withColumn(
        "segment_table", F.lit(table_name)
    )
    target_table = get_segment_table(warehouse, table_name)
    target_table.replace(
        segments_df.join(broker_tables.users.select("user_id", "email"), "user_id")
    )
    return target_table.read().select("user_id", "segment")


def publish_segments(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite all three segment tables in a single pass over the warehouse, and return the stored rows."""
    segments_df = materialize(all_segments(warehouse.books(), as_of))
    tables = {name: get_segment_table(warehouse, name) for name in SEGMENT_TABLES}
    write_tasks = (
        partial(tables[name].replace, segments_df.filter(f"segment_table = '{name}'"))
        for name in tables
    )
    run_concurrently(warehouse.spark, *write_tasks)
    return union_by_name(table.read() for table in tables.values())


def load_and_publish_segments(
    spark: SparkSession,
    staged: BrokerTables,
    warehouse_path: str,
    as_of: datetime,
    load_id: str | None = None,
) -> DataFrame:
    """Run the daily marketing job: load all staged data, then publish the segments."""
    warehouse = Warehouse(spark, warehouse_path)
    load_all(warehouse, staged, load_id)
    return publish_segments(warehouse, as_of)
