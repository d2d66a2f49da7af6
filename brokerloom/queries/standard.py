"""Default dates and scratch storage helpers for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from brokerloom.periods import LAUNCH_DAY, DayRange, Period
from brokerloom.session import run_concurrently, work_folder
from brokerloom.sources.database import Database
from brokerloom.sources.dataset import table_path
from brokerloom.sources.table import Table
from brokerloom.sources.warehouse import Warehouse

HISTORY_END_DAY = date(2025, 5, 31)
HISTORY_RANGE = DayRange(LAUNCH_DAY, HISTORY_END_DAY)
# Snapshots are taken at the midnight that ends each day in ``HISTORY_RANGE``.
SNAPSHOT_DAYS = DayRange(date(2024, 8, 2), date(2025, 6, 1))
AFFILIATE_MONTHS = DayRange(date(2024, 10, 1), HISTORY_END_DAY)
REPORT_PERIOD = Period.between(date(2025, 3, 26), date(2025, 5, 26))
AS_OF = datetime(2025, 5, 31)
# Midnight after the last staged batch.
AS_OF_AFTER_LOADS = datetime(2025, 6, 11)
BACKFILL_DAYS = DayRange(date(2025, 1, 1), date(2025, 3, 31))

DATABASE_URL_SETTING = "spark.brokerloom.database.url"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new directory on shared storage."""
    return Warehouse(spark, work_folder(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse seeded with the named tables from the dataset."""
    warehouse = create_empty_warehouse(spark)
    run_concurrently(
        spark,
        *(
            partial(warehouse.table(name).start_from, table_path(data_dir, name))
            for name in names
        ),
    )
    return warehouse


def get_scratch_database(spark: SparkSession) -> Database:
    """Return the database configured by ``DATABASE_URL_SETTING``. Queries may overwrite its tables.

    If unset, create an embedded Derby database. This requires local mode, as remote executors cannot reach it.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return Database(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"On a cluster, set {DATABASE_URL_SETTING} to a database that the executors can reach"
        )
    database_dir = urlparse(work_folder(spark, "database")).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{database_dir}.log")
    spark._jvm.System.setProperty("derby.system.durability", "test")
    return Database(f"jdbc:derby:{database_dir};create=true")


def stored(table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``rows`` and read it back."""
    table.replace(rows)
    return table.read()
