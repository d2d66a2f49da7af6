"""Data quality checks for warehouse tables and staged batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerloom.jobs.loads import newest_users, screen
from brokerloom.plans import warehouse_audits
from brokerloom.queries.standard import create_empty_warehouse, stored
from brokerloom.session import materialize
from brokerloom.sources.dataset import (
    read_warehouse_tables,
    read_staged,
    read_table,
    read_unparsed,
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three warehouse tables."""
    return warehouse_audits.row_counts(read_warehouse_tables(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, duplicate emails and fact rows with a null user id."""
    return warehouse_audits.key_violations(read_warehouse_tables(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ids that have cash transactions or trades but no customer record."""
    return warehouse_audits.orphan_facts(read_warehouse_tables(spark, data_dir))


def user_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose counters do not match their cash transactions and trades."""
    return warehouse_audits.user_counter_mismatches(
        read_warehouse_tables(spark, data_dir)
    )


def staged_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the staged values that fail to parse."""
    errors = warehouse_audits.staged_value_errors(read_staged(spark, data_dir))
    return stored(create_empty_warehouse(spark).quarantine("staged_values"), errors)


def staged_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the user upsert: new users, changed columns and email conflicts."""
    users = read_table(spark, data_dir, "users")
    staged = read_unparsed(spark, data_dir, "staged_users")
    changes = materialize(newest_users(screen("users", staged).accepted()))
    return warehouse_audits.preview_upsert(users, changes)
