"""The command line: ``python -m brokerloom <command>``."""

from __future__ import annotations

import importlib
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from brokerloom.jobs import (
    csv_exports,
    database_loads,
    incremental,
    loads,
    maintenance,
    marketing,
)
from brokerloom.jobs.backfill import backfill as backfill_days
from brokerloom.jobs.refresh import full_refresh
from brokerloom.jobs.strict_loads import load_with_constraints
from brokerloom.operators.columns import union_by_name
from brokerloom.periods import LAUNCH_DAY, DayRange, Period
from brokerloom.plans import affiliates, depositors, warehouse_audits
from brokerloom.session import build_session
from brokerloom.sources.csv_files import write_csv
from brokerloom.sources.database import Database
from brokerloom.sources.dataset import read_staged, read_unparsed
from brokerloom.sources.warehouse import Warehouse

PASSWORD_ENV_VAR = "BROKERLOOM_DATABASE_PASSWORD"
AUDITS = {
    "row-counts": warehouse_audits.row_counts,
    "control-totals": warehouse_audits.control_totals,
    "key-violations": warehouse_audits.key_violations,
    "orphans": warehouse_audits.orphan_facts,
    "counters": warehouse_audits.user_counter_mismatches,
    "profile": warehouse_audits.column_profiles,
}

Command = Callable[[SparkSession, Namespace], DataFrame]


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from landed CSV exports, or finish a refresh that stopped."""
    warehouse = full_refresh(spark, args.landing, args.warehouse, args.first, args.last)
    return warehouse_audits.row_counts(warehouse.books())


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the facts of some days with those in the landed exports."""
    warehouse = backfill_days(
        spark, args.landing, args.warehouse, DayRange(args.first, args.last)
    )
    return warehouse_audits.row_counts(warehouse.books())


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staged daily batches that are not loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    incremental.load_batches(warehouse, read_staged(spark, args.staged))
    return incremental.read_load_log(warehouse).orderBy(
        "batch_no", "table_name", ascending=False
    )


def load_strict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load staged rows, refusing repeated fact ids and taken emails."""
    outcomes = load_with_constraints(
        Warehouse(spark, args.warehouse), read_staged(spark, args.staged)
    )
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge staged corrections into a fact table, leaving one row per id."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.merge_corrections(
        warehouse, args.table, read_unparsed(spark, args.staged, f"staged_{args.table}")
    )
    return warehouse_audits.row_counts(warehouse.books())


def segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the three segment tables."""
    published = marketing.publish_segments(Warehouse(spark, args.warehouse), args.as_of)
    return (
        published.groupBy("segment_table", "segment")
        .count()
        .orderBy("segment_table", "segment")
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make the depositor report for a period."""
    period = Period.between(args.first, args.last, args.whole_last_day)
    books = Warehouse(spark, args.warehouse).books(period.days)
    if args.top:
        rows = depositors.top_depositors(books, period, args.top)
    else:
        rows = depositors.depositor_report(books, period)
    return rows.withColumnsRenamed(depositors.REPORT_LABELS) if args.labels else rows


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the warehouse tables."""
    return AUDITS[args.check](Warehouse(spark, args.warehouse).books())


def tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every stored table with its rows and the folders that it no longer needs."""
    warehouse = Warehouse(spark, args.warehouse)
    stored = {name: warehouse.table(name) for name in warehouse.table_names()}
    listing = [
        (name, table.row_count(), " ".join(table.superseded_paths()))
        for name, table in stored.items()
    ]
    return spark.createDataFrame(
        listing, "table_name STRING, row_count BIGINT, superseded_folders STRING"
    )


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a stored table, such as segments/winners or quarantine/staged_trades."""
    return Warehouse(spark, args.warehouse).table(args.table).read()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over users, deposits and trades."""
    return Warehouse(spark, args.warehouse).books().sql(args.statement)


def affiliate_directory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the affiliate directory from its JSON pages."""
    return csv_exports.export_affiliate_directory(spark, args.pages, args.export)


def affiliate_roi(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the affiliates' monthly results from their JSON pages, and summarise them."""
    roi = csv_exports.export_affiliate_roi(
        spark, args.pages, args.export, DayRange(args.first, args.last)
    )
    monthly = affiliates.monthly_summary(roi)
    overall = affiliates.overall_summary(roi).selectExpr(
        "'total' AS month", *monthly.columns[1:]
    )
    return union_by_name([monthly, overall]).orderBy("month")


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the three tables in a relational database."""
    database = _database_from_args(args)
    database_loads.publish_to_database(
        Warehouse(spark, args.warehouse).books(), database
    )
    return warehouse_audits.row_counts(database_loads.read_database(spark, database))


def publish_staged(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add staged rows to a published database, once. Rejected rows go to the warehouse's quarantine."""
    database = _database_from_args(args)
    database_loads.load_staged(
        read_staged(spark, args.staged), database, Warehouse(spark, args.warehouse)
    )
    return warehouse_audits.row_counts(database_loads.read_database(spark, database))


def _database_from_args(args: Namespace) -> Database:
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(args.url, {name: value for name, value in login.items() if value})


def reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Empty the warehouse tables, and forget which batches were loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.recreate_tables(warehouse)
    return warehouse_audits.row_counts(warehouse.books())


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query, such as reports.daily_kpis, over a dataset folder."""
    module, _, function = args.name.partition(".")
    return getattr(importlib.import_module(f"brokerloom.queries.{module}"), function)(
        spark, args.data
    )


def build_parser() -> ArgumentParser:
    """One subcommand per command function, described by its docstring."""
    parser = ArgumentParser(
        prog="brokerloom",
        description="Load, audit, report on and segment trading data.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(UTC).replace(tzinfo=None)

    def add(command: Command, *required: str, dated: bool = False) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        if dated:
            options.add_argument(
                "--first",
                type=date.fromisoformat,
                default=LAUNCH_DAY,
                help="default: launch day",
            )
            yesterday = now.date() - timedelta(days=1)
            options.add_argument(
                "--last",
                type=date.fromisoformat,
                default=yesterday,
                help="default: yesterday",
            )
        options.add_argument(
            "--output", help="write the whole result as CSV into this new folder"
        )
        return options

    add(refresh, "landing", "warehouse", dated=True)
    add(backfill, "landing", "warehouse", dated=True)
    add(load, "staged", "warehouse")
    add(load_strict, "staged", "warehouse")
    add(merge, "staged", "warehouse").add_argument(
        "table", choices=list(loads.VERSION_PRIORITY)
    )
    add(segments, "warehouse").add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="in UTC"
    )
    options = add(report, "warehouse", dated=True)
    options.add_argument(
        "--whole-last-day",
        action="store_true",
        help="go on past 00:00:00 of the last day",
    )
    options.add_argument(
        "--top", type=int, help="list only this many of the biggest depositors"
    )
    options.add_argument(
        "--labels", action="store_true", help="use the Portuguese column labels"
    )
    add(audit, "warehouse").add_argument("check", choices=list(AUDITS))
    add(tables, "warehouse")
    add(show, "warehouse").add_argument("table")
    add(sql, "warehouse").add_argument("statement")
    add(affiliate_directory, "pages", "export")
    add(affiliate_roi, "pages", "export", dated=True)
    for options in (
        add(publish, "warehouse", "url"),
        add(publish_staged, "staged", "warehouse", "url"),
    ):
        options.add_argument(
            "--user", help=f"its password is read from {PASSWORD_ENV_VAR}"
        )
    add(reset, "warehouse")
    add(query, "data").add_argument("name")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and write its result as CSV or show its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("brokerloom").setLevel(logging.INFO)
    result = args.command(spark or build_session(), args)
    if args.output:
        write_csv(result, args.output)
    else:
        result.show(truncate=40)
