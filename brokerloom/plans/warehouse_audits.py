"""Warehouse data quality checks, including constraints Parquet does not enforce, and load previews."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import CENT, exact_subtract, exact_sum
from brokerloom.functions.movements import deposited, is_deposit, withdrawn
from brokerloom.functions.times import to_date
from brokerloom.operators.cleaning import find_parse_errors
from brokerloom.operators.columns import fill_null_strings, union_by_name
from brokerloom.operators.merging import upsert
from brokerloom.operators.profile import column_profile
from brokerloom.operators.skew import (
    MAX_BROADCAST_IDS,
    broadcast_if_within_limit,
    join_many_to_one,
)
from brokerloom.operators.totals import sum_by_keys
from brokerloom.schemas import ENTITIES
from brokerloom.session import materialize_with_count

# The amount that reports omit when a fact row has no matching customer.
ORPHAN_AMOUNT_COLUMNS = {"deposits": "transaction_amount", "trades": "total_investment"}
CONTROL_TEXT_COLUMNS = {
    "users": "email",
    "deposits": "paysystem",
    "trades": "close_reason",
}
USER_COUNTERS = ("deposits_count", "deposits", "withdrawals", "pnl")


def _run_check_per_table(
    tables: BrokerTables,
    check: Callable[[str, DataFrame], DataFrame],
    table_names: Iterable[str] = ENTITIES,
) -> DataFrame:
    results = {name: check(name, tables.by_name()[name]) for name in table_names}
    return union_by_name(
        rows.selectExpr(f"'{name}' AS table_name", "*")
        for name, rows in results.items()
    )


def row_counts(tables: BrokerTables) -> DataFrame:
    """Count the rows in each table."""
    return _run_check_per_table(
        tables, lambda _, rows: rows.selectExpr("count(*) AS row_count")
    )


def describe_table_columns(tables: BrokerTables) -> DataFrame:
    """List each table's columns with their ordinal position, data type and the table's row count."""

    def describe_table(_: str, rows: DataFrame) -> DataFrame:
        fields = enumerate(rows.schema, start=1)
        stack_args = ", ".join(
            f"'{field.name}', {ordinal}, '{field.dataType.simpleString()}'"
            for ordinal, field in fields
        )
        stack_expr = f"stack({len(rows.columns)}, {stack_args}) AS (column_name, ordinal, data_type)"
        return rows.selectExpr("count(*) AS row_count").selectExpr(
            stack_expr, "row_count"
        )

    return _run_check_per_table(tables, describe_table)


def column_profiles(tables: BrokerTables) -> DataFrame:
    """Run ``column_profile`` on each table."""
    return _run_check_per_table(tables, lambda _, rows: column_profile(rows))


def control_totals(tables: BrokerTables) -> DataFrame:
    """Compute row count, distinct id count and control amount per table and day, for source reconciliation."""

    def aggregate_by_day(name: str, rows: DataFrame) -> DataFrame:
        entity = ENTITIES[name]
        return rows.groupBy(to_date(entity.time).alias("event_date")).agg(
            F.count("*").alias("row_count"),
            F.countDistinct(entity.key).alias("id_count"),
            exact_sum(entity.control_amount).alias("amount_sum"),
        )

    return _run_check_per_table(tables, aggregate_by_day)


def control_rows(
    tables: BrokerTables, table_names: Iterable[str] = ENTITIES
) -> DataFrame:
    """Select each stored row's id, user id, timestamp and control amount, to compare two loads row by row."""
    return _run_check_per_table(tables, _select_control_columns, table_names)


def detailed_control_rows(tables: BrokerTables) -> DataFrame:
    """Return ``control_rows`` plus a ``detail`` string and per-row ``null_count``, to detect text altered by a copy."""

    def select_with_details(name: str, rows: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in rows.columns
        )
        return _select_control_columns(
            name,
            rows,
            f"{CONTROL_TEXT_COLUMNS[name]} AS detail",
            f"{null_count_expr} AS null_count",
        )

    return _run_check_per_table(tables, select_with_details)


def _select_control_columns(name: str, rows: DataFrame, *extra_exprs: str) -> DataFrame:
    entity = ENTITIES[name]
    base_exprs = (
        f"{entity.key} AS record_id",
        "user_id",
        f"{entity.time} AS event_time",
    )
    return rows.selectExpr(
        *base_exprs, f"{entity.control_amount} AS amount", *extra_exprs
    )


def staged_value_errors(staged: BrokerTables) -> DataFrame:
    """Return the staged values that fail to parse, and whether each rejects its row or is just set to null."""
    errors = _run_check_per_table(
        staged, lambda name, rows: find_parse_errors(name, rows, "row_id")
    )
    return errors.withColumn("table_name", F.concat(F.lit("staged_"), "table_name"))


def find_duplicate_emails(users: DataFrame) -> DataFrame:
    """Return the lowercased emails that occur more than once. Empty strings are counted; nulls are ignored."""
    by_email = users.filter("email IS NOT NULL").groupBy(
        F.lower("email").alias("email")
    )
    return by_email.agg(F.count("*").alias("row_count")).filter("row_count > 1")


def count_rows_per_batch_id(
    target: DataFrame, batch: DataFrame, key_col: str
) -> DataFrame:
    """Count the target rows for each batch id present in the target. Other rows are filtered out before counting."""
    batch_ids, id_count = materialize_with_count(batch.select(key_col).distinct())
    matched = target.select(key_col).join(
        broadcast_if_within_limit(batch_ids, id_count, MAX_BROADCAST_IDS),
        key_col,
        "left_semi",
    )
    return matched.groupBy(key_col).agg(F.count("*").alias("row_count"))


def find_duplicate_ids(target: DataFrame, batch: DataFrame, key_col: str) -> DataFrame:
    """Return the ids from an appended batch that are now duplicated in the target table."""
    return count_rows_per_batch_id(target, batch, key_col).filter("row_count > 1")


def key_violations(tables: BrokerTables) -> DataFrame:
    """Find constraint violations: duplicate keys, duplicate emails and fact rows with a null user id."""

    def find_violations(name: str, rows: DataFrame) -> DataFrame:
        key_counts = rows.groupBy(F.col(ENTITIES[name].key).alias("id")).agg(
            F.count("*").alias("copies"),
            F.expr("count_if(user_id IS NULL) AS ownerless"),
        )
        violations = key_counts.filter("copies > 1 OR ownerless > 0").selectExpr(
            "string(id) AS key_value",
            """stack(2, 'duplicate_key', IF(copies > 1, copies, 0),
                        'null_user_id', ownerless) AS (violation, row_count)""",
        )
        return violations.filter("row_count > 0").select(
            "violation", "key_value", "row_count"
        )

    duplicate_emails = find_duplicate_emails(tables.users).selectExpr(
        "'users'", "'duplicate_email'", "email", "row_count"
    )
    return _run_check_per_table(tables, find_violations).union(duplicate_emails)


def orphan_facts(tables: BrokerTables) -> DataFrame:
    """Return the user ids, including null, that have fact rows but no customer record."""

    def aggregate_by_user(name: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            F.count("*").alias("row_count"),
            F.min(ENTITIES[name].time).alias("first_time"),
            F.max(ENTITIES[name].time).alias("last_time"),
            exact_sum(ORPHAN_AMOUNT_COLUMNS[name]).alias("amount_sum"),
        )

    totals = _run_check_per_table(tables, aggregate_by_user, ORPHAN_AMOUNT_COLUMNS)
    return totals.join(tables.users, "user_id", "left_anti").select(*totals.columns)


def user_counter_mismatches(tables: BrokerTables) -> DataFrame:
    """Find the counters in ``users`` that are null or differ from the fact table totals by a cent or more."""
    transactions = tables.deposits.select(
        "user_id",
        is_deposit().cast("int").alias("deposits_count"),
        deposited().alias("deposits"),
        withdrawn().alias("withdrawals"),
    )
    fact_totals = sum_by_keys(
        ["user_id"],
        transactions,
        tables.trades.selectExpr("user_id", "net_pnl_real AS pnl"),
    )
    fact_totals = fact_totals.select("user_id", F.struct(*USER_COUNTERS).alias("facts"))
    stack_args = ", ".join(
        f"'{name}', double({name}), coalesce(facts.{name}, 0D)"
        for name in USER_COUNTERS
    )
    comparison = tables.users.join(fact_totals, "user_id", "left").selectExpr(
        "user_id",
        f"stack({len(USER_COUNTERS)}, {stack_args}) AS (measure, reported, computed)",
    )
    comparison = comparison.withColumn(
        "difference", exact_subtract("reported", "computed")
    )
    return comparison.filter(f"reported IS NULL OR abs(difference) >= {CENT}")


def preview_upsert(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview the inserts, updates and email conflicts from upserting ``changes`` (one row per customer)."""
    compare_cols = [
        name for name in users.columns if name != "user_id" and name in changes.columns
    ]
    existing = fill_null_strings(users).selectExpr(
        "user_id", f"struct({', '.join(compare_cols)}) AS before"
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in compare_cols
    )
    joined = fill_null_strings(changes).join(existing, "user_id", "left")
    preview = joined.selectExpr(
        "user_id",
        "lower(email) AS email",
        f"IF(before IS NULL, '', concat_ws(',', {diff_exprs})) AS changed_columns",
        """CASE WHEN before IS NULL THEN 'insert' WHEN changed_columns != '' THEN 'update'
                ELSE 'unchanged' END AS change_type""",
    )
    upserted_emails = upsert(
        users.select("user_id", "email"), changes.select("user_id", "email"), "user_id"
    )
    duplicate_emails = find_duplicate_emails(upserted_emails.filter("email != ''"))
    return join_many_to_one(preview, duplicate_emails, "email", "left").selectExpr(
        "user_id",
        "change_type",
        "changed_columns",
        "row_count IS NOT NULL AS email_clash",
    )
