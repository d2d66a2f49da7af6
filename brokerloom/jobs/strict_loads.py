"""Load with uniqueness constraints: a fact id is never inserted twice, and a customer cannot use another's email.

Existing violations are left in place. Every rejected row goes to ``quarantine/staged_<table>`` with its reason,
so replaying a batch, even as a new load, never double-counts any amounts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.jobs.loads import Batch, screen, store_batch
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.merging import reject_unknown_users
from brokerloom.operators.screening import ValidationResult
from brokerloom.operators.skew import join_many_to_one
from brokerloom.plans.warehouse_audits import count_rows_per_batch_id
from brokerloom.schemas import ARRIVAL_ORDER, ENTITIES
from brokerloom.session import run_concurrently, materialize, materialize_with_count
from brokerloom.sources.warehouse import Warehouse


def load_with_constraints(warehouse: Warehouse, staged: BrokerTables) -> DataFrame:
    """Upsert the staged customers and append the staged facts, rejecting rows that violate a key constraint.

    Returns ``table_name``, ``row_id``, ``record_id``, ``outcome`` and ``stored_rows`` for every staged row. The
    outcome is ``loaded`` or the rejection reason, and ``stored_rows`` is the row count for its id after the load.
    """
    user_outcomes = _load_table(warehouse, "users", staged.users)
    fact_loaders = (
        partial(_load_table, warehouse, name, staged.by_name()[name])
        for name in ("deposits", "trades")
    )
    return union_by_name(
        [user_outcomes, *run_concurrently(warehouse.spark, *fact_loaders)]
    )


def _load_table(warehouse: Warehouse, name: str, staged: DataFrame) -> DataFrame:
    table = warehouse.table(name)
    key = ENTITIES[name].key
    validated = screen(name, staged)
    if name == "trades":
        validated = reject_unknown_users(validated, warehouse.table("users").read())
    validated = ValidationResult(materialize(validated.rows))
    if name == "users":
        validated = _validate_users(validated, table.read())
    else:
        validated = _reject_unique_violations(
            validated, F.col(key), table.read().select(key), "duplicate_key"
        )
    rows, row_count = materialize_with_count(validated.without_spare_raw().rows)
    store_batch(warehouse, Batch(name, ValidationResult(rows), row_count))

    outcomes = rows.selectExpr("row_id", key, "coalesce(reason, 'loaded') AS outcome")
    return join_many_to_one(
        outcomes, count_rows_per_batch_id(table.read(), rows, key), key, "left"
    ).selectExpr(
        f"'{name}' AS table_name",
        "row_id",
        f"{key} AS record_id",
        "outcome",
        "coalesce(row_count, 0) AS stored_rows",
    )


def _validate_users(validated: ValidationResult, users: DataFrame) -> ValidationResult:
    """Keep each customer's latest record, unless its email is new for that customer and already in use."""
    latest_arrivals = (
        validated.accepted()
        .groupBy("user_id")
        .agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("_newest"))
    )
    current_emails = (
        users.join(latest_arrivals, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.max(F.lower("email")).alias("_own"))
    )
    rows = join_many_to_one(
        validated.rows,
        latest_arrivals.join(current_emails, "user_id", "left"),
        "user_id",
        "left",
    )
    deduplicated = ValidationResult(materialize(rows)).reject(
        F.struct(*ARRIVAL_ORDER) < F.col("_newest"), "superseded"
    )
    email = F.lower("email")
    new_email = F.when((email != "") & ~email.eqNullSafe(F.col("_own")), email)
    result = _reject_unique_violations(
        deduplicated, new_email, users.select(email), "duplicate_email"
    )
    return ValidationResult(result.rows.drop("_newest", "_own"))


def _reject_unique_violations(
    validated: ValidationResult,
    unique_key: Column,
    existing_keys: DataFrame,
    reason: str,
) -> ValidationResult:
    """Reject accepted rows whose non-null ``unique_key`` is in ``existing_keys`` or in an earlier accepted row."""
    rows = validated.rows.withColumns(
        {"_claim": unique_key, "_arrival": F.struct(*ARRIVAL_ORDER)}
    )
    staged_keys = rows.filter("reason IS NULL AND _claim IS NOT NULL").select(
        "_claim", "_arrival"
    )
    conflicting_keys = existing_keys.toDF("_claim").join(
        staged_keys.select("_claim").distinct(), "_claim", "left_semi"
    )
    # Existing keys have a null _arrival, which makes _first null and rejects every staged row with that key.
    first_arrival = F.expr(
        "IF(count(_arrival) = count(*), min(_arrival), NULL) AS _first"
    )
    joined = join_many_to_one(
        rows,
        union_by_name([staged_keys, conflicting_keys])
        .groupBy("_claim")
        .agg(first_arrival),
        "_claim",
        "left",
    )
    result = ValidationResult(joined).reject(
        F.expr("_claim IS NOT NULL AND NOT _arrival <=> _first"), reason
    )
    return ValidationResult(result.rows.drop("_claim", "_arrival", "_first"))
