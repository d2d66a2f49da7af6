"""Deduplication, upserts and referential integrity checks between facts and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.functions.names import ColumnOrName
from brokerloom.operators.columns import conform_to_schema
from brokerloom.operators.screening import ValidationResult
from brokerloom.operators.skew import join_many_to_one


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``place``.

    Spark applies window group limits (up to 1,000) in each map task before the shuffle, so a hot key shuffles
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as lowest."""
    return top_n_per_key(df, keys, [F.desc(col) for col in order], 1).drop("place")


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``target``.

    Columns present in ``updates`` are overwritten, even with null. Other columns keep their existing values,
    or are null for new keys. Duplicate target rows are reduced to one if their key is updated.
    The target is joined only to the updated keys, so a small batch does not shuffle the table.
    """
    unchanged = target.join(updates.select(key), key, "left_anti")
    return build_upsert_rows(target, updates, key).unionByName(unchanged)


def build_upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Build the rows that ``upsert`` writes: ``updates`` with missing columns filled in from ``target``."""
    missing_cols = [name for name in target.columns if name not in updates.columns]
    if missing_cols:
        existing = target.select(key, *missing_cols).join(
            updates.select(key), key, "left_semi"
        )
        updates = updates.join(
            latest_per_key(existing, [key], [F.struct(*missing_cols)]), key, "left"
        )
    return conform_to_schema(updates, target.schema)


def filter_known_users(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` is in ``users``. Intended for aggregates, which have no hot keys."""
    return totals.join(users.select("user_id"), "user_id", "left_semi")


def reject_unknown_users(facts: ValidationResult, users: DataFrame) -> ValidationResult:
    """Reject the facts whose ``user_id`` is not in ``users`` as ``unknown_user``."""
    known_users = users.selectExpr("user_id", "true AS known").distinct()
    joined = ValidationResult(
        join_many_to_one(facts.rows, known_users, "user_id", "left")
    )
    return ValidationResult(
        joined.reject(F.isnull("known"), "unknown_user").rows.drop("known")
    )
