"""Skew mitigation: balance tasks when a few keys or file blocks hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.session import materialize_with_count, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 10_000
MAX_BROADCAST_IDS = 5_000_000
MIN_TASK_BYTES = 128 * 1024
FULL_TASK_BYTES = 128 * 1024 * 1024


def broadcast_if_within_limit(rows: DataFrame, count: int, limit: int) -> DataFrame:
    """Add a broadcast hint if the row count is within ``limit``. Otherwise, Spark plans the join as usual."""
    return F.broadcast(rows) if count <= limit else rows


def join_many_to_one(
    many_df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per join key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Rows with a hot key are salted by source partition ID, and the matching lookup row is replicated for each
    salt. The sampling that detects hot keys affects only the join strategy, never the result. Adaptive query
    execution is not a substitute, because it cannot split a skewed join whose other side is an aggregate.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if _is_auto_broadcastable(lookup_df):
        return many_df.join(lookup_df, join_keys, how)
    hot_keys, hot_key_count = materialize_with_count(find_hot_keys(many_df, key))
    if not hot_key_count:
        return many_df.join(lookup_df, join_keys, how)

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined = rows.join(F.broadcast(hot_keys), hot_key_join_condition(key), "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop(*hot_keys.columns)

    left = add_salt(many_df, "spark_partition_id() % coalesce(_salts, 1)")
    right = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return each ``_hot_key`` with an estimated ``HOT_KEY_ROWS`` rows or more, and its salt count in ``_salts``.

    Keys are sorted by descending frequency and capped at the number of shuffle partitions, since any further key
    holds less than one partition's share of the rows.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    threshold = HOT_KEY_ROWS * SAMPLE_FRACTION
    sample_counts = (
        rows.select(_key_column(key).alias("_hot_key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
    )
    top_keys = (
        sample_counts.filter(F.col("count") >= threshold)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    num_salts = F.least(F.ceil(F.col("count") / threshold), F.lit(num_partitions)).cast(
        "int"
    )
    return top_keys.select("_hot_key", num_salts.alias("_salts"))


def hot_key_join_condition(key: str | Sequence[str]) -> Column:
    """Return the null-safe condition for joining to the output of ``find_hot_keys``."""
    return _key_column(key).eqNullSafe(F.col("_hot_key"))


def _key_column(key: str | Sequence[str]) -> Column:
    return F.col(key) if isinstance(key, str) else F.struct(*key)


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition to parallelize expensive parsing when the input is too small for the scan to use all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    num_partitions = min(size_bytes // MIN_TASK_BYTES, num_cores)
    return (
        rows.repartition(num_partitions, unique_key)
        if num_partitions > 1 and size_bytes < num_cores * FULL_TASK_BYTES
        else rows
    )


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate fits in one task. Use it to pick a plan; results must not depend on it."""
    return _estimate_size_bytes(rows) <= FULL_TASK_BYTES


def _is_auto_broadcastable(rows: DataFrame) -> bool:
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
