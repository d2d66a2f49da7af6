"""DataFrame helpers shared by the operators: table reads, tokenization, folds, row keys and materialization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerloom.operators.skew import (
    broadcast_if_within_limit,
    find_hot_keys,
    hot_key_join_condition,
    fits_single_task,
    join_many_to_one,
)
from brokerloom.session import materialize_with_count, setting, work_folder
from brokerloom.sources.dataset import table_path
from brokerloom.sources.scratch import ScratchSpace

WORD = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["key_id", "key_hash"]
MAX_BROADCAST_ROWS = 500_000
# Maximum tasks per stage. Beyond this, a task processes several groups sequentially.
MAX_TASKS = 2**16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a dataset directory."""
    return spark.read.parquet(table_path(data_dir, name))


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. A null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key(*extra_cols: Column) -> list[Column]:
    """Build the ``KEY_COLUMNS``, which identify documents even when ``doc_id`` is null or duplicated.

    Only rows with the same id, text and ``extra_cols`` values share a key. Copies of a text under different ids
    do not, so they never skew a join on the key.
    """
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64(
        doc_id.isNull(), F.col("text").isNull(), "text", *extra_cols
    )
    return [
        F.coalesce(doc_id, F.lit(0)).alias(KEY_COLUMNS[0]),
        content_hash.alias(KEY_COLUMNS[1]),
    ]


def with_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add ``KEY_COLUMNS`` and nest the input in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(*row_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_by_key(
    keyed_rows: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Deterministically keep one row per key from the output of ``with_row_key``.

    Rows with hot keys are partially deduplicated before the shuffle. Pass ``keys``, a narrow table with the
    ``KEY_COLUMNS`` of every row, to detect hot keys without scanning the texts.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )

    def keep_first_per_key(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", row_number).filter("place = 1").drop("place")

    if not fits_single_task(keyed_rows):
        hot_keys, n_hot_keys = materialize_with_count(
            find_hot_keys(keyed_rows if keys is None else keys, KEY_COLUMNS)
        )
        if n_hot_keys:
            hot_rows, other_rows = (
                keyed_rows.join(
                    F.broadcast(hot_keys), hot_key_join_condition(KEY_COLUMNS), how
                )
                for how in ("left_semi", "left_anti")
            )
            keyed_rows = other_rows.unionByName(keep_first_per_key(hot_rows))
    # Without the explicit repartition, Spark partially deduplicates all rows before the shuffle, sorting every text twice.
    return keep_first_per_key(keyed_rows.repartition(*KEY_COLUMNS))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Used directly in a lambda, it is evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def store(rows: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table on shared storage and clean up the upstream shuffle files.

    The table is deleted along with ``scratch``. Without ``scratch`` it stays in the application's checkpoint
    directory, which is required if a lazy result reads it.
    """
    spark = rows.sparkSession
    path = scratch.new_path() if scratch else work_folder(spark, "table")
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes within a ``with`` block, since the JVM and Python both copy each batch."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it is within ``MAX_BROADCAST_ROWS``. Otherwise the join shuffles."""
    return broadcast_if_within_limit(df, df.count(), MAX_BROADCAST_ROWS)


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Join to a narrow, materialized table with one row per key, using a broadcast join if small, else a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key)
    return join_many_to_one(rows, lookup, key)
