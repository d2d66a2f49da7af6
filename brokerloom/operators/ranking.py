"""Global row numbers and ranks that avoid the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.names import ColumnOrName
from brokerloom.operators.skew import join_many_to_one
from brokerloom.session import materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
PARTITION_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort ``df`` and prepend a 1-based row number column. The result preserves the sort order."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", PARTITION_OFFSET_BITS).cast("int")
    # Collects only one count per partition, regardless of table size.
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    offset = F.col("_id").bitwiseAND(2**PARTITION_OFFSET_BITS - 1)
    return sorted_df.select((partition_start + offset).alias(output_col), "*").drop(
        "_id"
    )


def with_rank(df: DataFrame, score_col: str, key: str, output_col: str) -> DataFrame:
    """Rank by non-null ``score_col``, descending. Ties share a rank; the unique ``key`` spreads them across tasks."""
    numbered = with_row_number(df, [F.desc(score_col), key], "_number")
    ranks = numbered.groupBy(score_col).agg(F.min("_number").alias(output_col))
    return join_many_to_one(numbered, ranks, score_col).select(*df.columns, output_col)
