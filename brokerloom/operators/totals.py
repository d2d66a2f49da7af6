"""Aggregation helpers and calendar tables for filling date gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.functions.money import (
    SUBTOTAL_SCHEMA,
    subtotal_to_amount,
    or_zero,
    subtotal,
    sum_subtotals,
)
from brokerloom.functions.names import ColumnOrName, quoted
from brokerloom.functions.times import AFFILIATE_OFFSET_HOURS, to_date, format_month
from brokerloom.operators.columns import union_by_name
from brokerloom.periods import DayRange
from brokerloom.schemas import DOUBLE


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum each non-key column by ``keys``. Amounts are summed exactly, and empty sums are 0.

    A single shuffle with partial aggregation replaces a chain of outer joins. Pass a DataFrame with only
    the key columns, such as a calendar, to guarantee that those keys appear in the result.
    """
    return finalize_subtotals(subtotal_by_keys(keys, *dfs))


def subtotal_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Like ``sum_by_keys``, but return amounts as subtotals that can be re-aggregated without rounding error."""
    unioned = union_by_name(dfs)
    sum_fn_by_type = {
        DOUBLE.simpleString(): subtotal,
        SUBTOTAL_SCHEMA.simpleString(): sum_subtotals,
    }
    sum_exprs = (
        (
            sum_fn_by_type[dtype](name)
            if dtype in sum_fn_by_type
            else or_zero(F.sum(name))
        ).alias(name)
        for name, dtype in unioned.dtypes
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*sum_exprs)


def finalize_subtotals(df: DataFrame) -> DataFrame:
    """Convert every subtotal column to a double, using 0 for empty subtotals."""
    subtotal_columns = (
        name for name, dtype in df.dtypes if dtype == SUBTOTAL_SCHEMA.simpleString()
    )
    return df.withColumns(
        {name: or_zero(subtotal_to_amount(name)) for name in subtotal_columns}
    )


def rollup_by_levels(
    df: DataFrame, levels: dict[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Roll up over ``levels``, which maps grouping columns, outermost first, to their label in the ``level`` column.

    The ``total`` row is returned even if the input is empty. The measures must ignore nulls.
    """
    level_labels = F.lit([*reversed(levels.values()), "total"])
    with_placeholder = union_by_name(
        [df.withColumn("real", F.lit(True)), df.sparkSession.range(0, 1, 1, 1).select()]
    )
    totals = with_placeholder.rollup(*levels).agg(
        F.get(level_labels, F.bit_count(F.grouping_id())).alias("level"),
        F.bool_or("real").alias("real"),
        *measures,
    )
    totals = totals.filter("real OR level = 'total'").drop("real")
    return totals.selectExpr("level", "* EXCEPT (level)")


def collect_distinct_dates(
    df: DataFrame, time_column: ColumnOrName
) -> set[date | None]:
    """Collect the distinct dates to the driver. The result size is bounded by the date span, not the row count."""
    return {row[0] for row in df.select(to_date(time_column)).distinct().collect()}


def build_day_calendar(
    spark: SparkSession, date_range: DayRange, column_name: str, step: int = 1
) -> DataFrame:
    """Return every ``step``-th date of the range in a column named ``column_name``."""
    offsets = spark.range(0, date_range.length, step, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{date_range.first}', int(id)) AS {quoted(column_name)}"
    )


def build_chunk_calendar(
    spark: SparkSession, date_range: DayRange, chunk_days: int
) -> DataFrame:
    """Split a date range into consecutive, non-overlapping periods (``chunk_start``, ``chunk_end``)."""
    starts = build_day_calendar(spark, date_range, "chunk_start", chunk_days)
    return starts.withColumn(
        "chunk_end",
        F.least(F.date_add("chunk_start", chunk_days - 1), F.lit(date_range.last)),
    )


def build_affiliate_month_calendar(
    spark: SparkSession, date_range: DayRange
) -> DataFrame:
    """Return each ``month`` of the range with the period bounds used in requests to the affiliate system.

    The first period starts on the first day of its month, and the last one ends on the range's last day.
    """
    utc_offset = f"+{AFFILIATE_OFFSET_HOURS:02d}:00"
    start_date = F.add_months(
        F.lit(date_range.first.replace(day=1)), F.col("id").cast("int")
    )
    end_date = F.least(F.last_day(start_date), F.lit(date_range.last))
    return spark.range(0, len(date_range.months()), numPartitions=1).select(
        format_month(start_date).alias("month"),
        F.concat(start_date.cast("string"), F.lit(f"T00:00:00.000{utc_offset}")).alias(
            "period_start"
        ),
        F.concat(end_date.cast("string"), F.lit(f"T23:59:59.000{utc_offset}")).alias(
            "period_end"
        ),
    )
