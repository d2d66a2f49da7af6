"""Running aggregates that distribute hot keys across many tasks.

A plain window sorts all rows of a key in one task, and one trading bot can account for a third of a table.
Here, each hot key is split into consecutive range buckets of roughly equal size. Each bucket is aggregated
in its own window, then merged with the aggregate of all preceding buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.functions.money import or_zero, subtotal_parts
from brokerloom.functions.names import ColumnOrName, column
from brokerloom.operators.skew import fits_single_task
from brokerloom.session import (
    materialize_with_count,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MIN_SLICE_ROWS = 50_000
BUCKETS_PER_TASK = 4
MAX_BUCKETS = 50_000
SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` and a function that merges two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running integer sum that treats nulls as 0."""
    return RunningAggregate(
        or_zero(value), F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null until the first non-null value."""
    return RunningAggregate(column(value), F.max, F.greatest)


def running_money_sums(name: str) -> dict[str, RunningAggregate]:
    """Define running sums of a subtotal column's two parts, named ``<name>_dollars`` and ``<name>_millionths``."""
    dollars, millionths = subtotal_parts(name)
    return {
        f"{name}_dollars": running_sum(dollars),
        f"{name}_millionths": running_sum(millionths),
    }


class RangeBuckets:
    """Range bucket boundaries for a table's hot keys, estimated from a single sample.

    Boundaries affect only load balancing, never results. They can be computed on a cheap DataFrame and applied
    to a more expensive one with the same ``keys`` and ``order``, such as the same rows after an aggregation.

    Rows that tie in ``order`` stay in the same bucket. ``has_large_tie`` indicates that a group of tied rows
    exceeds the bucket size and should be pre-aggregated.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = keys, order
        fraction = min(SAMPLES_PER_SLICE / MIN_SLICE_ROWS, 1.0)
        sort_keys = rows.select(
            F.struct(*keys).alias("_key"), F.struct(*order).alias("position")
        )
        sample = sort_keys.sample(fraction, seed=0)
        if not fits_single_task(rows):
            # Sample at the highest rate that could be needed to estimate table size, then downsample to a fixed size.
            sample, sample_size = materialize_with_count(sample)
            target_size = SAMPLES_PER_SLICE * min(
                BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
                MAX_BUCKETS,
            )
            sample = sample.sample(target_size / max(sample_size, target_size), seed=1)
        self._cuts, (self._most_cuts, self.has_large_tie) = materialize_with_metrics(
            self._cuts_in(sample),
            "coalesce(max(size(_cuts)), 0)",
            "count_if(size(array_distinct(_cuts)) < size(_cuts)) > 0",
        )

    def with_running(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add running aggregates per key, in ascending order up to and including the current row.

        Tied rows get the same result, and null keys are treated like any other key.
        """
        if not self._most_cuts:
            return self._windowed(rows, self._keys, measures)
        bucket_keys = [*self._keys, "_slice"]
        shuffled = self._with_slice(rows).repartition(*bucket_keys)
        # The generator blocks column pruning and filter pushdown, so both branches below reuse the same shuffle.
        bucketed = shuffled.select(
            *bucket_keys,
            F.inline(F.array(F.struct(*shuffled.drop(*bucket_keys).columns))),
        )
        partials = self._windowed(
            bucketed.drop("_key", "_is_cut"), bucket_keys, measures
        )
        # Safe to broadcast: one row per bucket of a split key, so at most about 2 * MAX_BUCKETS rows.
        prefix_aggs = F.broadcast(self._carried(bucketed.filter("_is_cut"), measures))
        joined = partials.withColumn("_key", F.struct(*self._keys)).join(
            prefix_aggs, ["_key", "_slice"], "left"
        )
        merged = {
            name: m.merge(F.col(name), F.col("_carried")[name])
            for name, m in measures.items()
        }
        return joined.withColumns(merged).select(*rows.columns, *measures)

    @staticmethod
    def _cuts_in(sample: DataFrame) -> DataFrame:
        """Return each hot key with the sorted boundaries at which its buckets start."""
        row_number = F.row_number().over(Window.partitionBy("_key").orderBy("position"))
        boundaries = sample.withColumn(
            "is_start", row_number % SAMPLES_PER_SLICE == 0
        ).filter("is_start")
        return boundaries.groupBy("_key").agg(
            F.sort_array(F.collect_list("position")).alias("_cuts")
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign buckets by counting boundaries at or before each row, via binary search unrolled into projections."""
        sort_key = F.struct(*self._order)
        bucket_index = F.col("_slice")
        # Safe to broadcast: the fixed sample size yields at most about MAX_BUCKETS boundaries.
        bucketed = rows.withColumn("_key", F.struct(*self._keys)).join(
            F.broadcast(self._cuts), "_key", "left"
        )
        bucketed = bucketed.withColumns(
            {"_is_cut": F.isnotnull("_cuts"), "_slice": F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            reached_boundary = F.get("_cuts", bucket_index + (2**bit - 1)) <= sort_key
            bucketed = bucketed.withColumn(
                "_slice", bucket_index + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return bucketed.drop("_cuts")

    def _windowed(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        measures: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {name: m.aggregate(m.value).over(window) for name, m in measures.items()}
        )

    def _carried(
        self, bucketed: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each bucket, compute the aggregates over all preceding buckets of the same key."""
        grouped = bucketed.groupBy(*self._keys, "_key", "_slice")
        totals = grouped.agg(
            *(m.aggregate(m.value).alias(name) for name, m in measures.items())
        )
        preceding = (
            Window.partitionBy("_key")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = F.struct(
            *(
                m.aggregate(name).over(preceding).alias(name)
                for name, m in measures.items()
            )
        )
        return totals.select("_key", "_slice", prefix_aggs.alias("_carried"))
