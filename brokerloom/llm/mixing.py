"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. An entry's virtual finish time is its source's
cumulative word count, including that entry, divided by the source's weight. When entries are sorted by finish time,
every prefix contains the sources in proportion to their weights, so the mix can simply be truncated at the budget.
Once a source exhausts its epochs, its remaining share is redistributed among the other sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.llm.corpus import (
    KEY_COLUMNS,
    WORD,
    with_row_key,
    join_lookup_table,
    deduplicate_by_key,
    row_key,
    store,
)
from brokerloom.operators.ranking import with_row_number
from brokerloom.operators.skew import join_many_to_one
from brokerloom.session import get_shuffle_partitions
from brokerloom.sources.scratch import ScratchSpace

COPIES_AT_ONCE = 2**12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


class MixResult(NamedTuple):
    """The result of ``mix_sources``."""

    shares: DataFrame  # per input row: doc_id, size, source_size, target, taken, source and copies
    documents: DataFrame  # input rows in mix order, repeated once for each time they are sampled


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source; unlisted sources are excluded."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for pair in weights.items()
            if pair[0] is not None
            for item in pair
        )
    )
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(weight_map, F.col("source"))
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(
            sources_df, [F.asc_nulls_last("source")], "number"
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), weight_index)
        ).drop("number")

    return assign_weights


def mix_sources(
    docs_df: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents so that each ``source`` contributes words in proportion to its weight.

    The budget is ``budget_share`` of the total word count and is never exceeded. A source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed among the other sources by weight. Each document
    is sampled at most ``max_epochs`` times, and sample counts within a source differ by at most one. The result is
    deterministic for a given seed, regardless of partitioning.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and is never
    sampled. Duplicate rows are treated as separate documents and shuffled independently. ``doc_id`` may be null.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    non_text_columns = F.struct("*").dropFields("text").cast("string")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    numbered_df = _number_copies(
        docs_df.select(*row_key(non_text_columns), "doc_id", "source", word_count)
    )
    doc_sizes_df = store(
        numbered_df.withColumn("row_no", F.monotonically_increasing_id())
    )

    with ScratchSpace(docs_df.sparkSession) as scratch:
        weighted_df = weighting(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources_df = store(
            weighted_df.withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
        # Wrap the source in a struct to make the join null-safe.
        null_safe_key = {"boxed": F.struct("source")}
        targets_df = (
            _with_source_targets(sources_df, budget, max_epochs)
            .withColumns(null_safe_key)
            .drop("source")
        )
        doc_sizes_df = join_lookup_table(
            doc_sizes_df.withColumns(null_safe_key), targets_df, "boxed"
        )
        queue_df = _build_fair_queue(
            doc_sizes_df.filter("size > 0 AND weight > 0"), max_epochs, seed, scratch
        )
        selected_df = _take_within_budget(store(queue_df, scratch), budget)

    copy_counts_df = selected_df.groupBy("row_no").agg(F.count("*").alias("copies"))
    shares_df = doc_sizes_df.join(copy_counts_df, "row_no", "left").fillna(
        {"copies": 0}
    )
    mixed_df = join_many_to_one(
        selected_df,
        deduplicate_by_key(with_row_key(docs_df, non_text_columns), doc_sizes_df),
        KEY_COLUMNS,
    )
    # Derive partition ids from the cumulative word count to avoid sampling the texts for range partitioning.
    n_partitions = get_shuffle_partitions(docs_df.sparkSession)
    partitioned_df = mixed_df.repartitionById(
        n_partitions, F.floor(F.col("served") / (budget + 1) * n_partitions).cast("int")
    )
    return MixResult(
        shares_df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        ),
        partitioned_df.sortWithinPartitions("served").select("row.*"),
    )


def _number_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy_no`` to distinguish duplicate rows, counting them map-side and re-expanding in bounded batches."""
    counts_df = rows.groupBy(rows.columns).agg((F.count("*") - 1).alias("last"))
    batches_df = counts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(COPIES_AT_ONCE)))
    )
    copy_numbers = F.sequence(
        "first", F.least("last", F.col("first") + COPIES_AT_ONCE - 1)
    )
    return batches_df.repartition(*KEY_COLUMNS, "first").select(
        *rows.columns, F.explode(copy_numbers).alias("copy_no")
    )


def _with_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the budget left."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        totals_df = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = totals_df.first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _running_total(
    partition_by: Sequence[str], order: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window)


def _build_fair_queue(
    doc_sizes_df: DataFrame, max_epochs: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one entry per document and epoch, with its virtual ``finish`` time.

    Each source's queue is sliced by ranges of the random sort key (``ticket``). The running total is computed per
    slice and offset by the total of the preceding slices, so no task has to hold an entire source.
    """
    slice_bits = get_shuffle_partitions(doc_sizes_df.sparkSession).bit_length()
    entries_df = (
        doc_sizes_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
        )
        .withColumn("ticket", F.xxhash64(F.lit(seed), "epoch", *KEY_COLUMNS, "copy_no"))
        .withColumn(
            "slice",
            F.struct(
                "source",
                "epoch",
                F.shiftright("ticket", 64 - slice_bits).alias("range"),
            ),
        )
    )
    slice_sizes_df = entries_df.groupBy("slice").agg(F.sum("size").alias("size"))
    slice_offset = _running_total(["slice.source"], ["slice"]) - F.col("size")
    with_offsets_df = entries_df.join(
        store(slice_sizes_df.select("slice", slice_offset.alias("before")), scratch),
        "slice",
    )
    cumulative_words = F.col("before") + _running_total(
        ["slice"], ["ticket", *KEY_COLUMNS, "copy_no"]
    )
    return with_offsets_df.select(
        *KEY_COLUMNS,
        "row_no",
        "source",
        "size",
        (cumulative_words / F.col("weight")).alias("finish"),
    )


def _take_within_budget(queue_df: DataFrame, budget: float) -> DataFrame:
    """Order entries by finish time and keep those whose cumulative word count (``served``) is within the budget."""
    order = ["finish", F.asc_nulls_last("source")]
    partitioned_df = store(
        queue_df.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    # One row per range partition, regardless of the number of entries.
    partition_sizes_df = partitioned_df.groupBy("part").agg(F.sum("size").alias("size"))
    offsets_df = partition_sizes_df.select(
        "part", (_running_total([], ["part"]) - F.col("size")).alias("before")
    )
    candidates_df = partitioned_df.join(
        F.broadcast(offsets_df.filter(F.col("before") < budget)), "part"
    )
    cumulative_df = candidates_df.withColumn(
        "served", F.col("before") + _running_total(["part"], order)
    )
    return cumulative_df.filter(F.col("served") <= budget).select(
        *KEY_COLUMNS, "row_no", "served"
    )
