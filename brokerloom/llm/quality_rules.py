"""Quality filters using only built-in SQL functions: text statistics and a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets (Xie et al., "Data selection for language models
via importance resampling", 2023). One multinomial over the buckets is fitted on trusted documents and another on the
raw corpus. A document's score is the mean log ratio of the two over its n-grams. Both are fitted on deduplicated
texts, because heavily duplicated documents would otherwise dominate the raw distribution.
"""

from __future__ import annotations

import math
from operator import sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.corpus import (
    MAX_BROADCAST_ROWS,
    WORD,
    evaluate_once,
    store,
    extract_words,
)
from brokerloom.sources.scratch import ScratchSpace

NUM_BUCKETS = 2**15
PRIOR_COUNT = 10
NUM_FOLDS = 5
FLOOR_QUANTILE = 0.02
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class LikelihoodRatioModel(NamedTuple):
    """Parameters fitted from the trusted and raw multinomials. All logarithms are natural."""

    log_ratios: list[float]  # log(trusted probability / raw probability) per bucket
    trusted_floor: float  # FLOOR_QUANTILE quantile of the trusted texts' scores
    trusted_spread: float  # standard deviation of the log ratio of a trusted n-gram


def fit_likelihood_ratio(
    docs: DataFrame, trusted: Column, buckets: int = NUM_BUCKETS
) -> LikelihoodRatioModel:
    """Fit n-gram log ratios of ``trusted`` texts against all distinct texts, and calibrate the score floor.

    A text is trusted if any of its duplicates is. In-sample scores would be too high, so the trusted texts are split
    into ``NUM_FOLDS`` folds and scored out of fold. Texts shorter than ``MIN_WORDS`` are always filtered out and do
    not affect the floor. If no trusted text is long enough, the model rejects nothing.
    """
    fold = F.when(
        F.col("trusted"), F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int")
    )
    bucket_ids = _ngram_buckets(extract_words(F.col("text")), buckets)
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = _deduplicate_texts(
            docs.select(trusted.alias("trusted"), "text"), scratch
        ).withColumn("fold", fold)
        ngrams = texts.select("fold", F.explode(bucket_ids).alias("bucket"))
        fold_count_exprs = (
            F.count_if(F.col("fold") == fold_id) for fold_id in range(NUM_FOLDS)
        )
        raw_counts = [0] * buckets
        counts_by_fold = [[0] * NUM_FOLDS] * buckets
        for bucket, n_raw, *n_trusted in (
            ngrams.groupBy("bucket").agg(F.count("*"), *fold_count_exprs).collect()
        ):
            raw_counts[bucket], counts_by_fold[bucket] = n_raw, n_trusted
        trusted_counts = list(map(sum, counts_by_fold))

        out_of_fold_ratios = []
        for fold_counts in zip(*counts_by_fold):
            out_of_fold_ratios += _log_ratios(
                list(map(sub, raw_counts, fold_counts)),
                list(map(sub, trusted_counts, fold_counts)),
            )
        floor = _compute_score_floor(
            texts.filter("trusted"), out_of_fold_ratios, buckets
        )

    log_ratios = _log_ratios(raw_counts, trusted_counts)
    trusted_weights = [
        (count + 1) * math.exp(value) for count, value in zip(raw_counts, log_ratios)
    ]
    trusted_mean = _weighted_mean(trusted_weights, log_ratios)
    variance = _weighted_mean(
        trusted_weights, [(value - trusted_mean) ** 2 for value in log_ratios]
    )
    return LikelihoodRatioModel(
        log_ratios, min(log_ratios) if floor is None else floor, math.sqrt(variance)
    )


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatioModel, tolerance: float = 3.0
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs`` independently, without a shuffle.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once in the text;
    - ``base_failed``: fewer than 20 words, or over 30% of them in such windows;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``threshold``.

    The threshold is ``tolerance`` standard errors below the model's ``trusted_floor``, so the model rejects a text
    only if it scores clearly lower than nearly all trusted texts, and needs stronger evidence for a short one.
    A null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows get the same result.
    """
    text = F.coalesce("text", F.lit(""))
    log_ratios = _array_literal(model.log_ratios)

    def compute_metrics(words: Column) -> Column:
        bucket_ids = _ngram_buckets(words, len(model.log_ratios))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            F.aggregate(
                bucket_ids, F.lit(0.0), lambda acc, bucket: acc + log_ratios[bucket]
            ).alias("log_ratio"),
        )

    # A generator stops the optimizer from duplicating the expensive struct expression for each field that is used.
    metrics = docs.select(
        "doc_id", F.inline(F.transform(F.array(extract_words(text)), compute_metrics))
    )
    n_words = F.col("n_words")
    n_ngrams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    log_ratio = F.col("log_ratio") / n_ngrams
    threshold = model.trusted_floor - tolerance * model.trusted_spread / F.sqrt(
        n_ngrams
    )
    return metrics.select(
        *metrics.drop("log_ratio").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (log_ratio >= threshold)).alias("kept"),
        log_ratio.alias("log_ratio"),
        threshold.alias("threshold"),
    )


def _deduplicate_texts(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``text``, marked ``trusted`` if any of its rows is. Duplicates are combined map-side.

    If the duplicate hashes are few enough to broadcast, only their texts are shuffled.
    """

    def merge_duplicates(texts: DataFrame) -> DataFrame:
        return texts.groupBy("text").agg(F.bool_or("trusted").alias("trusted"))

    digest = F.xxhash64("text")
    duplicate_hashes = store(
        df.groupBy(digest.alias("digest")).count().filter("count > 1").select("digest"),
        scratch,
    )
    if duplicate_hashes.count() > MAX_BROADCAST_ROWS:
        return merge_duplicates(df)
    duplicate_rows, unique_rows = (
        df.join(F.broadcast(duplicate_hashes), digest == F.col("digest"), how)
        for how in ("semi", "anti")
    )
    return unique_rows.unionByName(merge_duplicates(duplicate_rows))


def _log_ratios(raw_counts: list[int], trusted_counts: list[int]) -> list[float]:
    """Return log(trusted probability / raw probability) for each bucket.

    Raw counts use add-one smoothing. ``PRIOR_COUNT`` is added to both a bucket's observed trusted count and the count
    expected from its raw frequency, which shrinks the ratio towards 1 for sparse buckets.
    """
    raw_counts = [count + 1 for count in raw_counts]
    trusted_fraction = sum(trusted_counts) / sum(raw_counts)
    ratios = [
        (observed + PRIOR_COUNT) / (count * trusted_fraction + PRIOR_COUNT)
        for observed, count in zip(trusted_counts, raw_counts)
    ]
    scale = _weighted_mean(raw_counts, ratios)
    return [math.log(ratio / scale) for ratio in ratios]


def _compute_score_floor(
    texts: DataFrame, out_of_fold_ratios: list[float], buckets: int
) -> float | None:
    """Return the score at ``FLOOR_QUANTILE``. ``out_of_fold_ratios`` concatenates the log ratios in ``fold`` order."""
    log_ratios = _array_literal(out_of_fold_ratios)

    def compute_score(bucket_ids: Column) -> Column:
        def sum_log_ratios(fold_offset: Column) -> Column:
            return F.aggregate(
                bucket_ids,
                F.lit(0.0),
                lambda acc, bucket: acc + log_ratios[fold_offset + bucket],
            )

        return F.when(
            F.size(bucket_ids) >= 2 * MIN_WORDS - 1,
            evaluate_once(F.col("fold") * buckets, sum_log_ratios) / F.size(bucket_ids),
        )

    scores = texts.select(
        evaluate_once(
            _ngram_buckets(extract_words(F.col("text")), buckets), compute_score
        ).alias("score")
    )
    # An exact percentile keeps a count for each distinct value. Rounding bounds the cardinality at any data size.
    return scores.agg(F.percentile(F.round("score", 4), FLOOR_QUANTILE)).first()[0]


def _weighted_mean(weights: list[float], values: list[float]) -> float:
    return math.fsum(
        weight * value for weight, value in zip(weights, values)
    ) / math.fsum(weights)


def _array_literal(values: list[float]) -> Column:
    """Build an expression that is constant-folded into one array literal and sent to the tasks with the plan."""
    return F.split(F.lit(" ".join(f"{value:.6f}" for value in values)), " ").cast(
        "array<double>"
    )


def _ngram_buckets(words: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""

    def hash_to_bucket(*ngram: Column) -> Column:
        return F.pmod(F.xxhash64(*ngram), F.lit(buckets)).cast("int")

    def hash_ngrams(tokens: Column) -> Column:
        bigram_buckets = F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda word, prev_idx: hash_to_bucket(tokens[prev_idx], word),
        )
        return F.concat(
            F.transform(tokens, lambda word: hash_to_bucket(word)), bigram_buckets
        )

    return evaluate_once(words, hash_ngrams)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(
        values, lambda array: F.size(array) - F.size(F.array_distinct(array))
    )


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. The sort is skipped if all window hashes are distinct."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, idx - 1)["words"],
                F.get(sorted_windows, idx + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, idx: F.least(
                start - F.get(repeat_starts, idx - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_window(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            _count_duplicates(
                F.transform(starts, lambda start: F.xxhash64(get_window(start)))
            )
            == 0,
            0,
        )
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(windows), find_repeat_starts),
                count_covered_words,
            )
        )
    )
