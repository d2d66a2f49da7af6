"""Train a word n-gram language model on a corpus and score the corpus with it.

The model is unpruned, so it grows with the corpus and is too large to broadcast or load in a single task.
Instead, each block of documents receives only the part of the backoff automaton that it can reach:

1. Documents are tokenised once and materialised in blocks.
2. Each block requests its distinct n-grams once, along with their counts in the block's training documents.
3. The count exchange (see ``count_exchange``) aggregates the counts and returns them to each block in request order.
4. Each block builds its states and arcs from the global counts and scores its documents from left to right.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    MEGABYTE,
    hash_strings,
    lengths_to_offsets,
    split_words,
    split_text_batches,
    unpack_runs,
)
from brokerloom.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    extract_ngrams,
)
from brokerloom.llm.corpus import MAX_TASKS, store
from brokerloom.llm.count_exchange import (
    REQUEST_SCHEMA,
    ExchangeLevel,
    resolve_count_requests,
    build_count_requests,
    plan_levels,
)
from brokerloom.session import get_shuffle_partitions

BLOCK_BYTES = 4 * MEGABYTE
BLOCKS_PER_TASK = 2
NGRAMS_PER_SHARD = 2**19
END_TOKEN_HASH = np.uint64(1)

BLOCK_SCHEMA = (
    "block BIGINT, n_tokens BIGINT, train_tokens BIGINT, doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, "
    "lengths BINARY, vocabulary BINARY, tokens BINARY"
)
SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


def score_with_language_model(
    docs_df: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model on the documents that are not ``held_out`` and score every document with it.

    Each text is tokenised into words, with ASCII letters lowercased, followed by one end token. Returns one row per
    row of ``docs_df``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (corpus-wide total), ``base_score`` (log10 probability under the add-one unigram model at the
    automaton's root), ``score`` (log10 probability under the full automaton) and ``perplexity``.

    A null or empty text is a single end token. Duplicate rows are each counted, a null ``held_out`` is treated as
    false, and a null ``doc_id`` is preserved. If there are no training documents, every score is 0.
    """
    if order < 1 or not 0 <= smoothing.max_trust < 1 or smoothing.half_count <= 0:
        raise ValueError(
            "The order and half_count must be positive, and max_trust from 0 to below 1"
        )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        "text",
    )
    blocks_df = store(texts_df.mapInArrow(_tokenise, BLOCK_SCHEMA))
    totals = blocks_df.agg(
        F.count("*"), F.sum("n_tokens"), F.sum("train_tokens")
    ).first()
    n_blocks, total_tokens, train_tokens = (total or 0 for total in totals)
    n_partitions = max(
        min(n_blocks // BLOCKS_PER_TASK, MAX_TASKS),
        get_shuffle_partitions(docs_df.sparkSession),
    )
    levels = plan_levels(n_blocks, total_tokens, n_partitions)

    responses_by_length = {}
    for length in range(order, 0, -1):
        requests_df = blocks_df.mapInArrow(
            partial(_request_ngram_counts, length=length, level=levels[0]),
            REQUEST_SCHEMA,
        )
        responses_df = resolve_count_requests(
            requests_df, levels, n_partitions
        ).withColumnRenamed("sender", "block")
        responses_by_length[length] = responses_df.withColumn("length", F.lit(length))
    vocab_size = responses_by_length[1].agg(F.sum("n_distinct")).first()[0] or 0

    def score_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block, responses, order, smoothing, train_tokens, vocab_size
        )

    responses_by_block = (
        reduce(DataFrame.unionByName, responses_by_length.values())
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    scores_df = (
        blocks_df.repartition(n_partitions, "block")
        .groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(score_cogroup, SCORE_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(split_text_batches(batches, BLOCK_BYTES)):
        words = split_words(batch["text"])
        lengths = words.lengths + 1
        tokens = np.insert(words.codes + 1, np.cumsum(words.lengths), END_TOKEN)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "n_tokens": [len(tokens)],
                "train_tokens": [
                    lengths[~batch["held_out"].to_numpy(zero_copy_only=False)].sum()
                ],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["held_out"]
                ),
                "lengths": [lengths.tobytes()],
                "vocabulary": [
                    np.append(END_TOKEN_HASH, hash_strings(words.spellings)).tobytes()
                ],
                "tokens": [_compress_tokens(tokens)],
            }
        )


def _compress_tokens(tokens: np.ndarray) -> bytes:
    """Byte-shuffle and compress token ids. Frequent words have small ids, so the byte planes compress well."""
    return zstandard.compress(
        tokens.view(np.uint8).reshape(len(tokens), -1).T.tobytes(), 1
    )


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vocabulary hashes, token ids and document lengths."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    )
    tokens = (
        byte_planes.reshape(-1, block["n_tokens"][0].as_py()).T.flatten().view(np.int32)
    )
    return (
        unpack_runs(block["vocabulary"], np.uint64),
        tokens,
        unpack_runs(block["lengths"], np.int64),
    )


def _request_ngram_counts(
    batches: Iterable[pa.RecordBatch], length: int, level: ExchangeLevel
) -> Iterator[pa.RecordBatch]:
    """Yield each block's count requests for n-grams of ``length``, sorted by key, one row per destination shard."""
    for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        vocabulary, tokens, lengths = _decode_block(block)
        ngrams = extract_ngrams(vocabulary, tokens, length)[-1]
        train_mask = ~np.repeat(
            block["held_out"].flatten().to_numpy(zero_copy_only=False), lengths
        )
        counts = np.bincount(
            ngrams.ending_at[train_mask & (ngrams.ending_at >= 0)],
            minlength=len(ngrams.keys),
        )
        sort_order = np.argsort(ngrams.keys)
        yield build_count_requests(
            block["block"][0].as_py(),
            ngrams.keys[sort_order],
            counts[sort_order].astype(np.int32),
            level,
        )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    vocabulary, tokens, lengths = _decode_block(block)
    ngram_levels = extract_ngrams(vocabulary, tokens, order)
    counts = []
    for length, ngrams in enumerate(ngram_levels, start=1):
        ngram_responses = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")
        counts.append(np.empty(len(ngrams.keys), np.int64))
        counts[-1][np.argsort(ngrams.keys)] = unpack_runs(
            ngram_responses["counts"], np.int64
        )
    automaton = BackoffAutomaton(
        ngram_levels, counts, train_tokens + vocab_size + 1, smoothing
    )
    doc_offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "held_out": pc.list_flatten(block["held_out"]),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0][tokens] > 0, doc_offsets),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(automaton.root_weights[tokens], doc_offsets),
            "score": np.add.reduceat(automaton.traverse(tokens), doc_offsets),
        }
    )
