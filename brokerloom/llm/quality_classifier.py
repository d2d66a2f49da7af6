"""A document quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed, sparse, random *index vector*. Its *word vector* is the sum of its neighbours' index vectors
across the corpus, so words that occur in similar contexts get similar vectors. This step is unsupervised. Word
vectors are then pooled into document features, on which a two-layer network is trained to predict the labels.

Words are hashed into a fixed number of buckets (the hashing trick), which bounds the model size for any corpus.
When words collide, the most frequent one dominates the bucket's vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    MEGABYTE,
    hash_strings,
    run_start_mask,
    split_words,
    split_text_batches,
)
from brokerloom.llm.network import Network, fit_network
from brokerloom.llm.training import collect_in_order, sample_labelled, with_scores

VOCAB_BUCKETS = 2**16
EMBEDDING_DIM = 48
INDEX_VECTOR_NONZEROS = 4
ROWS_PER_SHARD = 256
TASKS_PER_TEAM = 1024
WORDS_PER_BATCH = 2**13


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network


def learn_word_vectors(docs_df: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a unit vector for each of the ``VOCAB_BUCKETS`` buckets from adjacent words in ``text``.

    Each task accumulates a full table of integer partial sums. The tables are sharded by row and tree-aggregated,
    first within groups of tasks, to limit the fan-in of each merge. Frequent words cause no skew, and the result
    is independent of partitioning.
    """
    shard_schema = "shard BIGINT, sums BINARY"
    partial_sums_df = docs_df.select("text").mapInArrow(
        partial(_sum_context_vectors, seed=seed), shard_schema
    )
    task_groups_df = partial_sums_df.withColumn(
        "team", F.expr(f"spark_partition_id() DIV {TASKS_PER_TEAM}")
    )
    group_sums_df = task_groups_df.groupBy("shard", "team").applyInArrow(
        _merge_shard, shard_schema
    )
    merged_shards = (
        group_sums_df.groupBy("shard")
        .applyInArrow(_merge_shard, shard_schema)
        .toArrow()
    )
    sums = np.zeros(
        (VOCAB_BUCKETS // ROWS_PER_SHARD, ROWS_PER_SHARD * EMBEDDING_DIM), np.float32
    )
    for shard_id, packed in zip(
        merged_shards["shard"].to_pylist(), merged_shards["sums"]
    ):
        sums[shard_id] = _unpack_shard(packed)
    vectors = _l2_normalize(sums.reshape(VOCAB_BUCKETS, EMBEDDING_DIM))
    # The most frequent words co-occur with every word, so subtract the mean to remove that common component.
    is_nonzero = vectors.any(axis=1, keepdims=True)
    return _l2_normalize(
        (vectors - vectors.sum(axis=0) / max(1, int(is_nonzero.sum()))) * is_nonzero
    )


def fit_quality_model(
    docs_df: DataFrame, labels: DataFrame, max_rows_per_class: int = 8000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents, then train the network on a bounded sample of the labelled ones.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality). With no labels, every text scores 0.5.
    """
    word_vectors = learn_word_vectors(docs_df, seed)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, MEGABYTE):
            feature_bytes = [
                row.tobytes() for row in pool_word_vectors(batch["text"], word_vectors)
            ]
            yield batch.select(["label", "ticket"]).append_column(
                "pool", pa.array(feature_bytes, pa.binary())
            )

    sample = sample_labelled(docs_df, labels, max_rows_per_class)
    packed_features, sample_labels = collect_in_order(
        sample.rows.mapInArrow(
            extract_features, "label INT, ticket BIGINT, pool BINARY"
        ),
        "pool",
    )
    features = np.frombuffer(b"".join(packed_features.to_pylist()), np.float32).reshape(
        -1, 3 * EMBEDDING_DIM + 2
    )
    return QualityModel(
        word_vectors,
        fit_network(features, sample_labels, sample.weights(sample_labels), seed),
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is high quality) and ``predicted`` (0 or 1).

    Rows are scored independently without a shuffle, so duplicates get the same score. A text that is null or has no
    words is scored as an all-zero feature vector. Existing columns with either name are replaced.
    """
    return with_scores(
        docs_df,
        lambda texts: model.network.predict(
            pool_word_vectors(texts, model.word_vectors)
        ),
        threshold,
    )


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors, their squares and the squared differences between consecutive vectors.

    Two extra features hold the RMS distance between consecutive vectors (low when words repeat) and the log length.
    """
    buckets, doc_indices, lengths = _hash_words_to_buckets(texts)
    prev_buckets = np.where(run_start_mask(doc_indices), buckets, np.roll(buckets, 1))
    totals = np.zeros((3, len(texts), EMBEDDING_DIM))
    for start in range(0, len(buckets), WORDS_PER_BATCH):
        batch_slice = slice(start, start + WORDS_PER_BATCH)
        vectors = word_vectors[buckets[batch_slice]]
        doc_offsets = np.flatnonzero(run_start_mask(doc_indices[batch_slice]))
        for total, values in zip(
            totals,
            (
                vectors,
                vectors**2,
                (vectors - word_vectors[prev_buckets[batch_slice]]) ** 2,
            ),
        ):
            total[doc_indices[batch_slice][doc_offsets]] += np.add.reduceat(
                values, doc_offsets, dtype=np.float64
            )
    means = totals / np.maximum(lengths, 1)[:, None]
    return np.column_stack(
        [*means, np.sqrt(means[-1].sum(axis=1)), np.log1p(lengths)]
    ).astype(np.float32)


def build_index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the ``INDEX_VECTOR_NONZEROS`` entries in each bucket's index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(
        EMBEDDING_DIM, size=(INDEX_VECTOR_NONZEROS, VOCAB_BUCKETS)
    ), rng.choice([-1, 1], (INDEX_VECTOR_NONZEROS, VOCAB_BUCKETS))


def _hash_words_to_buckets(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash bucket, each word's document index and each document's word count."""
    words = split_words(texts)
    buckets = (hash_strings(words.spellings) % np.uint64(VOCAB_BUCKETS)).astype(
        np.int64
    )
    return (
        buckets[words.codes],
        np.repeat(np.arange(len(texts)), words.lengths),
        words.lengths,
    )


def _sum_context_vectors(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    index_entries = list(zip(*build_index_vectors(seed)))
    sums = np.zeros(VOCAB_BUCKETS * EMBEDDING_DIM, np.int64)
    for batch in split_text_batches(batches, 2 * MEGABYTE):
        buckets, doc_indices, _ = _hash_words_to_buckets(batch["text"])
        is_same_doc = doc_indices[:-1] == doc_indices[1:]
        left = buckets[:-1][is_same_doc]
        right = buckets[1:][is_same_doc]
        for targets, contexts in ((left, right), (right, left)):
            for dimensions, signs in index_entries:
                np.add.at(
                    sums,
                    targets * EMBEDDING_DIM + dimensions[contexts],
                    signs[contexts],
                )
    shards = sums.reshape(-1, ROWS_PER_SHARD * EMBEDDING_DIM)
    yield pa.record_batch(
        {"shard": np.arange(len(shards)), "sums": list(map(_pack_shard, shards))}
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(_unpack_shard(packed) for batch in batches for packed in batch["sums"])
    yield pa.record_batch({"shard": [key[0].as_py()], "sums": [_pack_shard(total)]})


def _pack_shard(sums: np.ndarray) -> bytes:
    """Serialise a shard's sums as the narrowest integer type that fits. The byte length identifies the type."""
    return sums.astype(np.min_scalar_type(-1 - np.abs(sums).max())).tobytes()


def _unpack_shard(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(
        buffer, f"i{len(buffer) // (ROWS_PER_SHARD * EMBEDDING_DIM)}"
    ).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
