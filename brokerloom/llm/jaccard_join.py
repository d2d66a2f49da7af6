"""A self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Documents with the same set of n-grams collapse into one *node*, so exact duplicates never form pairs.
2. Nodes are shuffled on their band hashes. Two nodes that share a bucket are a candidate pair.
3. Nodes that share buckets are partitioned into *chunks* of bounded size.
4. In a group that spans several chunks, the nodes very close to its majority n-gram set form a *core*. Jaccard
   distance satisfies the triangle inequality, so these are all linked without pairwise comparison.
5. Any other pair of chunks with a bucket in common forms a *tile*. A task verifies a tile's candidates on their full
   n-gram sets, and emits link counts and a spanning forest instead of pairs.
6. The connected components of the cores and forests are the near-duplicate clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    MEGABYTE,
    chain_hash,
    hash_strings,
    lengths_to_offsets,
    split_words,
    split_text_batches,
    slice_texts,
)
from brokerloom.llm.corpus import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_key,
    join_lookup_table,
    deduplicate_by_key,
    row_key,
    limit_arrow_batch_size,
    store,
)
from brokerloom.operators.components import connected_components
from brokerloom.operators.skew import join_many_to_one
from brokerloom.sources.scratch import ScratchSpace

CHUNK_NODES = 512
NGRAMS_PER_CHUNK = 2**19
MAX_MATRIX_CELLS = 2**22
LINK_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"


class LshBanding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class SimilarityConfig(NamedTuple):
    """Criteria for linking documents, and the target recall at the threshold. More similar pairs have higher recall."""

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256

    def banding(self) -> LshBanding:
        """Choose the longest bands that meet the target recall within ``max_hashes``, to minimize false positives."""
        if (
            self.gram_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"{self} is out of range")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if LshBanding(bands, rows).recall(self.threshold) >= self.recall:
                    return LshBanding(bands, rows)
        raise ValueError(f"{self} needs more hashes")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two documents are linked if their sets of ASCII-lowercased word n-grams meet the similarity threshold. A cluster
    is a connected component, and its ``class_id`` is its smallest ``doc_id``. N-grams are compared as 64-bit hashes.

    A text shorter than an n-gram counts as one n-gram. A null or blank text has no links. Duplicate rows count as
    separate copies. A null ``doc_id`` is preserved, and ``class_id`` is null only if all ids in the cluster are null.
    """
    return _assign_clusters(docs, config, count_links=True).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def keep_one_per_class(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per cluster from ``cluster_near_duplicates``. Duplicate rows are kept once."""
    representative_keys = (
        _assign_clusters(docs, config, count_links=False)
        .filter("leads")
        .select(*KEY_COLUMNS)
    )
    return (
        deduplicate_by_key(with_row_key(docs))
        .join(representative_keys, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Assign each row to a cluster. If ``count_links`` is false, cores may be larger and ``n_links`` is not valid."""
    texts = docs.select(*row_key(), F.col("doc_id").cast("long"), "text")
    compute_signatures = partial(
        _compute_signatures, gram_words=config.gram_words, banding=config.banding()
    )
    signature_schema = "key_id BIGINT, key_hash BIGINT, doc_id BIGINT, digest BINARY, n_grams BIGINT, buckets ARRAY<BIGINT>"
    with limit_arrow_batch_size(docs.sparkSession):
        signatures = store(texts.mapInArrow(compute_signatures, signature_schema))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *KEY_COLUMNS)

    with ScratchSpace(docs.sparkSession) as scratch:
        signature_aggs = [F.first(name).alias(name) for name in ("n_grams", "buckets")]
        by_digest = signatures.filter("n_grams > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *signature_aggs,
        )
        nodes = store(
            nodes.withColumn("node", F.monotonically_increasing_id()), scratch
        )

        links = store(_find_links(nodes, texts, config, count_links, scratch), scratch)
        components = connected_components(
            links.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labeled_nodes = (
            nodes.drop("buckets")
            .join(components, "node", "left")
            .join(degrees, "node", "left")
        )
        labeled_nodes = store(
            labeled_nodes.withColumn("component", F.coalesce("component", "node")),
            scratch,
        )
        clusters = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
        n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
            "n_links"
        )
        clustered_nodes = join_many_to_one(
            labeled_nodes, store(clusters, scratch), "component"
        )
        assignments = store(
            clustered_nodes.select("digest", "leader", "class_size", n_links)
        )

    clustered_docs = join_many_to_one(
        signatures.filter("n_grams > 0"), assignments, "digest"
    )
    empty_docs = signatures.filter("n_grams = 0").withColumns(
        {"leader": sort_key, "class_size": F.lit(1), "n_links": F.lit(0)}
    )
    all_docs = clustered_docs.unionByName(empty_docs)
    return all_docs.withColumns(
        {
            "class_id": F.col("leader.doc_id"),
            "leads": sort_key.eqNullSafe(F.col("leader")),
        }
    )


def _find_links(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its cluster. Summed per node, ``n_links`` counts links to other nodes."""
    bucket_entries = nodes.select(
        "node", "n_grams", F.explode("buckets").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("family")
    )
    shared_buckets = store(buckets.filter("size > 1").drop("size"), scratch)
    bucket_entries = store(
        join_lookup_table(bucket_entries, shared_buckets, "bucket"), scratch
    )

    # Any chunk assignment is correct. Grouping by the smallest node id in a node's buckets keeps most candidates in one chunk.
    node_groups = store(
        bucket_entries.groupBy("node", "n_grams").agg(F.min("family").alias("family")),
        scratch,
    )
    candidate_nodes = nodes.join(node_groups, "node", "left_semi").select(
        "first.*", "node", "copies", "buckets"
    )
    candidate_keys = broadcast_if_small(
        store(candidate_nodes.select(*KEY_COLUMNS), scratch)
    )
    candidates = deduplicate_by_key(
        with_row_key(texts).join(candidate_keys, KEY_COLUMNS, "left_semi")
    ).join(candidate_nodes, KEY_COLUMNS)
    candidates = store(
        candidates.select("node", "copies", "buckets", "row.text"), scratch
    )

    def find_core(chunk: pa.Table) -> pa.Table:
        return _find_core(chunk, config, count_links)

    large_group_nodes = candidates.join(
        _assign_chunks(node_groups, scratch).filter("n_chunks > 1"), "node"
    )
    cores = store(
        large_group_nodes.groupBy("chunk").applyInArrow(
            find_core, "node BIGINT, copies BIGINT, core BIGINT"
        ),
        scratch,
    )
    core_stats = store(
        cores.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        ),
        scratch,
    )
    core_links = join_many_to_one(cores, core_stats, "core").selectExpr(
        "node", "root", "size - copies AS n_links"
    )

    regrouped = node_groups.join(cores, "node", "left").withColumn(
        "family", F.coalesce("core", "family")
    )
    chunks = _assign_chunks(store(regrouped, scratch), scratch).select(
        "node", "chunk", "core"
    )
    replicated_candidates = candidates.join(
        _find_candidate_chunks(
            bucket_entries.select("node", "bucket").join(chunks, "node"), scratch
        ),
        "node",
    )
    tiles = replicated_candidates.withColumns(
        {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
    )
    tile_links = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _verify(tile, config), LINK_SCHEMA
    )
    return core_links.unionByName(tile_links)


def _assign_chunks(node_groups: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Hash-partition each node group (``family``) into chunks, adding the ``chunk`` and ``n_chunks`` columns."""
    n_chunks = F.ceil(
        F.greatest(F.count("*") / CHUNK_NODES, F.sum("n_grams") / NGRAMS_PER_CHUNK)
    )
    chunk_counts = store(
        node_groups.groupBy("family").agg(n_chunks.alias("n_chunks")), scratch
    )
    chunk = F.xxhash64("family", F.pmod(F.xxhash64("node"), "n_chunks"))
    return join_many_to_one(node_groups, chunk_counts, "family").withColumn(
        "chunk", chunk
    )


def _find_candidate_chunks(
    bucket_entries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``node`` and its ``chunk`` once per ``partner``, a chunk outside its core that shares a bucket with it."""
    bucket_entries = store(bucket_entries, scratch)
    bucket_chunks = bucket_entries.select("bucket", "core", "chunk").distinct()
    cores = F.collect_set(F.struct("core")).alias("cores")
    by_bucket = bucket_chunks.groupBy("bucket").agg(
        cores, F.collect_list(F.struct("chunk", "core")).alias("chunks")
    )
    chunks_outside_core = F.filter(
        "chunks", lambda other: ~(other["core"] == F.col("core")).eqNullSafe(True)
    )["chunk"]
    join_key = F.struct("bucket", "core").alias("cell")
    partner_lookup = by_bucket.select("bucket", "chunks", F.inline("cores")).select(
        join_key, chunks_outside_core.alias("partners")
    )
    entries_with_partners = join_many_to_one(
        bucket_entries.select("node", "chunk", join_key),
        store(partner_lookup, scratch),
        "cell",
    )
    partners_by_node = entries_with_partners.groupBy("node", "chunk").agg(
        F.flatten(F.collect_list("partners")).alias("partners")
    )
    return partners_by_node.select(
        "node", "chunk", F.explode(F.array_distinct("partners")).alias("partner")
    )


def hash_ngram_sets(texts: pa.Array, gram_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's word n-grams."""
    for row_slice in slice_texts(texts, MEGABYTE):
        words = split_words(texts[row_slice])
        word_hashes = hash_strings(words.spellings)[words.codes]
        offsets = lengths_to_offsets(words.lengths).tolist()
        ngram_hashes = [word_hashes]
        for length in range(1, gram_words):
            ngram_hashes.append(chain_hash(ngram_hashes[-1][:-1], word_hashes[length:]))
        for start, stop in zip(offsets, offsets[1:]):
            prefix_length = max(0, min(gram_words, stop - start) - 1)
            yield np.unique_counts(
                ngram_hashes[prefix_length][start : stop - prefix_length]
            ).values


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], gram_words: int, banding: LshBanding
) -> Iterator[pa.RecordBatch]:
    # The n-gram hashes are already random, so multiplying by an odd number is a sufficient MinHash permutation.
    multipliers = np.random.default_rng(0).integers(
        2**32, size=banding, dtype=np.uint32
    ) | np.uint32(1)
    for batch in split_text_batches(batches, MEGABYTE):
        ngram_sets = list(hash_ngram_sets(batch["text"], gram_words))
        padded_sets = [
            ngrams if len(ngrams) else np.zeros(1, np.uint64) for ngrams in ngram_sets
        ]
        hashes, starts = (
            np.concatenate(padded_sets).astype(np.uint32),
            lengths_to_offsets(list(map(len, padded_sets)))[:-1],
        )
        buckets = np.empty((len(ngram_sets), banding.bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            minhashes = (
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in band_multipliers
            )
            buckets[:, band] = reduce(
                chain_hash, minhashes, np.full(len(ngram_sets), band + 1, np.uint64)
            )
        signature_columns = {
            "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
            "n_grams": list(map(len, ngram_sets)),
            "buckets": list(buckets.view(np.int64)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY_COLUMNS, "doc_id")} | signature_columns
        )


def _find_core(
    chunk: pa.Table, config: SimilarityConfig, count_links: bool
) -> pa.Table:
    """Return the nodes close to the chunk's majority n-gram set. Chunks with the same majority set share a core.

    Nodes within half the maximum Jaccard distance of that set are all linked to each other. If ``count_links`` is
    false, a node only needs a guaranteed link to one of them.
    """
    ngram_sets = list(
        hash_ngram_sets(chunk["text"].combine_chunks(), config.gram_words)
    )
    sizes = np.array(list(map(len, ngram_sets)))
    ngrams, inverse, counts = np.unique(
        np.concatenate(ngram_sets), return_inverse=True, return_counts=True
    )
    in_majority = 2 * counts > len(ngram_sets)
    intersections = np.add.reduceat(
        in_majority[inverse], lengths_to_offsets(sizes)[:-1]
    )
    # Subtract an epsilon so that pairs right at the threshold go through exact verification.
    distances = 1 - intersections / (sizes + in_majority.sum() - intersections)
    max_distance = 1 - config.threshold - 1e-9
    radius = max_distance / 2 if count_links else max_distance - distances.min()
    core_ids = np.full(
        len(ngram_sets), xxhash.xxh3_64_intdigest(ngrams[in_majority]), np.uint64
    ).view(np.int64)
    return (
        chunk.select(["node", "copies"])
        .append_column("core", pa.array(core_ids))
        .filter(distances <= radius)
    )


def _verify(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked node with its linked document count and local component root."""
    nodes, copies, chunks, partners = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk", "partner")
    )
    bands = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1).T
    shares_bucket = reduce(np.logical_or, (band[:, None] == band for band in bands))
    is_candidate = (
        shares_bucket & (partners[:, None] == chunks) & (nodes[:, None] != nodes)
    )

    ngram_sets = list(hash_ngram_sets(tile["text"].combine_chunks(), config.gram_words))
    sizes = np.array(list(map(len, ngram_sets)))
    intersections = _intersection_sizes(ngram_sets)
    left, right = np.nonzero(is_candidate)
    is_similar = (
        intersections[left, right]
        / (sizes[left] + sizes[right] - intersections[left, right])
        >= config.threshold
    )
    left, right = left[is_similar], right[is_similar]

    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    n_links = np.bincount(left, copies[right], len(tile)).astype(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from blockwise products of their incidence matrix."""
    set_indices = np.repeat(np.arange(len(ngram_sets)), list(map(len, ngram_sets)))
    _, ngram_ids, counts = np.unique(
        np.concatenate(ngram_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[ngram_ids] > 1
    block_width = MAX_MATRIX_CELLS // len(ngram_sets)
    set_indices, (block_ids, columns) = set_indices[is_shared], np.divmod(
        np.cumsum(counts > 1)[ngram_ids[is_shared]] - 1, block_width
    )
    intersections = np.zeros((len(ngram_sets), len(ngram_sets)))
    for block_id in range(math.ceil(np.count_nonzero(counts > 1) / block_width)):
        in_block = block_ids == block_id
        incidence = np.zeros((len(ngram_sets), columns[in_block].max() + 1), np.float32)
        incidence[set_indices[in_block], columns[in_block]] = 1
        intersections += incidence @ incidence.T
    return intersections
