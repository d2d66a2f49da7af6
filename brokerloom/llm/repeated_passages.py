"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within a document. Equal windows are adjacent in a suffix array,
but a single array would need random access to the whole corpus. The suffixes are therefore partitioned into
independent blocks, with equal windows always in the same block:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs once in the corpus cannot repeat, so its bytes are not shuffled.
3. Identical segments are deduplicated and counted, map-side first. A skewed anchor that still has too many bytes is
   replaced by longer anchors, and ultimately by the hashes of whole windows.
4. Each block of segments is suffix-sorted bucket by bucket, and adjacent suffixes are compared byte for byte.

Hashes are only used for partitioning, so collisions cost time but never change the result. Every step reports the
*unique* windows; all others are duplicates. This avoids joining back to a duplicate's occurrences, however many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_text_batches,
    utf8_bytes,
)
from brokerloom.llm.corpus import (
    KEY_COLUMNS,
    broadcast_if_small,
    with_row_key,
    row_key,
    limit_arrow_batch_size,
    store,
)
from brokerloom.llm.suffix_array import SuffixSorter
from brokerloom.operators.skew import join_many_to_one
from brokerloom.sources.scratch import ScratchSpace

MIN_BYTES = 200
STRETCH_WINDOWS = 2**16
MAX_ANCHOR_BYTES = MEGABYTE // 4
BLOCK_BYTES = 2 * MEGABYTE
BUCKET_SUFFIXES = 2**17

# A document's windows in [``start``, ``stop``). A merged segment's location is only meaningful if it has one copy.
RUN_SCHEMA = "key_id BIGINT, key_hash BIGINT, start INT, stop INT"
ANCHORED_RUN_SCHEMA = f"{RUN_SCHEMA}, anchor BIGINT, copies BIGINT"
SEGMENT_SCHEMA = f"{ANCHORED_RUN_SCHEMA}, text BINARY"
RUN_COLUMNS = [*KEY_COLUMNS, "start", "stop"]
REMOVAL_SCHEMA = "removed_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept_bytes BINARY, kept_text STRING"


class TextSpan(NamedTuple):
    """A byte span of a document that begins at offset ``start`` and represents ``copies`` identical spans."""

    key_id: int
    key_hash: int
    start: int
    copies: int
    text: bytes


def mark_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find every byte of ``text`` within a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns each row of ``docs`` with these columns, which replace any of the same name:

    - ``removed_spans``: the maximal runs of such bytes, as UTF-8 offsets ``start`` and ``stop``;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, without characters split by a span boundary.

    Every occurrence is marked, including the first and any that overlap within a document. Matches never cross
    document boundaries. Duplicate rows count as repeats of each other. A null text is treated as empty but keeps a null
    ``kept_text``, and ``doc_id`` may be null.
    """
    marked = _remove_repeated_passages(docs, min_bytes)
    extended_row = reduce(
        lambda row, name: row.withField(name, F.col(name)),
        marked.drop("row").columns,
        F.col("row"),
    )
    return marked.select(extended_row.alias("row")).select("row.*")


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``mark_repeated_passages`` from ``text``.

    Documents with no remaining text are dropped. Those that were already null or empty are returned unchanged.
    """
    retained = _remove_repeated_passages(docs, min_bytes).filter(
        (F.size("removed_spans") == 0) | (F.col("kept_text") != "")
    )
    return retained.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def _remove_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return each document as ``row`` plus the ``REMOVAL_SCHEMA`` columns. Only candidate texts are sent to the UDF."""
    if window < 1:
        raise ValueError("min_bytes must be positive")

    @F.arrow_udf(REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return _remove_spans(texts, edges, window)

    repeat_edges = _repeated_window_edges(docs.select(*row_key(), "text"), window)
    text = F.col("row.text")
    is_candidate = F.col("edges").isNotNull()
    # Mark the UDF as nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    removal = remove_spans_udf.asNondeterministic()(F.when(is_candidate, text), "edges")
    joined = join_many_to_one(
        with_row_key(docs), repeat_edges, KEY_COLUMNS, "left"
    ).withColumn("cut", removal)
    kept_bytes = F.when(
        is_candidate | text.isNull(), F.col("cut.kept_bytes")
    ).otherwise(text.cast("binary"))
    kept_text = F.when(is_candidate, F.col("cut.kept_text")).otherwise(text)
    return joined.select(
        "row",
        "cut.removed_spans",
        kept_bytes.alias("kept_bytes"),
        kept_text.alias("kept_text"),
    )


def _repeated_window_edges(texts: DataFrame, window: int) -> DataFrame:
    """Return per-document interval endpoints that ``_odd_coverage_runs`` resolves to runs of repeated windows."""
    first_anchor_length, *longer_anchor_lengths = sorted(
        {max(1, window // 3), max(1, window * 7 // 8), window}
    )
    with ScratchSpace(texts.sparkSession) as scratch, limit_arrow_batch_size(
        texts.sparkSession
    ):
        anchored_runs = texts.mapInArrow(
            partial(_compute_anchored_runs, window=window, anchor=first_anchor_length),
            ANCHORED_RUN_SCHEMA,
        )
        unique_edges = _collect_run_edges(
            _merge(anchored_runs, "anchor").filter("copies = 1")
        )
        extract_candidates = partial(
            _extract_candidate_segments, window=window, anchor=first_anchor_length
        )
        candidates = store(
            texts.join(store(unique_edges, scratch), KEY_COLUMNS, "left").mapInArrow(
                extract_candidates, SEGMENT_SCHEMA
            ),
            scratch,
        )

        segments, finalized_segments = (
            store(_merge(candidates, "anchor", "text"), scratch),
            [],
        )
        for anchor_length in longer_anchor_lengths:
            bytes_per_anchor = segments.groupBy("anchor").agg(
                F.sum(F.col("stop") - F.col("start") + window - 1).alias("bytes")
            )
            skewed_anchors = store(
                bytes_per_anchor.filter(F.col("bytes") > MAX_ANCHOR_BYTES).select(
                    "anchor"
                ),
                scratch,
            )
            if skewed_anchors.isEmpty():
                break
            skewed_anchors = broadcast_if_small(skewed_anchors)
            finalized_segments.append(
                segments.join(skewed_anchors, "anchor", "left_anti")
            )
            resplit = partial(_resplit_segments, window=window, anchor=anchor_length)
            split_segments = segments.join(
                skewed_anchors, "anchor", "left_semi"
            ).mapInArrow(resplit, SEGMENT_SCHEMA)
            segments = store(_merge(split_segments, "anchor", "text"), scratch)

        partitioned = (
            reduce(DataFrame.unionByName, finalized_segments, segments)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        unique_runs = partitioned.mapInArrow(
            partial(_find_unique_windows, window=window), RUN_SCHEMA
        )
        return store(
            _collect_run_edges(
                candidates.select(*RUN_COLUMNS).distinct().unionByName(unique_runs)
            )
        )


def _merge(runs: DataFrame, *group_keys: str) -> DataFrame:
    return runs.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in RUN_COLUMNS),
    )


def _collect_run_edges(runs: DataFrame) -> DataFrame:
    """Collect each document's run endpoints into an array, whose size is bounded by the document's length."""
    endpoints = F.flatten(F.collect_list(F.array("start", "stop")))
    return (
        runs.select(*RUN_COLUMNS)
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(endpoints.alias("edges"))
    )


def _odd_coverage_runs(edges: np.ndarray) -> np.ndarray:
    """Return the maximal runs covered by an odd number of intervals, given the interval endpoints in any order."""
    offsets, counts = np.unique(edges, return_counts=True)
    return offsets[counts % 2 == 1].astype(np.int64).reshape(-1, 2)


def _iter_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TextSpan, pa.RecordBatch, int]]:
    for batch in split_text_batches(batches, MEGABYTE):
        keys = zip(*(batch[name].to_pylist() for name in KEY_COLUMNS))
        for row_idx, (key, text) in enumerate(zip(keys, utf8_bytes(batch["text"]))):
            yield TextSpan(*key, 0, 1, text), batch, row_idx


def _compute_anchored_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's segments without their bytes. ``copies`` counts the anchor's occurrences."""
    for spans in _batch_spans(
        (document for document, _, _ in _iter_documents(batches)), window
    ):
        yield _split_by_anchor(spans, window, anchor, with_text=False)


def _extract_candidate_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments that may contain duplicates, skipping runs with a unique anchor."""

    def iter_candidate_spans() -> Iterator[TextSpan]:
        for document, batch, row_idx in _iter_documents(batches):
            unique_edges = batch["edges"][row_idx]
            full_range = [0, max(0, len(document.text) - window + 1)]
            for start, stop in _odd_coverage_runs(
                np.append(
                    unique_edges.values if unique_edges.is_valid else [], full_range
                )
            ).tolist():
                yield document._replace(
                    start=start, text=document.text[start : stop + window - 1]
                )

    for spans in _batch_spans(iter_candidate_spans(), window):
        yield _split_by_anchor(spans, window, anchor, with_text=True)


def _resplit_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, MEGABYTE):
        for spans in _batch_spans(
            map(TextSpan, *(batch[name].to_pylist() for name in TextSpan._fields)),
            window,
        ):
            yield _split_by_anchor(spans, window, anchor, with_text=True)


def _batch_spans(spans: Iterable[TextSpan], window: int) -> Iterator[list[TextSpan]]:
    """Split long spans and batch short ones, so that the arrays being hashed fit in the CPU cache."""
    batch, batch_bytes = [], 0
    for span in spans:
        for start in range(0, len(span.text) - window + 1, STRETCH_WINDOWS):
            text = span.text[start : start + STRETCH_WINDOWS + window - 1]
            batch.append(span._replace(start=span.start + start, text=text))
            if (batch_bytes := batch_bytes + len(text)) >= STRETCH_WINDOWS:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from one item to ``width`` items."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _split_by_anchor(
    spans: list[TextSpan], window: int, anchor: int, with_text: bool
) -> pa.RecordBatch:
    """Split spans into maximal runs of windows that have the same anchor."""
    *numeric_fields, texts = zip(*spans)
    key_ids, key_hashes, starts, copies = (
        np.array(values, np.int64) for values in numeric_fields
    )
    text = b"".join(texts)
    sizes = np.array([len(part) for part in texts])

    hashes = np.frombuffer(text, np.uint8) * GOLDEN_RATIO_64
    for step in _doubling_steps(anchor):
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        ) * GOLDEN_RATIO_64 + hashes[step:]
    # Pack the offset into the low bits, so a window's minimum hash also gives the position of its first occurrence.
    offset_mask = np.uint64(2 ** len(text).bit_length() - 1)
    min_hashes = hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    span_offsets = lengths_to_offsets(sizes)[:-1]
    n_windows = sizes - window + 1
    window_offsets = concat_ranges(span_offsets, n_windows)
    span_ids = np.repeat(np.arange(len(spans)), n_windows)
    anchor_offsets = (min_hashes[window_offsets] & offset_mask).view(np.int64)
    anchors = hashes[anchor_offsets].view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(span_ids, anchors))
    run_span_ids = span_ids[run_starts]
    run_offsets = window_offsets[run_starts]
    run_lengths = np.diff(run_starts, append=len(window_offsets))
    doc_offsets = starts[run_span_ids] + run_offsets - span_offsets[run_span_ids]
    columns = _build_run_columns(
        key_ids[run_span_ids], key_hashes[run_span_ids], doc_offsets, run_lengths
    ) | {"anchor": anchors[run_starts]}
    if not with_text:
        return pa.record_batch(
            columns
            | {"copies": np.add.reduceat(run_start_mask(anchor_offsets), run_starts)}
        )
    segment_texts = [
        text[start:stop]
        for start, stop in zip(
            run_offsets.tolist(), (run_offsets + run_lengths + window - 1).tolist()
        )
    ]
    return pa.record_batch(
        columns
        | {"copies": copies[run_span_ids], "text": pa.array(segment_texts, pa.binary())}
    )


def _build_run_columns(
    key_id: np.ndarray, key_hash: np.ndarray, start: np.ndarray, count: np.ndarray
) -> dict:
    return dict(
        zip(
            RUN_COLUMNS,
            (
                key_id,
                key_hash,
                start.astype(np.int32),
                (start + count).astype(np.int32),
            ),
        )
    )


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group anchor-sorted segments into blocks of about ``BLOCK_BYTES``, never splitting an anchor across blocks."""
    buffer = []
    for batch in split_text_batches(batches, BLOCK_BYTES // 4):
        buffer.append(batch)
        if sum(part["text"].nbytes for part in buffer) >= BLOCK_BYTES:
            table = pa.Table.from_batches(buffer)
            anchors = table["anchor"].to_numpy()
            if split_idx := int(np.searchsorted(anchors, anchors[-1])):
                yield table[:split_idx]
                buffer = table[split_idx:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have one copy and differ from both adjacent entries in the suffix array."""
    for block in _batch_by_anchor(batches):
        sizes = pc.binary_length(block["text"]).to_numpy()
        segment_offsets = lengths_to_offsets(sizes)
        n_windows = sizes - window + 1
        window_offsets = concat_ranges(segment_offsets[:-1], n_windows)
        segment_ids = np.repeat(np.arange(len(block)), n_windows)

        sorter = SuffixSorter(b"".join(block["text"].to_pylist()))
        is_duplicate = np.zeros(segment_offsets[-1], bool)
        prev_suffix = window_offsets[:0]
        for bucket in sorter.buckets(window_offsets, BUCKET_SUFFIXES):
            suffixes = np.concatenate([prev_suffix, bucket])
            matches_next = sorter.share_prefix(suffixes[:-1], suffixes[1:], window)
            is_duplicate[suffixes[:-1][matches_next]] = is_duplicate[
                suffixes[1:][matches_next]
            ] = True
            prev_suffix = bucket[-1:]

        key_ids, key_hashes, starts, copies = (
            block[name].to_numpy() for name in (*KEY_COLUMNS, "start", "copies")
        )
        is_unique = ~is_duplicate[window_offsets] & (copies[segment_ids] == 1)
        window_offsets = window_offsets[is_unique]
        segment_ids = segment_ids[is_unique]
        run_starts = np.flatnonzero(
            run_start_mask(segment_ids, window_offsets - np.arange(len(window_offsets)))
        )
        run_segment_ids = segment_ids[run_starts]
        run_lengths = np.diff(run_starts, append=len(window_offsets))
        doc_offsets = (
            starts[run_segment_ids]
            + window_offsets[run_starts]
            - segment_offsets[run_segment_ids]
        )
        yield pa.record_batch(
            _build_run_columns(
                key_ids[run_segment_ids],
                key_hashes[run_segment_ids],
                doc_offsets,
                run_lengths,
            )
        )


def _covered_spans(edges: np.ndarray, window: int) -> np.ndarray:
    """Convert runs of windows to the byte spans they cover, merging overlapping and adjacent spans."""
    bounds = (_odd_coverage_runs(edges) + [0, window - 1]).ravel()
    gaps = bounds[1:-1].reshape(-1, 2)
    return np.concatenate(
        [bounds[:1], gaps[gaps[:, 0] < gaps[:, 1]].ravel(), bounds[-1:]]
    )


def _remove_spans(texts: pa.Array, edges: pa.Array, window: int) -> pa.Array:
    spans, kept_bytes, kept_texts = [], [], []
    for text, doc_edges in zip(utf8_bytes(texts), edges):
        bounds = (
            _covered_spans(doc_edges.values.to_numpy(), window).tolist()
            if doc_edges.is_valid
            else []
        )
        kept_parts = [
            text[start:stop]
            for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        ]
        spans.append(list(zip(bounds[::2], bounds[1::2])))
        kept_bytes.append(b"".join(kept_parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in kept_parts))
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    columns = [
        pa.array(spans, span_type),
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["removed_spans", "kept_bytes", "kept_text"]
    )
