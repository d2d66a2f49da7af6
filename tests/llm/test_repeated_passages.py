from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerloom.llm import repeated_passages
from brokerloom.llm.repeated_passages import (
    mark_repeated_passages,
    remove_repeated_passages,
)
from brokerloom.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abcabd"]),
        st.integers(1, 150),
    ),
    max_size=6,
).map(lambda runs: b"".join(fragment * repeats for fragment, repeats in runs))


def brute_force_repeated_passages(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    results = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def run_repeated_passage_removal(spark, rows: list[tuple], window: int) -> Counter:
    marked_rows = mark_repeated_passages(
        make_documents_df(spark, rows), window
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in marked_rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=120, deadline=None)
@given(repetitive_bytes, st.sampled_from([3, 40, 10_000]))
def test_buckets_are_bounded_and_concatenate_to_suffix_array(text, bucket_size):
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), bucket_size))
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_matches_require_full_window_within_document_boundaries(spark):
    rng = random.Random(1)
    full_window, too_short, split_passage = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (200, 199, 300)
    )
    texts = [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{too_short}6",
        f"7{too_short}8",
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "y" * 200, "z" * 201], start=20),
    ]
    actual = run_repeated_passage_removal(spark, rows, 200)
    assert actual == brute_force_repeated_passages(rows, 200)
    spans_by_doc_id = {doc_id: spans for doc_id, spans, _ in actual}
    assert [spans_by_doc_id[doc_id] for doc_id in range(20, 29)] == [
        ((1, 201),)
    ] * 2 + [()] * 6 + [((0, 201),)]


@pytest.mark.parametrize("window", [1, 13, 90])
def test_matches_brute_force_with_skewed_anchors_and_small_blocks(
    spark, monkeypatch, as_if_large, window
):
    limits = {
        "MAX_ANCHOR_BYTES": 4 * window,
        "BLOCK_BYTES": 2_000,
        "BUCKET_SUFFIXES": 200,
        "STRETCH_WINDOWS": 700,
    }
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    rng = random.Random(window)
    line = generate_text(rng, 11)
    passage = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 20)} {rng.choice([line, passage])} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    rows = list(
        enumerate(
            [*texts, *[duplicate_text] * 30, "abc" * 900, generate_text(rng, 500)]
        )
    )
    assert run_repeated_passage_removal(
        spark, rows, window
    ) == brute_force_repeated_passages(rows, window)


def test_removal_preserves_columns_utf8_boundaries_and_unaffected_documents(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    cleaned_df = remove_repeated_passages(docs)
    assert cleaned_df.columns == docs.columns
    row_counts = to_multiset(cleaned_df, "doc_id", "text")
    original_texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    assert all(
        row_counts[doc_id, original_texts[doc_id]] == 1
        for doc_id in (1, 2, 3, 4, 6, 9, 11)
    )
    cleaned_texts = {doc_id: text for doc_id, text in row_counts}
    assert (
        10 not in cleaned_texts
        and sum(doc_id == 6 for doc_id, _ in row_counts.elements()) == 1
    )
    assert (
        len(cleaned_texts[7]) < len(original_texts[7]) - 200
        and "�" not in cleaned_texts[7] + cleaned_texts[8]
    )
