from __future__ import annotations

import operator
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerloom.llm import queries
from brokerloom.llm.corpus import read_table
from brokerloom.llm.piece_lattice import (
    Lattice,
    find_best_path_states,
    split_into_chunks,
    max_plus,
    prefix_scan,
)
from brokerloom.llm.piece_model import PieceModel, read_model, add_leading_space
from brokerloom.llm.pieces import decode_pieces, encode_pieces
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "a",
    "=",
    "-",
    "the",
    "tion",
    "in",
    "é",
    "漢",
    "🙂",
    "\r\n",
    ";",
    "▁",
    "ā",
    "1",
    "international",
]
edge_case_texts = st.lists(
    st.tuples(
        st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 45])
    ),
    max_size=14,
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(read_model())


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_matches_accumulate(length):
    letters = list("abcdefghi"[:length])
    assert prefix_scan(letters, operator.add) == list(accumulate(letters))


@settings(max_examples=150, deadline=None)
@given(edge_case_texts.filter(bool), st.sampled_from([16, 17, 23, 64]))
def test_chunked_encoding_matches_sentencepiece(model, library, text, chunk_chars):
    lattices = [
        Lattice(model, chunk)
        for chunk in split_into_chunks(text, chunk_chars, model.longest_piece)
    ]
    matrices = [lattice.transfer_matrix() for lattice in lattices]
    assert np.isfinite(prefix_scan(matrices, max_plus)[-1]).sum() == 1
    states = find_best_path_states(matrices)
    token_ids = []
    for head, body, tail in map(Lattice.backtrace, lattices, states, states[1:]):
        token_ids += head + model.encode_one(body) + tail
    assert token_ids == library.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_texts | st.text(), max_size=4))
def test_encoding_by_distinct_words_matches_sentencepiece(model, library, texts):
    token_ids = model.encode(add_leading_space(pa.array(texts, pa.string())))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encodes_edge_case_and_oversized_rows(spark, library):
    long_word = "".join(random.Random(1).choices(["th", "e", "in", "er", "re"], k=700))
    rows = [*make_edge_case_rows(), (20, long_word), (21, "a▁b"), (22, "a▁ b " * 99)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    encoded_df = encode_pieces(
        docs.withColumn("token_ids", docs["lang"]), chunk_chars=300
    )
    assert encoded_df.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    actual = encoded_df.collect()
    assert sorted(str((row.doc_id, row.text)) for row in actual) == sorted(
        str(row[:2]) for row in rows
    )
    assert all(row.token_ids == library.encode(row.text or "") for row in actual)
    assert {row.doc_id for row in actual if not row.round_trip} == {21, 22}


def test_sample_corpus_round_trips_losslessly(spark, sample_dir, library):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    decoded = (
        decode_pieces(queries.piece_encodings(spark, sample_dir)).toArrow().to_pylist()
    )
    assert {row["doc_id"]: row["text"] for row in decoded} == texts
    assert all(
        row["round_trip"] and row["token_ids"] == library.encode(row["text"])
        for row in decoded
    )


def test_decoding_special_tokens_and_invalid_utf8_matches_sentencepiece(spark, library):
    # The lone byte 0xE2 is intentionally invalid UTF-8.
    sequences = [
        [],
        [1, *library.encode("two words"), 2],
        [0],
        [library.piece_to_id("<0xE2>"), *library.encode("x")],
    ]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in [*sequences, None, [None]]],
        "token_ids ARRAY<INT>",
    )
    assert [row.text for row in decode_pieces(df).collect()] == [
        *map(library.decode, sequences),
        None,
        "",
    ]
