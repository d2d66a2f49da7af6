from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from brokerloom.llm.corpus import read_table, store
from brokerloom.llm.pieces import decode_pieces
from tests.llm.samples import (
    to_multiset,
    documents,
    make_labelled_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_test_dataset,
)


def test_each_stage_handles_its_injected_rows(spark, tmp_path):
    rng, (labelled_docs, labels) = random.Random(9), make_labelled_corpus()
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    injected_rows = [
        (20, f"{generate_text(rng, 40)} snork blargh {generate_text(rng, 40)} zibble"),
        (21, original),
        (22, original),
        (23, f"{original} and a little more"),
        (24, f"{generate_text(rng, 90)}1{passage}1{generate_text(rng, 90)}"),
        (25, f"{generate_text(rng, 90)}2{passage}"),
    ]
    corpus = pa.concat_tables(
        [documents([*make_edge_case_rows(), *injected_rows]), labelled_docs]
    )
    data_dir = write_test_dataset(tmp_path, documents=corpus, labels=labels)

    results = [with_conflicting_columns(read_table(spark, data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, passages_removed, mixed = (
        to_multiset(result, "doc_id", "text") for result in results[:-1]
    )

    def get_doc_ids(rows: Counter) -> set:
        return {doc_id for doc_id, _ in rows}

    assert get_doc_ids(raw - non_toxic) == {
        20,
        *(row["doc_id"] for row in labels.to_pylist() if row["toxic"]),
    }
    assert get_doc_ids(non_toxic - deduplicated) == {5, 6, 22, 23}
    assert get_doc_ids(deduplicated - passages_removed) == {7, 8, 10, 24, 25}
    assert all(
        passages_removed[doc_id, text.replace(passage, "")] == 1
        for doc_id, text in injected_rows[4:]
    )
    assert results[3].filter("n_chars != char_length(text)").isEmpty()
    assert set(mixed) < set(passages_removed) and max(mixed.values()) == 3
    assert to_multiset(decode_pieces(results[-1]), "doc_id", "text") == mixed


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result.isEmpty()
