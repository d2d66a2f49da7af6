from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from brokerloom.llm import mixing
from brokerloom.llm.mixing import weight_round_robin, mix_sources, weight_by_name
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

MAX_DOC_WORDS = 30
SOURCE_WEIGHTS = {"hot": 1.0, "plain": 2.0, "scarce": 6.0, None: 1.0}


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = (
        ["hot"] * 500
        + ["plain"] * 300
        + ["scarce"] * 40
        + [None] * 150
        + ["unweighted"] * 30
    )
    return [
        (doc_id, generate_text(rng, rng.randint(0, MAX_DOC_WORDS)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark) -> tuple[list, list]:
    mixed = mix_sources(
        make_documents_df(spark, make_skewed_rows()), weight_by_name(SOURCE_WEIGHTS)
    )
    return mixed.shares.collect(), mixed.documents.collect()


def test_sources_reach_targets_and_scarce_source_is_capped_at_three_epochs(mix):
    sampled_words = Counter()
    copy_counts = defaultdict(set)
    source_sizes = {}
    targets = {}
    for row in mix[0]:
        sampled_words[row.source] += row.taken
        copy_counts[row.source] |= {row.copies} if row.size else set()
        source_sizes[row.source], targets[row.source] = row.source_size, row.target
    budget = sum(len(words(text)) for _, text, _ in make_skewed_rows())
    budget_per_weight = (budget - 3 * source_sizes["scarce"]) / 4
    assert targets == {
        "hot": budget_per_weight,
        "plain": 2 * budget_per_weight,
        "scarce": 3 * source_sizes["scarce"],
        None: budget_per_weight,
        "unweighted": 0,
    }
    assert all(
        abs(sampled_words[source] - target) <= 2 * MAX_DOC_WORDS
        for source, target in targets.items()
    )
    assert budget - MAX_DOC_WORDS < sampled_words.total() <= budget
    assert copy_counts == {
        "hot": {0, 1},
        "plain": {1, 2},
        "scarce": {3},
        None: {1, 2},
        "unweighted": {0},
    }


def test_documents_are_ordered_by_virtual_finish_time(mix):
    shares, documents = mix
    assert Counter(row.doc_id for row in documents) == {
        row.doc_id: row.copies for row in shares if row.copies
    }
    cumulative_words, finish_times = Counter(), []
    for row in documents:
        cumulative_words[row.source] += len(words(row.text))
        finish_times.append(cumulative_words[row.source] / SOURCE_WEIGHTS[row.source])
    assert finish_times == sorted(finish_times)
    hot_doc_ids = [row.doc_id for row in documents if row.source == "hot"]
    assert hot_doc_ids != sorted(hot_doc_ids)


def test_mix_depends_on_seed_but_not_partitioning(spark, as_if_large, configure, mix):
    configure("spark.sql.shuffle.partitions", 5)
    docs = make_documents_df(spark, make_skewed_rows()[::-1], partitions=7)
    assert (
        mix_sources(docs, weight_by_name(SOURCE_WEIGHTS)).documents.collect() == mix[1]
    )
    assert (
        mix_sources(docs, weight_by_name(SOURCE_WEIGHTS), seed=1).documents.collect()
        != mix[1]
    )


def test_duplicate_rows_are_spread_throughout_output(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_AT_ONCE", 7)
    docs = make_documents_df(
        spark, [(n, f"text {n}") if n % 3 else (None, "the same") for n in range(300)]
    )
    mixed = mix_sources(docs, weight_round_robin([1])).documents.collect()
    assert Counter(map(tuple, mixed)) == to_multiset(docs)
    assert all(
        10 < sum(row.doc_id is None for row in mixed[start : start + 100]) < 60
        for start in (0, 100, 200)
    )


def test_excess_budget_includes_all_nonempty_edge_case_rows_in_every_epoch(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    mixed = mix_sources(
        docs, weight_round_robin([5, 2, 1]), budget_share=9.0, max_epochs=2
    )
    assert to_multiset(mixed.documents) == {
        row: 2 * n_rows for row, n_rows in to_multiset(docs).items() if words(row[1])
    }
    assert all(
        row.taken == 2 * row.size and row.target == 2 * row.source_size
        for row in mixed.shares.collect()
    )
