from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerloom.llm import count_exchange, language_model, queries
from brokerloom.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    extract_ngrams,
)
from brokerloom.llm.language_model import score_with_language_model
from tests.llm.samples import (
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)

SMOOTHING = Smoothing(max_trust=0.8, half_count=2.0)
OPEN, CLOSE = object(), object()


def brute_force_scores(
    rows: list[tuple], train_rows: list[tuple], order: int
) -> list[float]:
    """Compute reference scores by applying the interpolation formula to each token with its full n-gram context."""
    ngram_counts = Counter()
    context_counts = Counter()

    def to_ngrams(text: str | None) -> list[tuple]:
        tokens = (OPEN, *tokenize_lowercase(text), CLOSE)
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    for ngram in (ngram for row in train_rows for ngram in to_ngrams(row[1])):
        ngram_counts.update(ngram[start:] for start in range(len(ngram)))
        context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        context_count = context_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (context_count + vocab_size + 1)
        weight = (
            SMOOTHING.max_trust * context_count / (context_count + SMOOTHING.half_count)
        )
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    return [
        sum(math.log10(probability(ngram)) for ngram in to_ngrams(row[1]))
        for row in rows
    ]


@pytest.mark.parametrize(
    ("order", "team_size"), [(1, 1024), (2, 1024), (3, 1024), (4, 1024), (3, 4)]
)
def test_automaton_matches_brute_force_across_blocks(
    spark, monkeypatch, order, team_size
):
    monkeypatch.setattr(count_exchange, "TEAM_SIZE", team_size)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3_000)
    rng = random.Random(order)
    rows = [
        *make_edge_case_rows(),
        *(
            (20 + n, " ".join(rng.choices("aAbcd", k=rng.randint(0, 300))))
            for n in range(40)
        ),
    ]
    rows += [(70 + n, generate_text(rng, 60)) for n in range(20)]
    train_rows = [row for row in rows if row[0] is None or row[0] % 3]
    scores = score_with_language_model(
        make_documents_df(spark, rows), F.col("doc_id") % 3 == 0, order, SMOOTHING
    ).collect()
    actual = sorted((str(row.doc_id), row.score) for row in scores)
    expected = sorted(
        zip((str(row[0]) for row in rows), brute_force_scores(rows, train_rows, order))
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-9
    )


@pytest.mark.parametrize("history", [[], [1], [1, 2], [3, 3], [4, 1], [2, 4]])
def test_next_token_probabilities_sum_to_one(history):
    # Token 4 is absent from the training data, so it represents the out-of-vocabulary token.
    train_tokens = [1, 2, 3, 1, 2, END_TOKEN, 2, 2, 1, END_TOKEN, END_TOKEN]
    vocabulary = np.arange(5, dtype=np.uint64)
    total = 0
    for token in range(5):
        tokens = np.array([*train_tokens, *history, token, END_TOKEN], np.int32)
        levels = extract_ngrams(vocabulary, tokens, 3)
        train_ngram_ids = [level.ending_at[: len(train_tokens)] for level in levels]
        counts = [
            np.bincount(ids[ids >= 0], minlength=len(level.keys))
            for ids, level in zip(train_ngram_ids, levels)
        ]
        total += (
            10
            ** BackoffAutomaton(
                levels, counts, len(train_tokens) + 5, SMOOTHING
            ).traverse(tokens)[-2]
        )
    assert total == pytest.approx(1)


def test_scores_are_zero_without_training_data(spark):
    scores = score_with_language_model(
        make_documents_df(spark, make_edge_case_rows()[:6]), F.lit(True)
    ).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in scores
    ] == [(0, 0, 0, 0)] * 6


def test_context_improves_scores_for_most_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.5
    )
