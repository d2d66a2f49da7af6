from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brokerloom.llm import quality_classifier, queries
from brokerloom.llm.corpus import read_table
from brokerloom.llm.network import fit_network
from brokerloom.llm.quality_classifier import (
    EMBEDDING_DIM,
    learn_word_vectors,
    pool_word_vectors,
)
from brokerloom.llm.toxicity import fit_toxicity_model, remove_toxic, score_toxicity
from brokerloom.llm.training import sample_labelled, sigmoid
from tests.llm.samples import (
    TOXIC_WORDS,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_test_dataset,
)

CLASSIFIERS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


@pytest.mark.parametrize("query, label, threshold", CLASSIFIERS)
def test_held_out_precision_and_recall_are_high_for_both_classes(
    spark, data_root, query, label, threshold
):
    data_dir = f"{data_root}/sf0.1"
    scores = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(scores, label, "predicted")
    for positive, negative in ((0, 1), (1, 0)):
        tp = confusion_matrix[positive, positive]
        assert (
            tp / (tp + confusion_matrix[positive, negative]) > 0.9
            and tp / (tp + confusion_matrix[negative, positive]) > 0.9
        )


@pytest.mark.parametrize("query, label, threshold", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text_and_training_labels(
    spark, odd_corpus_dir, tmp_path, configure, query, label, threshold
):
    scores = to_multiset(query(spark, odd_corpus_dir))
    assert (
        scores.total()
        == pq.read_metadata(f"{odd_corpus_dir}/documents.parquet").num_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for _, _, score, predicted in scores
    )

    flipped_label = F.when(queries.label_is_held_out(), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    docs = read_table(spark, odd_corpus_dir, "documents").withColumns(
        {"lang": F.lit("?"), "source": F.lit("?")}
    )
    labels = read_table(spark, odd_corpus_dir, "labels").withColumn(
        label, flipped_label
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        to_multiset(
            query(
                spark,
                write_test_dataset(
                    tmp_path, documents=docs.toArrow(), labels=labels.toArrow()
                ),
            )
        )
        == scores
    )


def test_sample_is_capped_per_class_and_weights_restore_class_distribution(spark):
    docs = make_documents_df(spark, [(n % 100, f"text {n}") for n in range(300)])
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id < 20) AS label")
    sample = sample_labelled(docs, labels, max_rows_per_class=10)
    classes = np.array([row.label for row in sample.rows.collect()])
    assert np.bincount(classes).tolist() == [10, 10]
    assert np.average(classes, weights=sample.weights(classes)) == pytest.approx(0.2)


def test_words_with_same_context_get_same_vector(spark):
    rows = list(
        enumerate(["the cat sat", "the DOG sat", "buy pills now", "cat", "now"] * 3)
    )
    vectors = learn_word_vectors(make_documents_df(spark, rows, partitions=1))
    cat, dog, pills = pool_word_vectors(pa.array(["cat", "dog", "pills"]), vectors)[
        :, :EMBEDDING_DIM
    ]
    assert cat @ dog == pytest.approx(1) and cat @ pills < 0.5
    assert np.array_equal(
        vectors, learn_word_vectors(make_documents_df(spark, rows, partitions=4))
    )


def test_tree_aggregation_preserves_sums_of_mixed_integer_widths(spark, monkeypatch):
    rows = list(
        enumerate(
            f"{'ka lo ' * repeats} ka mi"
            for repeats in (1, 50, 60, 70, 9_000, 9_000, 40_000)
        )
    )
    single_partition_vectors = learn_word_vectors(
        make_documents_df(spark, rows, partitions=1)
    )
    monkeypatch.setattr(quality_classifier, "TASKS_PER_TEAM", 2)
    assert np.array_equal(
        single_partition_vectors,
        learn_word_vectors(make_documents_df(spark, rows, partitions=5)),
    )


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    network = fit_network(features[:8_000], labels[:8_000], np.ones(8_000))
    assert np.abs(network.predict(features[8_000:]) - true_probs[8_000:]).mean() < 0.04


def test_detects_toxic_words_at_end_of_long_text(spark, odd_corpus_dir):
    model = queries.fit_default_toxicity_model(spark, odd_corpus_dir)
    rng = random.Random(8)
    long_text = generate_text(rng, 20_000)
    toxic_suffix = " ".join(
        f"{word.upper()}! {generate_text(rng, 3)}" for word in TOXIC_WORDS * 20
    )
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (20, long_text),
                (21, f"{long_text} {toxic_suffix}"),
            ],
        )
    )
    docs = docs.withColumn("score", F.lit("mine"))
    assert to_multiset(remove_toxic(docs, model)) == to_multiset(
        docs.filter(~F.col("doc_id").eqNullSafe(21))
    )


@pytest.mark.parametrize("n_labels", [0, 5])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, n_labels):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = fit_toxicity_model(
        docs, spark.range(n_labels).selectExpr("id AS doc_id", "0 AS label")
    )
    assert to_multiset(score_toxicity(docs, model), "predicted") == {
        (0,): len(make_edge_case_rows())
    }
