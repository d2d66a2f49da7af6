"""Data skew tests: a third of the rows are identical, and every operator uses its large-table code path."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.llm import corpus
from brokerloom.llm.corpus import with_row_key, deduplicate_by_key
from brokerloom.llm.jaccard_join import cluster_near_duplicates
from brokerloom.llm.mixing import weight_round_robin, mix_sources
from brokerloom.llm.pieces import encode_pieces
from brokerloom.llm.repeated_passages import mark_repeated_passages
from tests.llm.samples import to_multiset, make_documents_df, generate_text

NUM_COPIES = 60


@pytest.fixture
def docs(spark, as_if_large, monkeypatch) -> DataFrame:
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(8)
    hot_row = (0, generate_text(rng, 90), None)
    return make_documents_df(
        spark,
        [
            (n, generate_text(rng, 20), "web") if n % 3 else hot_row
            for n in range(3 * NUM_COPIES)
        ],
        partitions=8,
    )


def collect_hot_rows_with_partition_id(df: DataFrame) -> list:
    return [
        row
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if row.doc_id == 0
    ]


def test_deduplication_keeps_one_row_per_key(docs):
    assert to_multiset(
        deduplicate_by_key(with_row_key(docs)).select("row.*")
    ) == to_multiset(docs.distinct())


def test_clustering_spreads_hot_rows_across_partitions(docs):
    hot_rows = collect_hot_rows_with_partition_id(cluster_near_duplicates(docs))
    assert [(row.class_size, row.n_links) for row in hot_rows] == [
        (NUM_COPIES, NUM_COPIES - 1)
    ] * NUM_COPIES
    assert len({row.task for row in hot_rows}) > 2


def test_passage_removal_spreads_hot_rows_across_partitions(docs):
    hot_rows = collect_hot_rows_with_partition_id(mark_repeated_passages(docs))
    assert [row.kept_text for row in hot_rows] == [""] * NUM_COPIES
    assert len({row.task for row in hot_rows}) > 2


def test_encoding_spreads_oversized_hot_rows_across_partitions(docs):
    hot_rows = collect_hot_rows_with_partition_id(encode_pieces(docs, chunk_chars=256))
    assert (
        len(hot_rows[0].text) > 256
        and [row.round_trip for row in hot_rows] == [True] * NUM_COPIES
    )
    assert len({row.task for row in hot_rows}) > 2


def test_mixing_treats_duplicates_as_separate_documents(docs):
    mix = mix_sources(docs, weight_round_robin([1]), budget_share=5.0, max_epochs=2)
    assert to_multiset(mix.documents) == to_multiset(docs) + to_multiset(docs)
