from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brokerloom.llm import queries
from brokerloom.llm.corpus import read_table
from brokerloom.llm.quality_rules import (
    PRIOR_COUNT,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from tests.llm.samples import (
    LABELS,
    to_multiset,
    documents,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
    write_test_dataset,
)


def test_score_is_mean_log_ratio_over_unigrams_and_bigrams(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "a c")])
    n_buckets = 1000
    model = fit_likelihood_ratio(docs, F.col("doc_id") == 1, n_buckets)

    def ratio(trusted_count: int, raw_count: int) -> float:
        return (trusted_count + PRIOR_COUNT) / (
            3 * (raw_count + 1) / (6 + n_buckets) + PRIOR_COUNT
        )

    def log_ratio(trusted_count: int, raw_count: int) -> float:
        counts = [(1, 2), (1, 1), (1, 1), (0, 1), (0, 1), *[(0, 0)] * (n_buckets - 5)]
        return math.log(
            ratio(trusted_count, raw_count)
            / sum(ratio(t, r) * (r + 1) / (6 + n_buckets) for t, r in counts)
        )

    expected = {
        1: (log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3,
        2: (log_ratio(1, 2) + 2 * log_ratio(0, 1)) / 3,
    }
    actual = dict(
        apply_quality_rules(docs, model).select("doc_id", "log_ratio").collect()
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    quality_df = apply_quality_rules(
        docs, fit_likelihood_ratio(docs, F.lit(None).cast("boolean"))
    )
    assert set(to_multiset(quality_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_likelihood_ratio_rejects_low_quality_text_that_passes_base_rules(
    spark, sample_dir
):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_df.where(queries.label_is_held_out()), "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


@pytest.mark.parametrize("crowd", ["junk", "nearly equal junk", "clean", "trusted"])
def test_rejects_low_quality_text_when_a_third_of_rows_are_duplicates(
    spark, sample_dir, tmp_path, crowd
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    clean_text = min(
        (texts[row["doc_id"]] for row in labels if row["quality"]),
        key=lambda t: abs(len(words(t)) - 400),
    )
    # The low-quality text is synthetic test data.
    text = (
        " ".join(f"zq{number}x" for number in range(400))
        if "junk" in crowd
        else clean_text
    )
    duplicates = {
        -n: f"{text} {n}" if "nearly" in crowd else text
        for n in range(1, len(docs) // 2 + 1)
    }
    trusted_labels = [
        {"doc_id": doc_id, "quality": 1} for doc_id in duplicates if crowd == "trusted"
    ]
    data_dir = write_test_dataset(
        tmp_path,
        documents=documents((texts | duplicates).items()),
        labels=pa.Table.from_pylist(labels + trusted_labels, LABELS),
    )

    quality_df = queries.quality_verdicts(spark, data_dir)
    assert quality_df.count() == len(docs) + len(duplicates)
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    low_quality_counts = to_multiset(labelled_df.where("quality = 0"), "kept")
    high_quality_counts = to_multiset(
        labelled_df.where("quality = 1").where(queries.label_is_held_out()), "kept"
    )
    assert (
        low_quality_counts[(False,)] > 5 * low_quality_counts[(True,)]
        and high_quality_counts[(True,)] > 20 * high_quality_counts[(False,)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_duplicates_do_not_affect_model(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(
        "brokerloom.llm.quality_rules.MAX_BROADCAST_ROWS", broadcast_rows
    )
    rows = list(enumerate(dict.fromkeys(text for _, text, _ in make_edge_case_rows())))
    duplicates = rows[::3] * 5 + [(None, text) for _, text in rows[::4]]
    is_trusted = F.col("doc_id") % 2 == 0
    expected = fit_likelihood_ratio(
        make_documents_df(spark, rows, partitions=1), is_trusted, buckets=1000
    )
    assert (
        fit_likelihood_ratio(
            make_documents_df(spark, rows + duplicates), is_trusted, buckets=1000
        )
        == expected
    )
