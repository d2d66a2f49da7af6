from __future__ import annotations

import pytest

from brokerloom.llm import queries, sql
from tests.comparing import assert_tables_equal
from tests.llm.samples import run_duckdb_query

QUERIES_WITH_SQL = [
    "repeated_passages",
    "language_model_scores",
    "source_mix",
    "nearest_vectors",
    "quality_verdicts",
]
QUERIES_WITHOUT_SQL = [
    "quality_scores",
    "piece_encodings",
    "training_shards",
    "near_duplicate_classes",
    "toxicity_scores",
]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = run_duckdb_query(
        data_dir, (sql.FULL_RESULT_QUERIES | sql.LEADING_COLUMN_QUERIES)[name]
    )
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert actual.column_names[: expected.num_columns] == expected.column_names
    exact_columns = [
        column
        for column in expected.column_names
        if column not in ("base_score", "target")
    ]
    assert_tables_equal(actual.select(exact_columns), expected.select(exact_columns))
    for column in set(expected.column_names) - set(exact_columns):
        sort_keys = [(key, "ascending") for key in (*exact_columns, column)]
        actual_values, expected_values = (
            table.sort_by(sort_keys)[column].to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, name):
    assert getattr(queries, name)(spark, empty_corpus_dir).collect() == []
