"""Check that results are unchanged when tasks fail after producing output and are retried, as on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from brokerloom.llm.language_model import score_with_language_model
from brokerloom.llm.pieces import encode_pieces
from brokerloom.llm.repeated_passages import remove_repeated_passages
from brokerloom.llm.token_shards import read_token_shards, write_token_shards
from brokerloom.session import work_folder
from tests.llm.samples import make_documents_df, make_edge_case_rows


def shards_read_back(docs):
    path = work_folder(docs.sparkSession, "shards")
    write_token_shards(docs, path, sequence_length=64, sequences_per_shard=400, waves=1)
    return read_token_shards(docs.sparkSession, path)


def scored(docs):
    return score_with_language_model(docs, F.col("doc_id") == 7)


@pytest.mark.parametrize(
    "operator", [shards_read_back, scored, remove_repeated_passages, encode_pieces]
)
def test_python_tasks_are_idempotent_on_retry(spark, monkeypatch, operator):
    docs = make_documents_df(spark, make_edge_case_rows())
    expected = sorted(map(str, operator(docs).collect()))
    original_map_in_arrow = type(docs).mapInArrow

    def fail_first_task_attempt(df, func, schema):
        def fail_after_last_batch(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("planted failure")

        return original_map_in_arrow(df, fail_after_last_batch, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", fail_first_task_attempt)
    assert sorted(map(str, operator(docs).collect())) == expected
