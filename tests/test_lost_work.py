"""Test recovery from executor loss: task retries and lost cached blocks."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from brokerloom.operators.exports import extract_raw_users, find_rejected_lines
from brokerloom.periods import DayRange
from brokerloom.session import checkpoint_folder, materialize_with_count, work_folder
from brokerloom.sources.exports import open_landed_exports
from brokerloom.sources.table import Table
from tests.datasets import write_landing_export, collect_sorted


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the input rows unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    df = fail_first_task_attempt(spark.range(1000, numPartitions=3))
    table = Table(spark, tmp_path)
    assert table.append(df).rows == table.read().count() == 1000
    materialized_df, row_count = materialize_with_count(df)
    assert row_count == materialized_df.count() == 1000


def test_export_line_ids_are_stable_after_cache_loss_and_split_size_change(
    spark, tmp_path, configure
):
    records = [(str(user_id), "three\nshort\nlines") for user_id in range(10, 60)]
    write_landing_export(
        tmp_path,
        "users",
        "2024-08-01",
        "ID,City\n" + "\n".join(f'{key},"{city}"' for key, city in records),
    )
    configure("spark.sql.files.maxPartitionBytes", 150)
    with open_landed_exports(
        spark, str(tmp_path), "users", DayRange(date.min, date.max)
    ) as exports:
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        configure("spark.sql.files.maxPartitionBytes", 400)
        assert (
            collect_sorted(
                extract_raw_users(exports, find_rejected_lines(exports)), "id", "city"
            )
            == records
        )


def test_work_folder_is_under_the_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in work_folder(spark, "anything")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_an_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(session)
