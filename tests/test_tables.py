"""Test table storage guarantees: loads are atomic and idempotent, and other writers' files are never deleted."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from brokerloom.periods import DayRange
from brokerloom.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, schema
from brokerloom.sources.files import Journal
from brokerloom.sources.table import Table
from tests.datasets import make_df, collect_sorted

EVENTS_SCHEMA = schema(id=BIGINT, time=TIMESTAMP_NTZ)


def test_append_matches_columns_by_name_without_rewriting_existing_files(
    spark, tmp_path
):
    table = Table(spark, tmp_path, schema(id=BIGINT, note=TEXT))
    table.append(make_df(spark, "note STRING, id INT", [("first", 1)]))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    table.append(spark.range(2, 3))
    assert collect_sorted(Table(spark, tmp_path).read()) == [(1, "first"), (2, None)]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    first_load = Table(spark, tmp_path).append(spark.range(2), "monday")
    assert Table(spark, tmp_path).append(spark.range(5), "monday") == first_load
    assert Table(spark, tmp_path).row_count() == 2


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(
            table,
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('planted')) AS id"
            ),
        )
    assert collect_sorted(Table(spark, tmp_path).read()) == [(0,), (1,)]


def test_replace_can_read_from_same_table_and_change_schema(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1, 2))
    table.replace(table.read().selectExpr("string(id * 2) AS doubled"))
    assert table.read().first().asDict() == {"doubled": "2"}


def test_discard_superseded_deletes_only_directories_written_by_same_run(
    spark, tmp_path
):
    shared_dir = tmp_path / "shared"
    table_dir = tmp_path / "table"
    spark.range(3).write.parquet(str(shared_dir))
    table = Table(spark, table_dir)
    table.start_from(str(shared_dir))
    other_load = Table(spark, table_dir).append(spark.range(1))
    own_load = table.append(spark.range(1))
    table.replace(spark.range(7))
    table.discard_superseded()
    assert not (table_dir / own_load.parts[0].location).exists()
    assert [Path(path) for path in table.superseded_paths()] == [
        table_dir / other_load.parts[0].location
    ]
    assert (spark.read.parquet(str(shared_dir)).count(), table.read().count()) == (3, 7)


def test_date_filter_handles_shared_files_and_null_timestamps(spark, tmp_path):
    df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(0, None), *((day, datetime(2025, 1, day, 23, 59)) for day in (1, 2, 3))],
    )
    df.write.parquet(str(tmp_path / "shared"))
    table = Table(spark, tmp_path / "table", EVENTS_SCHEMA, dated_by="time")
    table.start_from(str(tmp_path / "shared"))
    table.append(df)
    assert collect_sorted(
        table.read(DayRange(date(2025, 1, 2), date(2025, 1, 2))), "id"
    ) == [(2,), (2,)]
    assert collect_sorted(table.read({None, date(2025, 1, 3)}), "id") == [
        (0,),
        (0,),
        (3,),
        (3,),
    ]


def test_date_filter_prunes_files_for_other_dates(spark, tmp_path):
    table = Table(spark, tmp_path, EVENTS_SCHEMA, dated_by="time")
    loads = [
        table.append(make_df(spark, EVENTS_SCHEMA, [(day, datetime(2025, 1, day))]))
        for day in (1, 2, 3)
    ]
    for days in ({date(2025, 1, 2)}, DayRange(date(2025, 1, 2), date(2025, 1, 2))):
        assert {Path(file).parent.name for file in table.read(days).inputFiles()} == {
            loads[1].parts[0].location
        }


def test_skewed_date_is_written_by_multiple_tasks(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-01-01' AS time"
    )
    table = Table(spark, tmp_path, EVENTS_SCHEMA, dated_by="time")
    table.replace(df)
    assert len(table.read({date(2025, 1, 1)}).inputFiles()) == 8


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, tmp_path)
    second_writer = Journal(spark, tmp_path)
    first_writer.record({"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.record({"writer": 2})
    assert second_writer.entries() == [{"writer": 1}]
