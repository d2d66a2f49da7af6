"""Test that the jobs that load exports avoid redundant scans and recomputation. All data is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from brokerloom.jobs.backfill import backfill
from brokerloom.jobs.maintenance import recreate_tables
from brokerloom.periods import DayRange
from brokerloom.session import materialize
from brokerloom.sources import exports
from brokerloom.sources.table import Table
from brokerloom.sources.warehouse import Warehouse
from tests.datasets import make_df, write_landing_export, staged, collect_sorted

AUGUST_1 = date(2024, 8, 1)
AUGUST_31 = date(2024, 8, 31)
PARSEABLE_ROWS = [{"position_id": "1", "gross_pnl": "$5"}] * 2 + [
    {"position_id": "x", "asset": ""},
    {},
]
MALFORMED_ROWS = [{"position_id": "1", "gross_pnl": "junk"}] * 2 + [{"gross_pnl": ""}]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.mark.parametrize("broadcast_limit", [exports.MAX_BROADCAST_LINE_IDS, 0])
def test_headers_and_records_are_reassembled_in_one_scan(
    spark, tmp_path, monkeypatch, as_if_large, broadcast_limit
):
    records = [
        "1,a",
        "1,a",
        "",
        '2,"three\n\nlines"',
        '3,"two\nlines"',
        '4,shut"',
        ",",
        '5,"never closed',
        "6,b",
    ]
    write_landing_export(
        tmp_path, "trades", "2024-08-01", "\n".join(['User ID,"Asset\n"', *records])
    )
    scan_counts = []

    def spy_materialize(df):
        scan_counts.append(
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("InMemoryRelation")
        )
        return materialize(df)

    monkeypatch.setattr(exports, "materialize", spy_materialize)
    monkeypatch.setattr(exports, "MAX_BROADCAST_LINE_IDS", broadcast_limit)
    with exports.open_landed_exports(
        spark, str(tmp_path), "trades", DayRange(AUGUST_1, AUGUST_31)
    ) as landed:
        assert collect_sorted(landed.files, "header_text") == [('User ID,"Asset\n"',)]
        assert collect_sorted(landed.lines, "line_text") == sorted(
            (record,) for record in records
        )
    assert scan_counts == [1]


def make_august_trades(spark, days):
    """Build a trade at 23:59:59 on each given day, using the day as its ID. None gives a null ID and timestamp."""
    rows = [(day, day and datetime(2024, 8, day, 23, 59, 59)) for day in days]
    return make_df(spark, "position_id BIGINT, position_created TIMESTAMP_NTZ", rows)


def test_backfill_reads_only_required_directories(
    spark, tmp_path, warehouse, monkeypatch
):
    warehouse.table("trades").replace(make_august_trades(spark, range(1, 32)))
    lines = [
        "Position ID,Position created,Gross PNL",
        "50,2024-08-13,",
        "51,2024-08-13,junk",
    ]
    write_landing_export(tmp_path / "retried", "trades", "2024-08-11", "\n".join(lines))
    written_dfs = {}
    original_write_files = Table._write_files

    def spy_write_files(table, df, pending):
        written_dfs[table._folder.path.removeprefix(f"{warehouse.root}/")] = df
        return original_write_files(table, df, pending)

    monkeypatch.setattr(Table, "_write_files", spy_write_files)
    backfill(
        spark,
        str(tmp_path / "retried"),
        warehouse.root,
        DayRange(date(2024, 8, 5), date(2024, 8, 20)),
    )
    stored_files = [
        file for file in written_dfs["trades"].inputFiles() if warehouse.root in file
    ]
    assert collect_sorted(spark.read.parquet(*stored_files), "position_id") == [
        (day,) for day in range(19, 26)
    ]
    plan = (
        written_dfs["quarantine/backfill_trades_rows"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"PartitionFilters: \[isnotnull\(reason", plan)


def test_backfill_preserves_duplicates_other_dates_and_null_timestamps_in_any_layout(
    spark, tmp_path, warehouse
):
    table = warehouse.table("trades")
    make_august_trades(spark, [None, 4, 5]).write.parquet(str(tmp_path / "shared"))
    table.start_from(str(tmp_path / "shared"))
    for days in ([None, 6], [11, 12, 12], [5, 11]):
        table.append(make_august_trades(spark, days))
    lines = [
        "Position ID,Position created",
        "50,2024-08-05",
        "50,2024-08-05",
        "50,2024-08-06",
        ",2024-08-07",
        "51,",
    ]
    write_landing_export(tmp_path / "retried", "trades", "2024-08-05", "\n".join(lines))
    backfill(
        spark,
        str(tmp_path / "retried"),
        warehouse.root,
        DayRange(date(2024, 8, 5), date(2024, 8, 11)),
    )
    assert [key for (key,) in collect_sorted(table.read(), "position_id")] == [
        None,
        None,
        None,
        4,
        12,
        12,
        50,
        50,
    ]
    assert table.row_count() == 8
