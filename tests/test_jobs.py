"""Test batch job output, reporting, quarantine and failure recovery. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from brokerloom.books import BrokerTables
from brokerloom.jobs import incremental, maintenance, marketing
from brokerloom.jobs.strict_loads import load_with_constraints
from brokerloom.schemas import ENTITIES
from brokerloom.sources.files import Journal
from brokerloom.sources.warehouse import Warehouse
from tests.datasets import books, write_landing_export, staged, collect_sorted

AUGUST_1 = date(2024, 8, 1)
AUGUST_31 = date(2024, 8, 31)
SEPTEMBER_30 = date(2024, 9, 30)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path):
    """Write synthetic exports with a malformed file, a row with extra fields and an unparseable amount."""
    landing_dir = tmp_path / "landing"
    for record_id, day in enumerate(("2024-08-01", "2024-09-01"), start=1):
        write_landing_export(landing_dir, "users", day, f"ID\n{record_id}")
        write_landing_export(
            landing_dir,
            "deposits",
            day,
            f"Transaction ID,Transaction amount\n{record_id},$5\n8,junk",
        )
        write_landing_export(
            landing_dir,
            "trades",
            day,
            f"Position ID\n{record_id}\n{record_id}\n9,surplus",
        )
    write_landing_export(
        landing_dir,
        "users",
        "2024-08-01",
        "ID\n7\n8,surplus",
        name="second-attempt.csv",
    )
    return str(landing_dir)


def read_stored_ids(warehouse: Warehouse) -> dict[str, list[int]]:
    tables = Warehouse(warehouse.spark, warehouse.root).books().by_name()
    return {
        name: [key for (key,) in collect_sorted(df, ENTITIES[name].key)]
        for name, df in tables.items()
    }


def test_daily_batches_load_exactly_once_despite_crashes(spark, warehouse, crash_at):
    trades = [("1", "1", 1), ("2", "2", 1), ("3", "2", 2), (None, "1", 2)]
    batches = BrokerTables(
        staged(spark, "users", [{"id": "1"}, {"id": "2", "batch_no": 2}]),
        staged(spark, "deposits", [{"transaction_id": "1", "user_id": "9"}]),
        staged(
            spark,
            "trades",
            [
                dict(zip(("position_id", "user_id", "batch_no"), trade))
                for trade in trades
            ],
        ),
    )
    for crash_point in (
        "batch_log/0",
        "warehouse/deposits",
        "quarantine/staged_trades",
    ):
        with crash_at(crash_point):
            incremental.load_batches(Warehouse(spark, warehouse.root), batches)
    for _ in range(2):
        incremental.load_batches(Warehouse(spark, warehouse.root), batches)

    assert read_stored_ids(warehouse) == {
        "users": [1, 2],
        "deposits": [1],
        "trades": [1, 3],
    }
    rejected_df = warehouse.quarantine("staged_trades").read()
    assert collect_sorted(rejected_df, "position_id", "reason") == [
        (None, "missing_id"),
        ("2", "unknown_user"),
    ]
    assert [
        tuple(entry.values())
        for entry in Journal(spark, f"{warehouse.root}/batch_log/0").entries()
    ] == [
        (1, "users", 1, 0, 1, 1),
        (1, "deposits", 1, 0, 1, 1),
        (1, "trades", 2, 1, 1, 1),
        (2, "users", 1, 0, 1, 2),
        (2, "trades", 2, 1, 1, 2),
    ]


def test_reset_deletes_rows_and_files_and_is_repeatable(spark, tmp_path, warehouse):
    maintenance.recreate_tables(warehouse)
    commit = warehouse.table("users").append(spark.range(3).toDF("user_id"))
    maintenance.recreate_tables(warehouse)
    assert read_stored_ids(warehouse) == dict.fromkeys(ENTITIES, [])
    assert not (tmp_path / "warehouse/users" / commit.parts[0].location).exists()


def test_publishing_overwrites_previous_segments(spark, warehouse):
    maintenance.replace_tables(
        warehouse,
        books(spark, users=[{"user_id": 1, "registered": datetime(2025, 1, 1)}]),
    )
    assert marketing.publish_segments(warehouse, datetime(2025, 1, 2)).count() == 1
    assert marketing.publish_segments(warehouse, datetime(2025, 2, 1)).count() == 0


def test_bulk_and_single_segment_publishing_store_the_same_table(spark, warehouse):
    new_user = {
        "user_id": 1,
        "registered": datetime(2025, 1, 1),
        "email": "ann@example.test",
    }
    maintenance.replace_tables(warehouse, books(spark, users=[new_user]))
    bulk_row = (
        marketing.publish_segments(warehouse, datetime(2025, 1, 2)).first().asDict()
    )
    marketing.publish_segment_table(
        warehouse, warehouse.books(), "new_users", datetime(2025, 1, 2)
    )
    assert (
        marketing.get_segment_table(warehouse, "new_users").read().first().asDict()
        == bulk_row
    )


def test_batches_reload_after_reset_by_another_run(spark, warehouse):
    batches = BrokerTables(
        staged(spark, "users", [{"id": "1"}]),
        staged(spark, "deposits", [{"transaction_id": "2", "user_id": "1"}]),
        staged(spark, "trades", [{"position_id": "3", "user_id": "1"}]),
    )
    incremental.load_batches(Warehouse(spark, warehouse.root), batches)
    warehouse.table("live/sessions").append(spark.range(3))
    maintenance.recreate_tables(Warehouse(spark, warehouse.root))
    assert incremental.read_load_log(Warehouse(spark, warehouse.root)).isEmpty()
    assert warehouse.table("live/sessions").read().isEmpty()
    incremental.load_batches(Warehouse(spark, warehouse.root), batches)
    assert read_stored_ids(warehouse) == {"users": [1], "deposits": [2], "trades": [3]}


def test_replaying_a_strict_load_does_not_duplicate_facts(spark, warehouse):
    batches = BrokerTables(
        staged(
            spark,
            "users",
            [
                {"id": "1", "email": "É@example.test"},
                {"id": "2", "email": "é@example.test"},
            ],
        ),
        staged(
            spark,
            "deposits",
            [{"transaction_id": key, "user_id": "1"} for key in "556"],
        ),
        staged(
            spark,
            "trades",
            [{"position_id": "7", "user_id": user_id} for user_id in "21"],
        ),
    )
    initial_outcomes = [
        outcome
        for _, _, _, outcome, _ in collect_sorted(
            load_with_constraints(warehouse, batches)
        )
    ]
    assert initial_outcomes == [
        "loaded",
        "duplicate_key",
        "loaded",
        "unknown_user",
        "loaded",
        "loaded",
        "duplicate_email",
    ]
    reloaded_df = load_with_constraints(warehouse, batches).filter("outcome = 'loaded'")
    assert collect_sorted(reloaded_df, "table_name", "record_id") == [("users", 1)]
    assert read_stored_ids(warehouse) == {
        "users": [1],
        "deposits": [5, 6],
        "trades": [7],
    }
    assert (
        collect_sorted(warehouse.quarantine("staged_deposits").read(), "reason")
        == [("duplicate_key",)] * 4
    )
