"""Test that streaming results match batch results regardless of arrival order, crashes and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from brokerloom.queries import sql
from brokerloom.schemas import BIGINT, DEPOSITS, TIMESTAMP_NTZ, TRADES, schema
from brokerloom.sources.warehouse import Warehouse
from brokerloom.streaming import stores
from brokerloom.streaming.ingestion import TradeRouter, UserStream, WarehouseStream
from brokerloom.streaming.reports import SegmentStream, SessionStream
from tests.datasets import make_df, staged, collect_sorted

NOON = datetime(2025, 5, 30, 12)


def build_invalid_rows_sql(table_name: str, key_column: str) -> str:
    typed_sql = sql.statement(f"typed_{table_name}", f"staged_{table_name}")
    return (
        f"FROM ({typed_sql}) WHERE NOT sound OR {key_column} IS NULL OR user_id IS NULL"
    )


HISTORY_RANGE_PREDICATE = "chunk_start BETWEEN '2024-08-01' AND '2025-05-31'"
# Maps each stream's quarantine tables to reference queries whose row counts they must match.
QUARANTINE_QUERIES = {
    "stream_user_upsert": {"staged_users": build_invalid_rows_sql("users", "user_id")},
    "stream_load_to_report": {
        "staged_users": build_invalid_rows_sql("users", "user_id"),
        "staged_deposits": build_invalid_rows_sql("deposits", "transaction_id"),
        "staged_trades": build_invalid_rows_sql("trades", "position_id"),
    },
    "stream_trades_known_users": {
        "live_trades": f"FROM ({sql.statement('stream_trades_known_users')}) WHERE outcome != 'loaded'"
    },
    "stream_roi_latest": {
        "roi_pages": f"FROM ({sql.statement('page_rejects')}) t(source) WHERE source LIKE 'roi%'"
    },
    "stream_trade_exports": {
        "trades_lines": f"""FROM ({sql.statement('split_lines')})
            WHERE report = 'trades' AND {HISTORY_RANGE_PREDICATE} AND (header IS NULL OR len(fields) > len(header))""",
        "trades_rows": f"""
            WITH ingested AS (SELECT NULL AS row_id, NULL AS batch_no, * FROM ({sql.statement('ingest_trade_exports')}))
            FROM ({sql.statement('typed_trades', 'ingested')}) WHERE NOT sound""",
    },
}


def test_late_arriving_trade_merges_two_existing_sessions(spark, tmp_path):
    job = SessionStream(Warehouse(spark, tmp_path))

    def process_batch(*minutes: int) -> list[tuple]:
        trades = [
            {"user_id": 1, "position_created": NOON + timedelta(minutes=minute)}
            for minute in minutes
        ]
        job.process(make_df(spark, TRADES, trades), load_id=str(minutes))
        return collect_sorted(job.read(), "session_start", "trade_count")

    assert process_batch(0, 60) == [(NOON, 1), (NOON + timedelta(hours=1), 1)]
    assert process_batch(30) == [(NOON, 3)]


def test_segment_stream_adds_and_removes_labels_and_recovers_from_crash(
    spark, tmp_path, crash_at
):
    job = SegmentStream(
        Warehouse(spark, tmp_path / "warehouse"),
        make_df(spark, "user_id BIGINT", [(1,)]),
        NOON,
    )
    deposit = {"user_id": 1, "transaction_type": "deposit", "transaction_created": NOON}
    make_df(spark, DEPOSITS, [deposit, deposit]).write.parquet(
        str(tmp_path / "deposits")
    )

    def append_trade(pnl: float) -> None:
        row = {
            "user_id": 1,
            "position_created": NOON - timedelta(days=20),
            "net_pnl_real": pnl,
        }
        make_df(spark, TRADES, [row]).write.parquet(
            str(tmp_path / "trades"), mode="append"
        )

    def run_stream() -> list[tuple]:
        deposits = spark.readStream.schema(DEPOSITS).parquet(str(tmp_path / "deposits"))
        trades = spark.readStream.schema(TRADES).parquet(str(tmp_path / "trades"))
        job.start([deposits, trades], str(tmp_path / "progress")).awaitTermination()
        return collect_sorted(job.read(), "segment", "net_pnl_real")

    append_trade(5.0)
    assert run_stream() == [("Ganhadores 30 Dias", 5.0)]
    append_trade(-7.0)
    with crash_at("live/segments"):
        run_stream()
    assert run_stream() == [("Perdedores 30 Dias", -2.0)]
    append_trade(2.0)
    assert run_stream() == []


def test_compaction_does_not_rewrite_parts_for_unchanged_dates(spark, tmp_path):
    table_schema = schema(time=TIMESTAMP_NTZ, value=BIGINT)
    old_time = NOON - timedelta(days=100)
    keyed_table = stores.KeyedTable(
        Warehouse(spark, tmp_path),
        "live/values",
        table_schema,
        ["time"],
        dated_by="time",
    )
    (old_part,) = keyed_table.table.replace(
        make_df(spark, table_schema, [(old_time, -1)])
    ).parts
    for batch_no in range(stores.MAX_PENDING_LOADS + 2):
        keyed_table.apply(
            make_df(spark, table_schema, [(NOON, batch_no)]), load_id=str(batch_no)
        )
    reopened = Warehouse(spark, tmp_path).table("live/values")
    assert old_part in reopened.parts() and len(reopened.parts()) == 4
    assert collect_sorted(reopened.read()) == [
        (old_time, -1),
        (NOON, stores.MAX_PENDING_LOADS + 1),
    ]


def test_streamed_users_and_trades_are_written_to_report_source_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for batch_no, city in ((2, "Newton"), (1, "Oldham")):
        UserStream(warehouse).process(
            staged(spark, "users", [{"id": "1", "city": city, "batch_no": batch_no}]),
            city,
        )
    trades = staged(spark, "trades", [{"position_id": "5", "user_id": "1"}])
    TradeRouter(warehouse, warehouse.books().users).process(trades, "first")
    tables = Warehouse(spark, tmp_path).books()
    assert collect_sorted(
        tables.users.join(tables.trades, "user_id"), "city", "position_id"
    ) == [("Newton", 5)]


def test_trade_is_buffered_until_user_arrives_and_loaded_exactly_once_after_crash(
    spark, tmp_path, crash_at
):
    def process_batch(load_id: str, user_ids: str, trade_ids: str) -> list[tuple]:
        job = WarehouseStream(Warehouse(spark, tmp_path))
        users = staged(spark, "users", [{"id": key} for key in user_ids])
        trades = staged(
            spark, "trades", [{"position_id": key, "user_id": key} for key in trade_ids]
        )
        job.process(job.combine(users, staged(spark, "deposits", []), trades), load_id)
        return collect_sorted(Warehouse(spark, tmp_path).books().trades, "position_id")

    assert process_batch("first", user_ids="1", trade_ids="123") == [(1,)]
    with crash_at("live/waiting_trades"):
        process_batch("second", user_ids="2", trade_ids="")
    assert (
        process_batch("second", user_ids="2", trade_ids="")
        == process_batch("third", user_ids="2", trade_ids="")
        == [(1,), (2,)]
    )
    assert collect_sorted(
        Warehouse(spark, tmp_path).table("live/waiting_trades").read(), "position_id"
    ) == [(3,)]
