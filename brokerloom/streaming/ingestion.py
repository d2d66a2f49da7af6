"""Streaming ingestion of exports, staged rows and pages. Each stream produces the same table as its batch job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.parsing import clock_time
from brokerloom.jobs.loads import Batch, newest_users, screen
from brokerloom.operators.cleaning import clean
from brokerloom.operators.columns import fill_null_strings, union_by_name
from brokerloom.operators.exports import parse_fact_lines, find_rejected_lines
from brokerloom.operators.merging import reject_unknown_users
from brokerloom.operators.skew import join_many_to_one, repartition_if_small
from brokerloom.periods import DayRange
from brokerloom.plans.affiliate_tables import get_latest_roi, parse_roi_records
from brokerloom.plans.warehouse_audits import row_counts
from brokerloom.schemas import (
    AFFILIATE_ROI,
    BIGINT,
    ENTITIES,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    TRADES,
    USERS,
    extend_schema,
    schema,
)
from brokerloom.session import cached, run_concurrently, materialize
from brokerloom.sources.archive import exports_from_archive
from brokerloom.sources.warehouse import Warehouse
from brokerloom.streaming.runner import StreamJob
from brokerloom.streaming.stores import DeduplicatedTable, KeyedTable, append_batch

RAW_TRADES = schema(
    **dict.fromkeys(ENTITIES["trades"].export_columns, TEXT), event_time=TIMESTAMP_NTZ
)
ROUTED_TRADES = schema(
    row_id=BIGINT, position_id=BIGINT, user_id=BIGINT, position_created=TIMESTAMP_NTZ
)
REJECTED_TRADES = extend_schema(
    ROUTED_TRADES, reason=TEXT, raw=ENTITIES["trades"].staged_schema
)


class TradeExportStream(StreamJob):
    """Parses streamed export lines using their file headers, deduplicates them and appends to ``trades``."""

    def __init__(self, warehouse: Warehouse, export_files: DataFrame, days: DayRange):
        self._warehouse = warehouse
        self._export_files = export_files
        self._days = days
        self._seen = DeduplicatedTable(
            warehouse, "live/raw_trades", RAW_TRADES, time="event_time"
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        warehouse = self._warehouse
        exports = exports_from_archive(
            self._export_files, repartition_if_small(batch, "line_id")
        ).only(["trades"], self._days)
        raw_trades = parse_fact_lines(exports, "trades").withColumn(
            "event_time", clock_time(F.col("position_created"))
        )
        new_trades, _ = run_concurrently(
            warehouse.spark,
            partial(self._seen.admit, raw_trades, load_id),
            partial(
                append_batch,
                warehouse.quarantine("trades_lines"),
                find_rejected_lines(exports),
                load_id,
            ),
        )
        validation = clean("trades", new_trades.drop("event_time"))
        run_concurrently(
            warehouse.spark,
            partial(
                append_batch, warehouse.table("trades"), validation.accepted(), load_id
            ),
            partial(
                append_batch,
                warehouse.quarantine("trades_rows"),
                validation.rejected(),
                load_id,
            ),
        )

    def read(self) -> DataFrame:
        return self._warehouse.table("trades").read()


class UserStream(StreamJob):
    """Upserts staged customers into ``users``. A late-arriving older version never overwrites a newer one."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        version_schema = schema(batch_no=INT, row_id=BIGINT)
        self.users = KeyedTable(warehouse, "users", USERS, ["user_id"], version_schema)

    def process(self, batch: DataFrame, load_id: str) -> None:
        validation = screen("users", repartition_if_small(batch, "row_id"))
        run_concurrently(
            self._warehouse.spark,
            partial(self.users.apply, newest_users(validation.accepted()), load_id),
            partial(
                append_batch,
                self._warehouse.quarantine("staged_users"),
                validation.rejected(),
                load_id,
            ),
        )

    def read(self) -> DataFrame:
        return self.users.read()


class TradeRouter(StreamJob):
    """Routes valid staged trades with a known customer to ``trades`` and quarantines the rest."""

    def __init__(self, warehouse: Warehouse, users: DataFrame):
        self._users = users
        self._trades = warehouse.table("trades")
        self.loaded = warehouse.table("live/loaded_trades", ROUTED_TRADES)
        self.quarantine = warehouse.table("quarantine/live_trades", REJECTED_TRADES)

    def process(self, batch: DataFrame, load_id: str) -> None:
        validation = reject_unknown_users(
            screen("trades", repartition_if_small(batch, "row_id")), self._users
        ).without_spare_raw()
        with cached(validation.rows):
            run_concurrently(
                batch.sparkSession,
                partial(
                    append_batch,
                    self._trades,
                    fill_null_strings(validation.accepted()),
                    load_id,
                ),
                partial(append_batch, self.loaded, validation.accepted(), load_id),
                partial(
                    append_batch,
                    self.quarantine,
                    validation.rows.filter("reason IS NOT NULL"),
                    load_id,
                ),
            )

    def read(self) -> DataFrame:
        """Return the outcome of every processed row: ``loaded`` or its rejection reason."""
        trade_cols = ("position_id", "user_id", "position_created")
        loaded_trades = self.loaded.read().selectExpr(
            "row_id", "'loaded' AS outcome", *trade_cols
        )
        return loaded_trades.union(
            self.quarantine.read().select("row_id", "reason", *trade_cols)
        )


class WarehouseStream(StreamJob):
    """Updates ``users``, ``deposits`` and ``trades`` from three streams of staged rows, in any arrival order.

    Valid trades that arrive before their customer are buffered in ``live/waiting_trades``, with no timeout.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._users = UserStream(warehouse)
        self.waiting = KeyedTable(
            warehouse,
            "live/waiting_trades",
            extend_schema(TRADES, row_id=BIGINT),
            ["row_id"],
        )

    def combine(
        self, users: DataFrame, deposits: DataFrame, trades: DataFrame
    ) -> DataFrame:
        streams = zip(ENTITIES, (users, deposits, trades))
        return union_by_name(
            df.select(F.struct("*").alias(name)) for name, df in streams
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        staged = {
            name: batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in ENTITIES
        }

        def validate_and_quarantine(name: str) -> DataFrame:
            validation = Batch.of(
                name, repartition_if_small(staged[name], "row_id")
            ).screened
            append_batch(
                self._warehouse.quarantine(f"staged_{name}"),
                validation.rejected(),
                load_id,
            )
            return fill_null_strings(validation.accepted())

        _, deposits, trades = run_concurrently(
            batch.sparkSession,
            partial(self._users.process, staged["users"], load_id),
            partial(validate_and_quarantine, "deposits"),
            partial(validate_and_quarantine, "trades"),
        )
        append_batch(self._warehouse.table("deposits"), deposits, load_id)
        self._release_or_hold(trades, load_id)

    def _release_or_hold(self, new_trades: DataFrame, load_id: str) -> None:
        users = self._warehouse.table("users")
        buffered_trades = self.waiting.read().withColumn("has_waited", F.lit(True))
        # Customers are never deleted, so any stored version proves that the customer exists.
        known_users = (
            users.read_parts(users.parts())
            .selectExpr("user_id", "true AS is_known")
            .distinct()
        )
        trades = materialize(
            join_many_to_one(
                union_by_name([new_trades, buffered_trades]),
                known_users,
                "user_id",
                "left",
            )
        )
        # Append before updating the buffer, so a batch retried after a crash does not lose the trades it released.
        append_batch(
            self._warehouse.table("trades"), trades.filter("is_known"), load_id
        )
        self.waiting.apply(
            trades.filter("has_waited <=> is_known").withColumnRenamed(
                "is_known", "removed"
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the row count of each table. Reports read the tables directly through ``Warehouse.books``."""
        return row_counts(self._warehouse.books())


class RoiStream(StreamJob):
    """Parses pages and upserts the most recently fetched record per month and affiliate into ``live/affiliate_roi``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        key_cols = ["month", "affiliate_id"]
        version_schema = schema(page_id=BIGINT, record_no=INT)
        self.results = KeyedTable(
            warehouse, "live/affiliate_roi", AFFILIATE_ROI, key_cols, version_schema
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        records = parse_roi_records(
            repartition_if_small(batch, "page_id")
        ).without_spare_raw()
        with cached(records.rows):
            run_concurrently(
                self._warehouse.spark,
                partial(
                    self.results.apply, get_latest_roi(records.accepted()), load_id
                ),
                partial(
                    append_batch,
                    self._warehouse.quarantine("roi_pages"),
                    records.rejected(),
                    load_id,
                ),
            )

    def read(self) -> DataFrame:
        return self.results.read()
