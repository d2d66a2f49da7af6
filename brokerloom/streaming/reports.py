"""Streaming jobs that update reports incrementally. Results are independent of row arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from brokerloom.functions.money import SUBTOTAL_SCHEMA, subtotal
from brokerloom.functions.movements import cashflow_totals, is_deposit
from brokerloom.functions.times import to_date, interval_literal
from brokerloom.operators.columns import union_by_name
from brokerloom.operators.merging import latest_per_key, filter_known_users
from brokerloom.operators.sessions import (
    SESSION_GAP,
    SESSIONS,
    merge_sessions,
    build_partial_sessions,
)
from brokerloom.operators.skew import join_many_to_one
from brokerloom.operators.totals import (
    collect_distinct_dates,
    subtotal_by_keys,
    finalize_subtotals,
)
from brokerloom.periods import DayRange
from brokerloom.plans.cash import FOLLOW_UP_WINDOW, deposit_follow_up
from brokerloom.plans.segments import (
    MIN_DEPOSITS,
    build_activity_events,
    aggregate_user_metrics,
    trading_labels,
)
from brokerloom.schemas import (
    BIGINT,
    DATE,
    DEPOSITS,
    DOUBLE,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
)
from brokerloom.session import cached, materialize
from brokerloom.sources.table import DataFrameFilter
from brokerloom.sources.warehouse import Warehouse
from brokerloom.streaming.runner import StreamJob
from brokerloom.streaming.stores import DeduplicatedTable, KeyedTable, append_batch

DAILY_CASHFLOW = schema(
    event_date=DATE,
    aff_id=BIGINT,
    deposit_count=BIGINT,
    total_deposited=SUBTOTAL_SCHEMA,
    withdrawal_count=BIGINT,
    total_withdrawn=SUBTOTAL_SCHEMA,
)
USER_SEGMENT_STATE = schema(
    user_id=BIGINT,
    labels=ArrayType(TEXT),
    deposit_count=BIGINT,
    last_trade=TIMESTAMP_NTZ,
    net_pnl_real=DOUBLE,
)
FOLLOW_UP_EVENTS = schema(
    user_id=BIGINT, time=TIMESTAMP_NTZ, id=BIGINT, is_trade=BooleanType()
)
FOLLOW_UPS = schema(
    transaction_id=BIGINT,
    user_id=BIGINT,
    transaction_created=TIMESTAMP_NTZ,
    positions=BIGINT,
    first_trade=TIMESTAMP_NTZ,
)


class CashflowStream(StreamJob):
    """Maintains daily deposit and withdrawal totals per affiliate from deduplicated cash transactions."""

    KEYS = ("event_date", "aff_id")

    def __init__(self, warehouse: Warehouse):
        self._seen = DeduplicatedTable(
            warehouse, "live/movements", DEPOSITS, time="transaction_created"
        )
        self.totals = KeyedTable(
            warehouse, "live/cashflow", DAILY_CASHFLOW, self.KEYS, dated_by="event_date"
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        new_rows = self._seen.admit(
            batch_df.filter("transaction_created IS NOT NULL"), load_id
        )
        new_rows = new_rows.withColumn("event_date", to_date("transaction_created"))
        batch_totals = new_rows.groupBy(*self.KEYS).agg(*cashflow_totals(subtotal))

        def filter_affected_keys(totals: DataFrame) -> DataFrame:
            return totals.join(
                batch_totals,
                [totals[key].eqNullSafe(batch_totals[key]) for key in self.KEYS],
                "left_semi",
            )

        existing_totals = self.totals.read(
            collect_distinct_dates(new_rows, "event_date"), filter_affected_keys
        )
        self.totals.apply(
            subtotal_by_keys(self.KEYS, existing_totals, batch_totals), load_id
        )

    def read(self) -> DataFrame:
        return finalize_subtotals(self.totals.read())


class SegmentStream(StreamJob):
    """Maintains the winner and loser segment labels from cash transactions and trades.

    Spark's state store holds running aggregates per user, so state size scales with users, not with events.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, users: DataFrame, as_of: datetime):
        self._users = users
        self._as_of = as_of
        self.standings = KeyedTable(
            warehouse, "live/segments", USER_SEGMENT_STATE, ["user_id"]
        )

    def combine(self, deposits: DataFrame, trades: DataFrame) -> DataFrame:
        events_by_user = build_activity_events(deposits, trades, self._as_of).groupBy(
            "user_id"
        )
        return events_by_user.agg(aggregate_user_metrics(self._as_of).alias("now"))

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            # Force evaluation: Spark commits state only if the batch is consumed, and a replayed write would skip it.
            batch_df.count()
            # Deposit counts never decrease, so a user below the minimum has no label to retract.
            eligible = filter_known_users(
                batch_df.filter(f"now.deposit_count >= {MIN_DEPOSITS}"), self._users
            )
            labels = trading_labels(F.col("now"), self._as_of)
            self.standings.apply(
                eligible.select("user_id", labels.alias("labels"), "now.*"), load_id
            )

    def read(self) -> DataFrame:
        segment_state = self.standings.read()
        return segment_state.selectExpr(
            "user_id", "explode(labels) AS segment", "* EXCEPT (user_id, labels)"
        )


class DepositFollowUpStream(StreamJob):
    """Maintains the count of positions opened within a window after each deposit; 0 marks an unused deposit.

    Each micro-batch recomputes deposits only for the users it contains and the dates it can affect.
    """

    KEYS = ("transaction_id", "user_id", "transaction_created")

    def __init__(self, warehouse: Warehouse, window: timedelta = FOLLOW_UP_WINDOW):
        self._window = window
        self._events = warehouse.table(
            "live/follow_up_events", FOLLOW_UP_EVENTS, dated_by="time"
        )
        self.matches = KeyedTable(
            warehouse,
            "live/deposit_follow_up",
            FOLLOW_UPS,
            self.KEYS,
            dated_by="transaction_created",
        )

    def combine(self, deposits: DataFrame, trades: DataFrame) -> DataFrame:
        deposit_events = deposits.filter(is_deposit()).selectExpr(
            "user_id", "transaction_created", "transaction_id", "false"
        )
        trade_events = trades.selectExpr(
            "user_id", "position_created", "position_id", "true"
        )
        events = deposit_events.union(trade_events).toDF(*FOLLOW_UP_EVENTS.names)
        return events.filter("user_id IS NOT NULL AND time IS NOT NULL")

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        new_events = self._events.read_parts(
            append_batch(self._events, batch_df, load_id).parts
        )
        window_days = _ceil_days(self._window)
        deposit_dates = _expand_dates(
            collect_distinct_dates(new_events, "time"), range(-window_days, 1)
        )
        trade_dates = _expand_dates(deposit_dates, range(window_days + 1))
        deposits = _filter_near_anchors(
            self._events.read(deposit_dates).filter("NOT is_trade"),
            new_events,
            range(-window_days, 1),
        )
        deposits = materialize(deposits.distinct())
        trades = materialize(
            _filter_near_anchors(
                self._events.read(trade_dates).filter("is_trade"),
                deposits,
                range(window_days + 1),
            )
        )
        follow_ups = deposit_follow_up(
            deposits.selectExpr(
                "id AS transaction_id", "user_id", "time AS transaction_created"
            ),
            trades.selectExpr(
                "id AS position_id", "user_id", "time AS position_created"
            ),
            self._window,
        )
        self.matches.apply(follow_ups, load_id)

    def read(self) -> DataFrame:
        return self.matches.read()


def _filter_near_anchors(
    events: DataFrame, anchors: DataFrame, day_offsets: range
) -> DataFrame:
    """Return events within ``day_offsets`` of an anchor event for the same user. Hash collisions only add work."""
    anchor_offsets = anchors.selectExpr(
        "user_id",
        f"explode(sequence({day_offsets[0]}, {day_offsets[-1]})) AS offset",
        "time",
    )
    join_keys = anchor_offsets.selectExpr(
        "xxhash64(user_id, date(time) + offset) AS cell"
    ).distinct()
    keyed_events = events.selectExpr("*", "xxhash64(user_id, date(time)) AS cell")
    return join_many_to_one(keyed_events, join_keys, "cell", "left_semi").drop("cell")


def _ceil_days(length: timedelta) -> int:
    return math.ceil(length / timedelta(days=1))


def _expand_dates(dates: Iterable[date], day_offsets: range) -> set[date]:
    """Shift each date by each offset, dropping out-of-range results: sentinel timestamps sit at the date limits."""
    ordinals = {day.toordinal() + offset for day in dates for offset in day_offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


class SessionStream(StreamJob):
    """Maintains each user's trading sessions. A late-arriving trade can extend a stored session or merge two."""

    KEYS = ("user_id", "session_end")

    def __init__(self, warehouse: Warehouse, gap: timedelta = SESSION_GAP):
        self._gap = gap
        self.sessions = KeyedTable(
            warehouse, "live/sessions", SESSIONS, self.KEYS, dated_by="session_end"
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(
            build_partial_sessions(batch_df, self._gap)
        ) as partial_sessions, cached(
            self._within_reach(partial_sessions)
        ) as candidates:
            merged = merge_sessions(
                partial_sessions.unionByName(candidates), self._gap
            ).withColumn("removed", F.lit(False))
            tombstones = candidates.selectExpr(*self.KEYS, "true AS removed")
            changes = latest_per_key(
                union_by_name([merged, tombstones]), self.KEYS, [~F.col("removed")]
            )
            self.sessions.apply(changes, load_id)

    def _within_reach(self, partial_sessions: DataFrame) -> DataFrame:
        """Return stored sessions that could merge with the partial sessions. Dates too early to match are pruned."""
        earliest = F.min("session_start") - interval_literal(self._gap)
        latest = F.max("session_end") + interval_literal(self._gap)
        user_bounds = (
            partial_sessions.groupBy("user_id")
            .agg(earliest, latest)
            .toDF("customer", "earliest", "latest")
        )
        lookback_offsets = range(-_ceil_days(self._gap), 1)
        start_date = min(
            _expand_dates(
                collect_distinct_dates(partial_sessions, "session_start"),
                lookback_offsets,
            ),
            default=date.max,
        )

        def make_bounds_filter(condition: str) -> DataFrameFilter:
            return lambda sessions: sessions.join(
                user_bounds, F.expr(f"user_id = customer AND {condition}"), "left_semi"
            )

        stored_sessions = self.sessions.read(
            DayRange(start_date, date.max),
            make_bounds_filter("session_end >= earliest"),
        )
        return stored_sessions.transform(make_bounds_filter("session_start <= latest"))

    def read(self) -> DataFrame:
        return finalize_subtotals(self.sessions.read())
