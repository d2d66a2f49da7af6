"""Compute corpus-wide counts for the keys of each block, using a butterfly allreduce.

A *sender* range-partitions its sorted keys into *shards* and sends one request row per shard. A *relay* sums the
counts of one shard across a group of senders (a *team*). With a single team, these sums are the global totals.
Otherwise the teams become the senders of the next level, whose responses the relays propagate back (Zhao and Canny,
"Kylix: a sparse allreduce for commodity clusters", 2014).

This limits a relay to about ``TEAM_SIZE`` rows and ``RELAY_KEYS`` keys, even if a key occurs in every block, and a
row carries hundreds of keys at any scale. Each level serves ``TEAM_SIZE`` times as many blocks as the previous one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from brokerloom.llm.arrays import (
    pack_runs,
    lengths_to_offsets,
    run_start_mask,
    unpack_runs,
)
from brokerloom.llm.corpus import store
from brokerloom.sources.scratch import ScratchSpace

TEAM_SIZE = 1024
RELAY_KEYS = 2**19

REQUEST_SCHEMA = "sender BIGINT, shard INT, keys BINARY, counts BINARY"
RESPONSE_SCHEMA = "sender BIGINT, shard INT, counts BINARY, n_distinct BIGINT"


class ExchangeLevel(NamedTuple):
    """One level of the exchange, with one relay per (team, shard) pair."""

    teams: int
    shards: int


def plan_levels(n_senders: int, n_keys: int, tasks: int) -> list[ExchangeLevel]:
    """Plan the levels for senders with up to ``n_keys`` keys in total. Each subdivides the previous level's shards."""
    n_teams = max(1, math.ceil(n_senders / TEAM_SIZE))
    levels, n_shards = [], math.ceil(tasks / n_teams)
    while True:
        n_shards *= n_keys // (n_teams * n_shards * RELAY_KEYS) + 1
        levels.append(ExchangeLevel(n_teams, n_shards))
        if n_teams == 1:
            return levels
        n_teams = math.ceil(n_teams / TEAM_SIZE)


def build_count_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, level: ExchangeLevel
) -> pa.RecordBatch:
    """Build ``REQUEST_SCHEMA`` rows from a sender's sorted, distinct 64-bit hashes and their local counts."""
    shards = (
        (keys >> np.uint64(32)) * np.uint64(level.shards) >> np.uint64(32)
    ).astype(np.int32)
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {
            "sender": np.full(len(shard_starts), sender, np.int64),
            "shard": shards[shard_starts],
            "keys": pack_runs(keys, offsets),
            "counts": pack_runs(counts, offsets),
        }
    )


def resolve_count_requests(
    requests_df: DataFrame,
    levels: list[ExchangeLevel],
    tasks: int,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return a materialized ``RESPONSE_SCHEMA`` row per request, with each key's global int64 count in request order.

    Summed over all rows, ``n_distinct`` is the number of keys with a positive total.
    """
    level, *upper_levels = levels

    def group_by_relay(rows: DataFrame, team: Column, shard: Column) -> GroupedData:
        relay_id = (team * level.shards + shard).cast("int")
        return (
            rows.withColumn("relay", relay_id)
            .repartitionById(tasks, "relay")
            .groupBy("relay")
        )

    grouped_requests = group_by_relay(
        requests_df, F.pmod(F.xxhash64("sender"), F.lit(level.teams)), F.col("shard")
    )
    if not upper_levels:
        return store(
            grouped_requests.applyInArrow(_aggregate_requests, RESPONSE_SCHEMA), scratch
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            unpack_runs(requests["keys"], np.uint64), return_inverse=True
        )
        return pa.table(
            build_count_requests(
                requests["relay"][0].as_py() // level.shards,
                keys,
                _sum_counts_by_key(requests, key_indices),
                upper_levels[0],
            )
        )

    with ScratchSpace(requests_df.sparkSession) as upper_scratch:
        totals = resolve_count_requests(
            grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
            upper_levels,
            tasks,
            upper_scratch,
        )
        grouped_responses = group_by_relay(
            totals,
            F.col("sender"),
            F.expr(f"shard DIV {upper_levels[0].shards // level.shards}"),
        )
        return store(
            grouped_requests.cogroup(grouped_responses).applyInArrow(
                _propagate_totals, RESPONSE_SCHEMA
            ),
            scratch,
        )


def _sum_counts_by_key(requests: pa.Table, places: np.ndarray) -> np.ndarray:
    """Sum the counts by the key indices in ``places``. All senders of a level use the same integer width for counts."""
    itemsize = pc.sum(pc.binary_length(requests["counts"])).as_py() // len(places)
    return np.bincount(
        places, unpack_runs(requests["counts"], np.dtype(f"i{itemsize}"))
    ).astype(np.int64)


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    key_indices = (
        pa.array(unpack_runs(requests["keys"], np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = _sum_counts_by_key(requests, key_indices)
    return _build_responses(requests, totals[key_indices], np.count_nonzero(totals))


def _propagate_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        unpack_runs(requests["keys"], np.uint64), return_inverse=True
    )
    totals = unpack_runs(responses.sort_by("shard")["counts"], np.int64)
    return _build_responses(
        requests, totals[key_indices], pc.sum(responses["n_distinct"]).as_py()
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_distinct: int
) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // np.uint64().itemsize
    )
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "counts": pack_runs(totals, offsets),
            "n_distinct": np.where(np.arange(len(requests)) == 0, n_distinct, 0),
        }
    )
