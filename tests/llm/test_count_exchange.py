from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brokerloom.llm import count_exchange
from brokerloom.llm.arrays import splitmix64
from brokerloom.llm.count_exchange import (
    REQUEST_SCHEMA,
    RELAY_KEYS,
    TEAM_SIZE,
    resolve_count_requests,
    build_count_requests,
    plan_levels,
)


@pytest.mark.parametrize(("team_size", "depth"), [(100, 1), (8, 2), (4, 3)])
def test_each_sender_receives_global_counts_for_its_keys(
    spark, monkeypatch, team_size, depth
):
    monkeypatch.setattr(count_exchange, "TEAM_SIZE", team_size)
    monkeypatch.setattr(count_exchange, "RELAY_KEYS", 50)
    rng = np.random.default_rng(0)
    global_counts = Counter()
    local_counts = {}
    for sender in range(40):
        # Every sender has key 1, and its global count overflows 32 bits.
        keys = np.unique(
            splitmix64(np.append(rng.integers(500, size=sender), 1).astype(np.uint64))
        )
        local_counts[sender] = keys, rng.choice([0, 1, 2**30], len(keys)).astype(
            np.int32
        )
        global_counts.update(
            dict(zip(*(array.tolist() for array in local_counts[sender])))
        )
    levels = plan_levels(
        len(local_counts), sum(len(keys) for keys, _ in local_counts.values()), tasks=3
    )
    requests = pa.Table.from_batches(
        [
            build_count_requests(sender, *key_counts, levels[0])
            for sender, key_counts in local_counts.items()
        ]
    )

    responses = sorted(
        resolve_count_requests(
            spark.createDataFrame(requests, REQUEST_SCHEMA), levels, tasks=3
        ).collect()
    )
    assert len(levels) == depth
    assert sum(row.n_distinct for row in responses) == len(+global_counts)
    received = np.frombuffer(b"".join(row.counts for row in responses), np.int64)
    assert received.tolist() == [
        global_counts[key] for keys, _ in local_counts.values() for key in keys.tolist()
    ]


@pytest.mark.parametrize("n_blocks", [0, 1, 10**3, 10**5, 25 * 10**6])
def test_plan_bounds_relay_size_and_batches_keys_at_any_scale(n_blocks):
    n_senders, n_keys = n_blocks, n_blocks * 700_000
    for level in plan_levels(n_senders, n_keys, tasks=200):
        assert n_senders <= level.teams * TEAM_SIZE
        assert (
            n_senders * level.shards * 100
            <= n_keys
            <= level.teams * level.shards * RELAY_KEYS
        )
        n_senders = level.teams
    assert n_senders == 1
