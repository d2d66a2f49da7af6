"""Connected components by iterative partition-local graph contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.operators.skew import join_many_to_one
from brokerloom.session import materialize, materialize_with_count

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (BIGINT columns ``a`` and ``b``) with its ``component`` label.

    In each iteration, every task contracts each component within its partition to a single root. Nodes with
    multiple roots connect those roots, forming a smaller graph for the next iteration. The first iteration
    uses the existing partitioning, so a high-degree node is contracted without shuffling its edges to one task.
    Later iterations repartition edges by node and choose roots by a hash salted with the iteration number, so
    even a long chain converges in a logarithmic number of iterations.
    """
    parent_levels = []
    for iteration in count():
        roots, unresolved_count = materialize_with_count(
            _find_local_roots(edges, iteration), where="size(roots) > 1"
        )
        parent_levels.append(roots.selectExpr("node", "roots[0] AS component"))
        if not unresolved_count:
            break
        edges = (
            roots.selectExpr("roots[0] AS a", "explode(roots) AS b")
            .filter("a != b")
            .distinct()
        )

    labels = parent_levels.pop()
    for level in reversed(parent_levels):
        joined = join_many_to_one(
            level, labels.toDF("component", "final"), "component", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _find_local_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node with its local roots: at most one per partition chunk, regardless of the node's degree."""
    if iteration:
        bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        edges = bidirectional_edges.hint("rebalance", "a")
    # Sort so that chunk boundaries are deterministic across task retries.
    edges = edges.sortWithinPartitions("a", "b")
    hashed_edges = edges.selectExpr(
        "a", "b", *(f"xxhash64({col}, {iteration}) AS {col}_hash" for col in "ab")
    )
    local_roots = hashed_edges.mapInArrow(
        _make_partition_contractor(), "node BIGINT, root BIGINT"
    )
    return local_roots.groupBy("node").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def _make_partition_contractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    # Nested functions are pickled by value when sent to the executors.
    def contract_edges(edges: pa.Table) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (values.to_numpy() for values in edges.columns)
        nodes, first_index, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([a_hash, b_hash])[first_index], kind="stable"
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        # Union-find: link each edge's higher endpoint to the lower, compress paths, and repeat on cross-tree edges.
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            if (row_count := row_count + batch.num_rows) >= MAX_EDGES_IN_MEMORY:
                yield contract_edges(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield contract_edges(pa.Table.from_batches(buffer))

    return contract_in_chunks
