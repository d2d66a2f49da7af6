"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are partitioned into blocks, and a task scores one pair of blocks (a tile). The score matrix is
never shuffled. Instead, each pass aggregates a histogram per query and narrows the query's range to the bin containing
its k-th score, until one value remains. A final pass keeps the scores above that value and breaks ties by smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.llm.arrays import unpack_runs
from brokerloom.llm.corpus import MAX_TASKS, store
from brokerloom.sources.scratch import ScratchSpace

QUERY_BLOCK_ROWS = 1024
CANDIDATE_BLOCK_ROWS = 16384
QUERIES_AT_ONCE = 32
NUM_BINS = 256
# Below these squared norms, an inner product is exact in a double, and the difference of two fits in a BIGINT.
FLOAT64_EXACT_LIMIT = 2.0**52
MAX_SQUARED_LENGTH = 2.0**61
NO_SCORE = -(2**62)
PACKED_BLOCK_SCHEMA = "column INT, ids BINARY, components BINARY, dtype STRING"

TileStep = Callable[[pa.Table, np.ndarray, np.ndarray], dict]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def top_k_by_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query row of ``vectors``, excluding the query's own id.

    ``vectors`` is the output of ``quantize``. The result has ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    Ties are broken by smallest id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are
    zero-padded. Duplicate rows are treated as separate candidates and separate queries. Raises ``ValueError`` if a
    vector's norm is large enough for a score to overflow.
    """
    if k < 1:
        raise ValueError("k must be positive")
    sq_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows = store(
        vectors.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col("vec_id").cast("long"),
            "vector",
            is_query.eqNullSafe(True).alias("is_query"),
            sq_norm.alias("squared_length"),
        )
    )
    n_rows, n_queries, max_sq_norm = rows.agg(
        F.count("*"), F.count_if("is_query"), F.max("squared_length")
    ).first()
    if (max_sq_norm := max_sq_norm or 0.0) >= MAX_SQUARED_LENGTH:
        raise ValueError(
            "The vectors are too long for their inner products to fit 64 bits"
        )
    tiles = _TiledCrossJoin(
        rows.select("row_no", "vec_id", "vector"),
        n_rows,
        n_queries,
        max_sq_norm < FLOAT64_EXACT_LIMIT,
    )

    # By Cauchy-Schwarz, no score lies outside this bound. ``wanted`` is the number of results needed from the range.
    bound = F.ceil(F.sqrt(F.col("squared_length") * max_sq_norm) * (1 + 1e-9))
    n_needed = F.lit(k).cast("long")
    queries = rows.filter("is_query").withColumns(
        {"low": -bound, "high": bound, "wanted": n_needed}
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        queries = store(queries.drop("is_query", "squared_length"), scratch)
        while not (pending := queries.filter("low < high")).isEmpty():
            bins = tiles.run(
                pending,
                _compute_histograms,
                "row_no BIGINT, low BIGINT, high BIGINT, count BIGINT",
            )
            queries = store(
                queries.filter("low = high").unionByName(
                    _narrow_score_ranges(pending, bins)
                ),
                scratch,
            )
        queries = store(queries)

    matches = tiles.run(
        queries,
        _select_top_candidates,
        "row_no BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _narrow_score_ranges(queries: DataFrame, bins: DataFrame) -> DataFrame:
    """Narrow each query's range to the lowest bin containing a top-k score. Queries with no candidates are dropped."""
    totals = bins.groupBy("row_no", "low", "high").agg(F.sum("count").alias("count"))
    n_above = F.sum("count").over(
        Window.partitionBy("row_no").orderBy(F.desc("low"))
    ) - F.col("count")
    query_bins = totals.withColumn("above", n_above).join(
        queries.select("row_no", "wanted"), "row_no"
    )
    lowest_bin = F.min(
        F.struct("low", "high", (F.col("wanted") - F.col("above")).alias("wanted"))
    )
    selected_bins = (
        query_bins.filter("above < wanted")
        .groupBy("row_no")
        .agg(lowest_bin.alias("bin"))
    )
    return queries.join(selected_bins, "row_no").select(
        "row_no", "vec_id", "vector", "bin.*"
    )


class _TiledCrossJoin:
    """Cross join of query blocks and candidate blocks that broadcasts neither side.

    Each candidate block is shuffled to many tiles in every pass, so it is packed once into a single compact row.
    """

    def __init__(
        self,
        candidates: DataFrame,
        n_candidates: int,
        n_queries: int,
        exact_in_float64: bool,
    ):
        self._query_blocks = n_queries // QUERY_BLOCK_ROWS + 1
        self._candidate_blocks = n_candidates // CANDIDATE_BLOCK_ROWS + 1
        by_block = candidates.withColumn(
            "column", _assign_block(self._candidate_blocks)
        ).groupBy("column")
        self._packed = store(by_block.applyInArrow(_pack_block, PACKED_BLOCK_SCHEMA))
        self._number_type = np.float64 if exact_in_float64 else np.int64

    def run(self, queries: DataFrame, step: TileStep, schema: str) -> DataFrame:
        """Call ``step`` with each query batch of each tile, the tile's sorted candidate ids and their score matrix."""
        left = queries.withColumn("row", _assign_block(self._query_blocks))
        left = left.withColumn("column", _explode_block_ids(self._candidate_blocks))
        # The packed blocks occupy only a few files, so repartition to replicate them in parallel.
        right = self._packed.repartition(
            min(self._candidate_blocks, MAX_TASKS), "column"
        )
        right = right.withColumn("row", _explode_block_ids(self._query_blocks))
        # Tiles are small but compute-heavy. Without an explicit partition count, Spark would coalesce them by size.
        n_tasks = min(self._query_blocks * self._candidate_blocks, MAX_TASKS)
        left, right = (
            side.repartition(n_tasks, "row", "column").groupBy("row", "column")
            for side in (left, right)
        )
        score = partial(_score_tile, step=step, number_type=self._number_type)
        return left.cogroup(right).applyInArrow(
            lambda query_block, packed: score(query_block, packed), schema
        )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("row_no"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _pack_block(block: pa.Table) -> pa.Table:
    """Pack a block into one row: its sorted ids and its vectors, downcast to the smallest integer type that fits."""
    block = block.sort_by("vec_id")
    matrix = _to_matrix(block["vector"], np.int64)
    downcast = matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max(initial=0)))
    row = {
        "ids": block["vec_id"].to_numpy().tobytes(),
        "components": downcast.tobytes(),
        "dtype": downcast.dtype.str,
    }
    return pa.table(
        {"column": block["column"][:1]} | {name: [value] for name, value in row.items()}
    )


def _to_matrix(vectors: pa.ChunkedArray, number_type: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), number_type)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _score_tile(
    queries: pa.Table, candidates: pa.Table, step: TileStep, number_type: type
) -> pa.Table:
    ids = unpack_runs(candidates["ids"], np.int64)
    results = []
    components = unpack_runs(
        candidates["components"],
        np.dtype(candidates["dtype"][0].as_py() if len(ids) else np.int8),
    )
    candidate_matrix = components.reshape(
        len(ids), len(components) // max(1, len(ids))
    ).astype(number_type)
    for start in range(0, max(1, len(queries)), QUERIES_AT_ONCE):
        batch = queries[start : start + QUERIES_AT_ONCE]
        query_matrix = _to_matrix(batch["vector"], number_type)
        n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
        scores = (query_matrix[:, :n_dims] @ candidate_matrix[:, :n_dims].T).astype(
            np.int64
        )
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = NO_SCORE
        results.append(pa.table(step(batch, ids, scores)))
    return pa.concat_tables(results)


def _compute_histograms(queries: pa.Table, ids: np.ndarray, scores: np.ndarray) -> dict:
    """Bin the scores in each query's range, pruning bins that this tile alone excludes from the top k."""
    row_no, low, high, n_needed = (
        queries[name].to_numpy() for name in ("row_no", "low", "high", "wanted")
    )
    bin_width = (high - low) // NUM_BINS + 1
    counts = np.zeros((len(low), NUM_BINS), np.int64)
    for query, query_scores in enumerate(scores):
        in_range = query_scores[
            (query_scores >= low[query]) & (query_scores <= high[query])
        ]
        counts[query] = np.bincount(
            (in_range - low[query]) // bin_width[query], minlength=NUM_BINS
        )
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query, bin_idx = np.nonzero((counts > 0) & (n_above < n_needed[:, None]))
    bin_low = low[query] + bin_idx * bin_width[query]
    bin_high = np.minimum(bin_low + bin_width[query] - 1, high[query])
    return {
        "row_no": row_no[query],
        "low": bin_low,
        "high": bin_high,
        "count": counts[query, bin_idx],
    }


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Select the candidates above each query's k-th score, plus up to ``wanted`` ties with the smallest ids."""
    row_no, query_id, kth, n_needed = (
        queries[name].to_numpy() for name in ("row_no", "vec_id", "low", "wanted")
    )
    is_tied = scores == kth[:, None]
    query, idx = np.nonzero(
        (scores > kth[:, None])
        | is_tied & (is_tied.cumsum(axis=1) <= n_needed[:, None])
    )
    return {
        "row_no": row_no[query],
        "query_id": query_id[query],
        "vec_id": ids[idx],
        "score": scores[query, idx],
    }
