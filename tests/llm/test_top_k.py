from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brokerloom.llm import top_k
from brokerloom.llm.top_k import top_k_by_inner_product
from tests.llm.samples import to_multiset

rng = random.Random(6)
CASES = {
    "one vector holds a third": [
        (n, [9, 9] if n % 3 == 0 else [rng.randint(-9, 9), 1]) for n in range(150)
    ],
    "scores beyond a double": [
        (n, [10**9 - rng.randint(0, 3), rng.randint(-2, 2)]) for n in range(40)
    ],
    "fewer rows than places": [(0, [1]), (1, [-1]), (5, [0])],
    "components at the edges of narrow types": list(
        enumerate([x] for x in (1, 127, 128, -128, -129, -1, 2**15))
    ),
    "a query alone": [(0, [1, 2])],
    "uneven lengths and repeated rows": [
        (0, []),
        (5, [1]),
        (5, [1]),
        (6, [2, 3, 4]),
        (6, [2, 3, 4]),
        (10, [-1, 5]),
    ],
}


def run_top_k_search(spark, rows: list[tuple], k: int) -> Counter:
    vectors_df = spark.createDataFrame(
        rows, "vec_id BIGINT, vector ARRAY<BIGINT>"
    ).withColumn("low", F.lit("clash"))
    return to_multiset(top_k_by_inner_product(vectors_df, F.col("vec_id") % 5 == 0, k))


def brute_force_top_k(rows: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in (row for row in rows if row[0] % 5 == 0):
        candidates = (
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )
    return results


@pytest.mark.parametrize("case", CASES)
def test_tiled_search_matches_brute_force(spark, monkeypatch, case):
    for name, value in {
        "QUERY_BLOCK_ROWS": 12,
        "CANDIDATE_BLOCK_ROWS": 25,
        "QUERIES_AT_ONCE": 4,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    assert run_top_k_search(spark, CASES[case], 7) == brute_force_top_k(CASES[case], 7)


def test_raises_if_scores_could_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        run_top_k_search(spark, [(0, [2**40]), (1, [2**40])], 1)
