"""Test the reusable operators on synthetic data, against hand-written results or their plain Spark equivalents."""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import Window
from pyspark.sql import functions as F

from brokerloom.functions.money import amount_to_subtotal, combine_amount_parts
from brokerloom.operators import columns, components, running
from brokerloom.operators.cleaning import clean, coerce_for_load, infer_types
from brokerloom.operators.merging import upsert
from brokerloom.operators.ranking import with_rank
from brokerloom.operators.running import (
    RangeBuckets,
    running_max,
    running_money_sums,
    running_sum,
)
from brokerloom.operators.skew import find_hot_keys, join_many_to_one
from brokerloom.operators.totals import (
    build_affiliate_month_calendar,
    build_chunk_calendar,
)
from brokerloom.periods import DayRange
from brokerloom.schemas import BIGINT
from tests.datasets import make_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 500 END AS key",
        "id",
        "id DIV 9 AS time",
    )


def test_clean_tolerates_missing_and_unknown_columns(spark):
    raw = make_df(
        spark,
        "` ID ` STRING, Phone STRING, Balance STRING, `Odd.name` STRING",
        [("7.0", "0123", "$1", "x")],
    )
    accepted = clean("users", raw).accepted()
    assert accepted.first().asDict() == {
        "user_id": 7,
        "phone": "0123",
        "balance": 1.0,
        "odd.name": "x",
    }
    assert clean("trades", raw.select("Phone")).accepted().count() == 1


def test_clean_rejects_row_with_invalid_amount_and_preserves_raw_values(spark):
    rows = [("a", "x", "$2"), ("b", "1", "?")]
    raw = make_df(
        spark, "unique_id STRING, user_id STRING, transaction_amount STRING", rows
    )
    result = clean("deposits", raw)
    assert collect_sorted(result.accepted()) == [(None, 2.0)]
    assert collect_sorted(result.rejected()) == [("b", "1", "?", "bad_value")]


def test_coerce_for_load_casts_by_column_name_and_preserves_typed_columns(spark):
    closed = datetime(2025, 1, 2)
    schema = "position_closed TIMESTAMP_NTZ, registered STRING, user_id STRING, balance STRING, city STRING, n INT"
    coerced = coerce_for_load(
        make_df(
            spark, schema, [(closed, "2025-01-01T05:00:00Z", "x", "1.5", None, None)]
        )
    )
    assert collect_sorted(coerced) == [
        (closed, datetime(2025, 1, 1, 5), None, 1.5, "", None)
    ]


def test_inferred_types_fit_every_value(spark):
    raw = make_df(
        spark,
        "a STRING, b STRING, c STRING, d STRING",
        [("007", "1", "1", None), (" -2", "2.0", "x", None)],
    )
    inferred = infer_types(raw)
    assert [dtype for _, dtype in inferred.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted(inferred) == [(-2, 2.0, "x", None), (7, 1.0, "1", None)]


def test_strict_cast_skips_missing_columns_and_raises_on_invalid_values(spark):
    types = {"a": BIGINT, "absent": BIGINT}
    assert collect_sorted(
        columns.cast_existing_columns(make_df(spark, "a STRING", [("1",)]), types)
    ) == [(1,)]
    with pytest.raises(NumberFormatException):
        columns.cast_existing_columns(
            make_df(spark, "a STRING", [("x",)]), types
        ).collect()


def test_flattened_columns_can_be_selected_by_dotted_name(spark):
    flat = columns.flatten_structs(
        spark.sql(
            "SELECT struct(struct(1 AS amount) AS low, array(2) AS days) AS payout"
        )
    )
    assert flat.columns == ["payout.low.amount", "payout.days"]
    selected = columns.select_and_rename(
        flat, {"absent": "a", "payout.low.amount": "Least payout"}
    )
    assert selected.first().asDict() == {"Least payout": 1}


def test_upsert_writes_explicit_nulls_preserves_other_columns_and_is_idempotent(spark):
    target = make_df(
        spark,
        "id INT, city STRING, phone STRING",
        [(1, "Aton", "01"), (2, "Beton", "02")],
    )
    updates = make_df(spark, "city STRING, id INT", [(None, 1), ("Ceton", 3)])
    merged = upsert(target, updates, "id")
    assert collect_sorted(merged) == [
        (1, None, "01"),
        (2, "Beton", "02"),
        (3, "Ceton", None),
    ]
    assert collect_sorted(upsert(merged, updates, "id")) == collect_sorted(merged)


@pytest.mark.parametrize(
    "last", [date(2024, 7, 31), date(2024, 8, 1), date(2024, 8, 5), date(2024, 8, 6)]
)
def test_chunks_cover_each_day_once(spark, last):
    days = DayRange(date(2024, 8, 1), last)
    assert [
        day
        for chunk in collect_sorted(build_chunk_calendar(spark, days, 5))
        for day in DayRange(*chunk).dates()
    ] == days.dates()


def test_month_calendar_starts_on_first_of_month_and_ends_at_range_end(spark):
    assert collect_sorted(
        build_affiliate_month_calendar(
            spark, DayRange(date(2024, 12, 15), date(2025, 1, 10))
        )
    ) == [
        ("2024-12", "2024-12-01T00:00:00.000+03:00", "2024-12-31T23:59:59.000+03:00"),
        ("2025-01", "2025-01-01T00:00:00.000+03:00", "2025-01-10T23:59:59.000+03:00"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS partner")
    assert find_hot_keys(skewed, "key").take(2) == [(0, 8), (None, 8)]
    assert collect_sorted(
        join_many_to_one(skewed, lookup, "key", how)
    ) == collect_sorted(skewed.join(lookup, "key", how))


def test_skew_join_distributes_hot_key_and_scans_input_once(spark, as_if_large):
    facts = spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    joined = join_many_to_one(facts, spark.range(50).toDF("key"), "key", "left")
    assert (
        joined._jdf.queryExecution().executedPlan().toString().count("Range (0, 4000")
        == 1
    )
    assert (
        max(
            row_count
            for _, row_count in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1400
    )


def test_bucketed_running_aggregates_match_plain_window(skewed, as_if_large):
    sparse = F.expr("IF(id % 400 = 0, id, NULL)")
    measures = {
        "n": running_sum(F.lit(1)),
        "top": running_max(sparse),
        **running_money_sums("paid"),
    }
    payments = skewed.withColumn("paid", amount_to_subtotal(skewed.id / 100))
    actual = RangeBuckets(skewed, ["key"], ["time"]).with_running(payments, **measures)
    actual = actual.select(
        *skewed.columns,
        "n",
        combine_amount_parts("paid_dollars", "paid_millionths"),
        "top",
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = skewed.select(
        "*",
        F.count("*").over(window),
        F.sum("id").over(window) / 100,
        F.max(sparse).over(window),
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_range_buckets_split_hot_key_across_partitions(
    skewed, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(running, "SAMPLES_PER_SLICE", 20)
    result = RangeBuckets(skewed, ["key"], ["time"]).with_running(
        skewed, n=running_sum(F.lit(1))
    )
    partition_counts = result.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("n") > 0)
    )
    assert (
        max(row_count for _, row_count in partition_counts.collect())
        < skewed.count() / 6
    )


def test_range_buckets_detect_tie_larger_than_bucket(skewed, as_if_large):
    assert RangeBuckets(
        skewed.withColumn("time", F.lit(1)), ["key"], ["time"]
    ).has_large_tie
    assert not RangeBuckets(skewed, ["key"], ["id"]).has_large_tie


def test_with_rank_matches_global_rank_across_partitions(skewed, as_if_large):
    df = skewed.dropna()
    expected = df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("key"))))
    assert collect_sorted(with_rank(df, "key", "id", "rank")) == collect_sorted(
        expected
    )


def test_connected_components_of_long_chain_star_and_cycle(
    spark, as_if_large, monkeypatch, configure
):
    monkeypatch.setattr(components, "MAX_EDGES_IN_MEMORY", 200)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    chain = random.Random(0).sample(range(1500), 1500)
    star = range(2000, 3000)
    cycle = [-3, -2, -1]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise(cycle * 2),
    ]
    labels = components.connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges)
    )
    groups = labels.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(nodes for _, nodes in groups.collect()) == [
        cycle,
        sorted(chain),
        list(star),
    ]


def test_skew_join_distributes_composite_hot_key_across_partitions(spark, as_if_large):
    facts = spark.range(0, 900, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS a", "id % 3 AS b"
    )
    lookup = (
        facts.select("a", "b").distinct().withColumn("found", F.col("a") + F.col("b"))
    )
    joined = join_many_to_one(facts, lookup, ["a", "b"])
    assert collect_sorted(joined) == collect_sorted(facts.join(lookup, ["a", "b"]))
    rows_with_partition_id = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition_id if row.found == 0}) > 2
