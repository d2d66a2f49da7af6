"""Validate approximations against exact results, and models against simple baselines on held-out months."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from brokerloom.models import behaviour, conversion, learning
from brokerloom.models.unusual_traffic import score_signals, detect_affiliate_anomalies
from brokerloom.plans import estimates
from brokerloom.queries import exports, models, reports, sql
from brokerloom.queries.standard import AFFILIATE_MONTHS
from brokerloom.schemas import AFFILIATE_ROI, AFFILIATES, BIGINT, INT, extend_schema
from tests.comparing import run_sql
from tests.datasets import books, make_df, collect_sorted, write_dataset

MODELS = [
    models.predict_first_deposit,
    models.predict_trader_churn,
    models.predict_deposit_value,
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def exact(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def join_with_expected(result_df, expected: pd.DataFrame, *keys: str) -> pd.DataFrame:
    joined = (
        result_df.toArrow()
        .to_pandas()
        .merge(expected, on=list(keys), how="outer", indicator=True, validate="1:1")
    )
    assert (joined["_merge"] == "both").all()
    return joined


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_approx_active_traders_are_within_five_percent(spark, large_dir):
    expected_sql = """
        SELECT event_date, horizon_days, count(DISTINCT user_id) AS truth
        FROM (SELECT day::DATE AS event_date, unnest([1, 7, 15, 30]) AS horizon_days
              FROM generate_series(DATE '2024-08-01', DATE '2025-05-31', INTERVAL 1 DAY) AS days(day))
        LEFT JOIN (SELECT DISTINCT user_id, position_created::DATE AS day FROM trades)
          ON day > event_date - horizon_days AND day <= event_date
        GROUP BY ALL"""
    result_df = reports.approx_active_traders(spark, large_dir)
    joined = join_with_expected(
        result_df, exact(large_dir, expected_sql), "event_date", "horizon_days"
    )
    assert ((joined.traders - joined.truth).abs() <= 0.05 * joined.truth).all()


def test_approx_quantiles_are_within_rank_tolerance(spark, large_dir):
    groups_sql = """
        SELECT *, unnest([50, 90, 99]) AS pct FROM (
            SELECT country_name, lower(transaction_type) AS transaction_type, list(transaction_amount) AS amounts
            FROM deposits
            WHERE lower(transaction_type) IN ('deposit', 'withdrawal') AND transaction_amount IS NOT NULL
            GROUP BY ALL)"""
    result_df = reports.approx_deposit_quantiles(spark, large_dir)
    for row in join_with_expected(
        result_df,
        exact(large_dir, groups_sql),
        "country_name",
        "transaction_type",
        "pct",
    ).itertuples():
        ranks = np.flatnonzero(np.sort(row.amounts) == row.amount) + 1
        assert row.movements == len(row.amounts)
        assert (
            np.abs(ranks - row.movements * row.pct / 100).min()
            <= 0.001 * row.movements + 1
        )


def test_heavy_traders_are_found_in_the_sample_dataset(spark, sample_dir):
    counts_sql = """
        SELECT *, sum(trades) OVER (PARTITION BY month)::BIGINT AS total FROM (
            SELECT strftime(position_created, '%Y-%m') AS month, user_id, count(*) AS trades
            FROM trades WHERE user_id IS NOT NULL AND position_created IS NOT NULL GROUP BY ALL)"""
    joined = exact(sample_dir, counts_sql).merge(
        reports.approx_heavy_traders(spark, sample_dir).toPandas(), how="left"
    )
    reported = joined.dropna()
    unreported = joined[joined.trade_count.isna()]
    assert (unreported.trades <= 0.01 * unreported.total).all() and (
        reported.trades >= 0.008 * reported.total
    ).all()
    assert (reported.month_trades == reported.total).all() and (
        reported.trade_count == reported.trades
    ).all()


def test_heavy_traders_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 ELSE id END AS user_id"
    trades_df = spark.range(594_000).selectExpr(
        user_id_expr, "TIMESTAMP_NTZ '2025-01-01' AS position_created"
    )
    trade_counts = dict(
        collect_sorted(estimates.heavy_traders(trades_df), "user_id", "trade_count")
    )
    assert trade_counts == pytest.approx({-1: 198_000, -2: 6_000}, abs=594)


def test_type_inference_preserves_raw_user_values(spark, sample_dir):
    raw = exact(sample_dir, sql.statement("ingest_user_exports"))
    inferred = exports.user_exports_with_inferred_types(spark, sample_dir).toArrow()
    for column, raw_values in raw.items():
        numeric_values = pd.to_numeric(raw_values.dropna(), errors="coerce")
        expected = (
            raw_values.dropna() if numeric_values.isna().any() else numeric_values
        )
        assert sorted(inferred[column].drop_null().to_pylist()) == sorted(expected)


def test_first_deposit_model_beats_platform_rate_baseline(spark, large_dir):
    expected_sql = """
        WITH labelled AS (
            SELECT *, EXISTS (
                SELECT 1 FROM deposits d WHERE d.user_id = u.user_id AND lower(transaction_type) = 'deposit'
                AND transaction_created BETWEEN registered AND registered + INTERVAL 6 DAY) AS converted
            FROM users u)
        SELECT user_id, converted,
               avg(converted::INT) FILTER (registered < '2025-03-26') OVER (PARTITION BY platform) AS baseline
        FROM labelled QUALIFY registered::DATE BETWEEN '2025-04-01' AND '2025-05-25'"""
    joined = join_with_expected(
        models.predict_first_deposit(spark, large_dir),
        exact(large_dir, expected_sql),
        "user_id",
        "converted",
    )
    assert joined.score.between(0, 1).all()
    assert compute_roc_auc(joined.converted, joined.score) > compute_roc_auc(
        joined.converted, joined.baseline
    )


def test_churn_model_beats_trade_recency_baseline(spark, large_dir):
    expected_sql = """
        SELECT user_id, max(position_created) < '2025-05-01' AS churned,
               -epoch(max(position_created) FILTER (position_created < '2025-05-01')) AS baseline
        FROM trades SEMI JOIN users USING (user_id)
        WHERE position_created >= '2025-04-01' AND position_created < '2025-05-31'
        GROUP BY user_id HAVING baseline IS NOT NULL"""
    joined = join_with_expected(
        models.predict_trader_churn(spark, large_dir),
        exact(large_dir, expected_sql),
        "user_id",
        "churned",
    )
    assert joined.score.between(0, 1).all()
    assert compute_roc_auc(joined.churned, joined.score) > compute_roc_auc(
        joined.churned, joined.baseline
    )


def test_deposit_forecasts_explain_over_ten_percent_of_log_scale_variance(
    spark, large_dir
):
    expected_sql = """
        SELECT user_id, sum(if(transaction_created >= '2025-05-01', transaction_amount, 0)) AS truth
        FROM deposits SEMI JOIN users USING (user_id)
        WHERE lower(transaction_type) = 'deposit' AND transaction_amount > 0 AND transaction_created < '2025-05-31'
        GROUP BY user_id HAVING min(transaction_created) < '2025-05-01'"""
    joined = join_with_expected(
        models.predict_deposit_value(spark, large_dir),
        exact(large_dir, expected_sql),
        "user_id",
    )
    assert np.allclose(joined.actual, joined.truth) and (joined.predicted >= 0).all()
    assert np.mean(
        (np.log1p(joined.predicted) - np.log1p(joined.truth)) ** 2
    ) < 0.9 * np.var(np.log1p(joined.truth))


@pytest.mark.parametrize("model", MODELS)
def test_future_data_does_not_leak_into_scores(spark, sample_dir, tmp_path, model):
    history_queries = {
        "users": "SELECT * EXCLUDE (balance, training_balance, pnl, deposits, withdrawals, deposits_count) FROM users",
        "deposits": "SELECT * FROM deposits WHERE transaction_created < '2025-05-01'",
        "trades": """
            SELECT * REPLACE (if(position_closed < '2025-05-01', net_pnl_real, NULL) AS net_pnl_real)
            FROM trades WHERE position_created < '2025-05-01'""",
    }
    history_dir = write_dataset(
        tmp_path,
        **{
            name: run_sql(sample_dir, query).to_pylist()
            for name, query in history_queries.items()
        },
    )

    def collect_scores(data_dir: str) -> dict[int, float]:
        return {row.user_id: row[-1] for row in model(spark, data_dir).collect()}

    assert collect_scores(history_dir) == pytest.approx(
        collect_scores(sample_dir), abs=1e-4
    )


@pytest.mark.parametrize(
    "model", [*MODELS, models.trader_clusters, models.unusual_affiliate_traffic]
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, model
):
    assert all(np.isfinite(row[-1]) for row in model(spark, awkward_dir).collect())
    assert model(spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    ("module", "model"),
    [
        (conversion, models.predict_first_deposit),
        (behaviour, models.predict_trader_churn),
    ],
)
def test_logistic_regression_converges(spark, large_dir, monkeypatch, module, model):
    def fit_and_check_convergence(train_df, _, label_col, probability_col):
        scored_df = learning.with_chance(train_df, train_df, label_col, probability_col)
        rows = (
            scored_df.select(
                vector_to_array("features").alias("features"),
                label_col,
                probability_col,
            )
            .toArrow()
            .to_pandas()
        )
        features = np.column_stack([np.ones(len(rows)), np.stack(rows.features)])
        # At the optimum, the L2 penalty and loss gradients cancel, so the residuals determine the coefficients.
        coefficients = (
            features.T
            @ (rows[label_col] - rows[probability_col])
            / learning.PRIOR_STRENGTH
        )
        assert (
            abs(coefficients[0]) < 0.01
            and np.std(
                features @ coefficients
                - np.log(rows[probability_col] / (1 - rows[probability_col]))
            )
            < 0.02
        )
        return scored_df

    monkeypatch.setattr(module, "with_chance", fit_and_check_convergence)
    model(spark, large_dir)


def test_target_encoding_is_per_affiliate_and_excludes_own_label(spark):
    rows = [
        *((n, 1, True) for n in range(50)),
        *((n, 2, False) for n in range(50, 100)),
        (100, 3, True),
    ]
    train_df = make_df(
        spark, "user_id BIGINT, affiliate BIGINT, converted BOOLEAN", rows
    )
    encoded_train_df, encoded_test_df = conversion.with_affiliate_log_odds(
        train_df, spark.range(1, 5).toDF("affiliate"), overall_rate=0.5
    )
    assert collect_sorted(
        encoded_train_df.where("affiliate = 3"), "affiliate_odds"
    ) == [(0.0,)]
    odds = [
        np.exp(log_odds)
        for _, log_odds in collect_sorted(
            encoded_test_df, "affiliate", "affiliate_odds"
        )
    ]
    assert odds == pytest.approx([6, 1 / 6, 1.1, 1])


def test_clustering_converges_to_compact_non_empty_clusters(spark, large_dir):
    expected_sql = """
        SELECT user_id, [ln(1 + count(*)), ln(1 + avg(total_investment)), avg((gross_pnl > 0)::INT),
                         avg(coalesce(leverage > 1, false)::INT)] AS habits
        FROM trades SEMI JOIN users USING (user_id)
        WHERE total_investment > 0 AND gross_pnl IS NOT NULL GROUP BY user_id"""
    joined = join_with_expected(
        models.trader_clusters(spark, large_dir),
        exact(large_dir, expected_sql),
        "user_id",
    )
    features = np.stack(joined.habits)
    assert np.allclose(
        joined[["log_trades", "log_stake", "win_share", "leveraged_share"]], features
    )

    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.stack(
        [
            ((scaled - scaled[joined.cluster_id == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert set(joined.cluster_id) == set(range(5))
    assert (distances.argmin(axis=0) == joined.cluster_id).all()
    assert (
        distances[joined.cluster_id, np.arange(len(joined))].sum()
        < 0.6 * (scaled**2).sum()
    )


def test_only_injected_affiliate_anomalies_are_flagged(spark):
    randint = random.Random(0).randint
    normal_records = [
        {"affiliate_id": affiliate_id, "hits": 1000, "uniques": randint(580, 620)}
        for affiliate_id in range(30)
    ]
    edge_cases = [(100, 1000, 50), (101, 1000, 1000), (102, 2, 0), (103, 1000, None)]
    records = normal_records + [
        dict(zip(("affiliate_id", "hits", "uniques"), row)) for row in edge_cases
    ]
    metadata_columns = {"page_id": BIGINT, "record_no": INT}
    roi_df = make_df(
        spark,
        extend_schema(AFFILIATE_ROI, **metadata_columns),
        [record | {"month": "2025-01"} for record in records],
    )
    # Synthetic customers. All those referred by affiliate 7 share a phone number.
    users = [
        {
            "user_id": user_id,
            "aff": user_id % 10,
            "registered": pd.Timestamp("2025-01-15"),
        }
        | {"phone": "555" if user_id % 10 == 7 else f"555-{user_id}"}
        for user_id in range(200)
    ]
    affiliates_df = make_df(spark, extend_schema(AFFILIATES, **metadata_columns), [])
    anomalies_df = detect_affiliate_anomalies(
        roi_df, affiliates_df, books(spark, users=users), AFFILIATE_MONTHS
    )
    assert collect_sorted(
        anomalies_df.selectExpr("affiliate_id", "signal", "score > 0")
    ) == [
        (7, "linked_customers", True),
        (100, "unique_visitors", False),
        (101, "unique_visitors", True),
    ]


@pytest.mark.parametrize("large_programme", [0, 60])
def test_all_rates_with_nonzero_trials_are_scored_even_in_a_small_programme(
    spark, large_programme
):
    small_programme_rows = [
        ("small", 900, 550),
        ("small", 1, 1),
        ("small", 1100, 650),
        ("small", 1_000_000, 6),
    ]
    rows = [
        *small_programme_rows,
        *(("large", 1000, 570 + i) for i in range(large_programme)),
    ]
    counts_df = make_df(
        spark, "program STRING, hits BIGINT, uniques BIGINT", rows
    ).selectExpr(
        "*",
        "'2025-01' AS month",
        *(
            f"0L AS {name}"
            for name in (
                "affiliate_id",
                "manager_id",
                "referred",
                "confirmed_ftd",
                "linked",
                "idle",
            )
        ),
        *(f"bigint(NULL) AS {name}" for name in ("registrations", "ftd")),
    )
    scores_df = score_signals(counts_df).where("score IS NOT NULL")
    assert scores_df.count() == len(rows)
    assert collect_sorted(scores_df.where("abs(score) >= 3"), "trials") == [
        (1_000_000,)
    ]
