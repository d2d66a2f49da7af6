"""Cluster traders by behaviour, as a complement to the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.models.learning import MAX_ITERATIONS
from brokerloom.operators.merging import filter_known_users
from brokerloom.session import materialize_with_count

TRADER_FEATURES = {
    "log_trades": "log1p(count(*))",
    "log_stake": "log1p(avg(total_investment))",
    "win_share": "count_if(gross_pnl > 0) / count(*)",
    "leveraged_share": "count_if(leverage > 1) / count(*)",
}
# K-means has converged once every centroid moves less than this many standard deviations.
TOLERANCE = 1e-4


def cluster_traders(
    users: DataFrame, trades: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each trader's ``TRADER_FEATURES`` and ``cluster_id``, using k-means on the standardised features."""
    trades_by_user = trades.filter(
        "total_investment > 0 AND gross_pnl IS NOT NULL"
    ).groupBy("user_id")
    features = trades_by_user.agg(
        *(F.expr(expr).alias(name) for name, expr in TRADER_FEATURES.items())
    )
    features, n_traders = materialize_with_count(filter_known_users(features, users))
    if n_traders < 2:
        return features.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(TRADER_FEATURES), outputCol="habits"
    ).transform(features)
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    estimator = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster_id",
    )
    return (
        estimator.fit(scaled)
        .transform(scaled)
        .select("user_id", *TRADER_FEATURES, "cluster_id")
    )
