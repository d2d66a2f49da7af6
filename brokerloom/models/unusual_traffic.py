"""Detect anomalies in monthly affiliate metrics, for review before commissions are paid.

Each signal is a proportion (events / trials) that is compared with affiliates in the same programme and month
using a funnel plot approach (Spiegelhalter, 2005): a deviation scores higher with more trials, and lower with
more dispersion among peers. Baselines of small programmes are shrunk towards the overall monthly baseline, so
every proportion with at least one trial gets a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.movements import is_deposit
from brokerloom.functions.times import (
    truncate_to_affiliate_month,
    in_affiliate_months,
    format_month,
)
from brokerloom.operators.columns import fill_nulls_with_zero
from brokerloom.operators.merging import top_n_per_key
from brokerloom.operators.skew import broadcast_if_within_limit
from brokerloom.operators.totals import sum_by_keys
from brokerloom.periods import DayRange
from brokerloom.plans.affiliate_tables import get_latest_directory, get_latest_roi
from brokerloom.plans.customers import build_account_edges
from brokerloom.session import materialize, materialize_with_count

# Signal name -> SQL expressions for (events, trials).
SIGNALS = {
    "unique_visitors": ("uniques", "hits"),
    "sign_ups": ("registrations", "uniques"),
    "first_deposits": ("ftd", "registrations"),
    "unconfirmed_sign_ups": ("registrations - referred", "registrations"),
    "unconfirmed_first_deposits": ("ftd - confirmed_ftd", "ftd"),
    "linked_customers": ("linked", "referred"),
    "depositors_without_trades": ("idle", "confirmed_ftd"),
}
# Trial count at which a proportion gets half the maximum weight in the peer baseline.
PRIOR_TRIALS = 100
# Weight of the overall monthly prior in each programme's statistics, as a number of affiliates.
PRIOR_PEERS = 20
MAX_BROADCAST_PEER_GROUPS = 200_000
ANOMALY_THRESHOLD = 3.0
# Median absolute deviation (MAD) of the standard normal distribution.
NORMAL_MAD = 0.6745


def detect_affiliate_anomalies(
    roi: DataFrame,
    directory: DataFrame,
    tables: BrokerTables,
    period: DayRange,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per flagged month and affiliate, with its strongest ``signal`` and flagged signal count.

    ``score`` is a robust z-score relative to the peer group, positive if the proportion is higher.
    """
    keys = ["month", "affiliate_id"]
    reported = get_latest_roi(roi).select(
        *keys, "hits", "uniques", "registrations", "ftd"
    )
    # Metrics missing from the affiliate system stay null, so they produce no signal rather than a proportion of 0.
    counts = reported.join(
        sum_by_keys(keys, *_monthly_customer_counts(tables, period)), keys, "full"
    )
    counts = fill_nulls_with_zero(counts, "referred", "confirmed_ftd")
    affiliates = get_latest_directory(directory).selectExpr(
        "id AS affiliate_id", "program", "manager_id"
    )
    flagged = score_signals(counts.join(affiliates, "affiliate_id", "left")).filter(
        F.abs("score") >= threshold
    )
    flagged = flagged.selectExpr(
        "*", "int(count(*) OVER (PARTITION BY month, affiliate_id)) AS signals"
    )
    top_signals = top_n_per_key(flagged, keys, [F.abs("score").desc(), "signal"], 1)
    return top_signals.select(
        *keys,
        "program",
        "manager_id",
        "signals",
        "signal",
        "events",
        "trials",
        "share",
        "peer_share",
        "score",
    )


def score_signals(counts: DataFrame) -> DataFrame:
    """Score each signal in ``SIGNALS`` with at least one trial, per month and affiliate."""
    stack_args = ", ".join(
        f"'{name}', {events}, {trials}" for name, (events, trials) in SIGNALS.items()
    )
    shares = counts.selectExpr(
        *("month", "affiliate_id", "program", "manager_id"),
        f"stack({len(SIGNALS)}, {stack_args}) AS (signal, events, trials)",
    )
    shares = shares.filter("trials > 0 AND events IS NOT NULL").selectExpr(
        "*",
        "least(greatest(events / trials, 0), 1) AS share",
        f"trials / (double(trials) + {PRIOR_TRIALS}) AS weight",
        "struct(month, signal) AS field",
        "struct(month, signal, program) AS peers",
    )
    shares = _with_peer_aggregate(
        materialize(shares), "peer_share", "sum(share * weight) / sum(weight)"
    )
    # The arcsine square root transform stabilizes the variance at 1 / (4 * trials), regardless of the proportion.
    residuals = shares.selectExpr(
        "*",
        "2 * sqrt(trials) * (asin(sqrt(share)) - asin(sqrt(least(peer_share, 1)))) AS gap",
    )
    # Outliers bias the peer proportion, but the median and MAD of the residuals are robust to them.
    residuals = _with_peer_aggregate(residuals, "centre", "percentile_approx(gap, 0.5)")
    residuals = _with_peer_aggregate(
        residuals, "deviation", "percentile_approx(abs(gap - centre), 0.5)"
    )
    return residuals.selectExpr(
        "*", f"(gap - centre) / greatest(deviation / {NORMAL_MAD}, 1) AS score"
    )


def _with_peer_aggregate(df: DataFrame, output_col: str, agg_expr: str) -> DataFrame:
    """Add a peer group aggregate, shrunk towards the same aggregate over all programmes."""
    peer_stats = df.groupBy("field", "peers").agg(
        F.expr(f"{agg_expr} AS own"), F.count("*").alias("size")
    )
    joined = peer_stats.join(
        df.groupBy("field").agg(F.expr(f"{agg_expr} AS overall")), "field"
    )
    shrinkage_expr = f"(size * own + {PRIOR_PEERS} * overall) / (size + {PRIOR_PEERS}) AS {output_col}"
    estimates, group_count = materialize_with_count(
        joined.selectExpr("peers", shrinkage_expr)
    )
    return df.join(
        broadcast_if_within_limit(estimates, group_count, MAX_BROADCAST_PEER_GROUPS),
        "peers",
    )


def _monthly_customer_counts(tables: BrokerTables, period: DayRange) -> list[DataFrame]:
    """Return referred customers by registration month and first-time depositors by first deposit month."""
    linked_users = (
        build_account_edges(tables.users)
        .selectExpr("explode(array(a, b)) AS user_id", "1 AS linked")
        .distinct()
    )
    first_deposits = (
        tables.deposits.filter(is_deposit())
        .groupBy("user_id")
        .agg(F.min("transaction_created").alias("paid_at"))
    )
    traders = tables.trades.selectExpr("user_id", "true AS trades").distinct()
    customers = tables.users.filter("aff IS NOT NULL").selectExpr(
        "user_id", "aff AS affiliate_id", "registered"
    )

    def select_monthly_metrics(
        df: DataFrame, time_col: str, *metrics: str
    ) -> DataFrame:
        with_month = df.filter(in_affiliate_months(time_col, period)).withColumn(
            "month", format_month(truncate_to_affiliate_month(time_col))
        )
        return with_month.selectExpr("month", "affiliate_id", *metrics)

    depositors = customers.join(first_deposits, "user_id").join(
        traders, "user_id", "left"
    )
    return [
        select_monthly_metrics(
            customers.join(linked_users, "user_id", "left"),
            "registered",
            "1 AS referred",
            "linked",
        ),
        select_monthly_metrics(
            depositors, "paid_at", "1 AS confirmed_ftd", "int(trades IS NULL) AS idle"
        ),
    ]
