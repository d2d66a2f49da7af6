"""Predict trader churn and deposit value from customer behaviour before a cutoff.

Each model is trained at an earlier cutoff, whose following month is known, and applied at a later one. The
balances and counters in ``users`` reflect the current state and would cause target leakage, so they are never read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import exact_total
from brokerloom.functions.movements import is_deposit, is_withdrawal
from brokerloom.functions.times import timestamp_literal, seconds_between
from brokerloom.models.learning import with_chance, with_forecast
from brokerloom.operators.columns import union_by_name

HORIZON_DAYS = 30
# Exponential decay time constants: an event's weight falls by a factor of e over this many days.
DECAY_DAYS = (3, 10, 30)
# Imputed recency when a customer has no event of a given type.
DEFAULT_RECENCY_DAYS = 365

EVENT_TYPES = ("trade", "deposit", "withdrawal")
FEATURES = {
    **{
        f"{kind}_recency": f"log1p(coalesce({kind}_age, {DEFAULT_RECENCY_DAYS}))"
        for kind in EVENT_TYPES
    },
    **{f"{kind}_frequency": f"log1p({kind}_count)" for kind in EVENT_TYPES},
    **{
        f"{kind}_pace_{days}": f"log1p({kind}_weight_{days})"
        for kind in EVENT_TYPES
        for days in DECAY_DAYS
    },
    "tenure": "log1p(greatest(coalesce(registration_age, first_age), 0))",
    "deposit_size": "log1p(coalesce(mean_deposit, 0))",
    "deposit_size_by_pace": "log1p(coalesce(mean_deposit, 0)) * log1p(deposit_weight_30)",
    "is_winning": "double(coalesce(result, 0) > 0)",
}


def predict_trader_churn(
    tables: BrokerTables, train_at: datetime, score_at: datetime
) -> DataFrame:
    """Predict the probability that traders active in the month before ``score_at`` make no trade the month after."""

    def build_examples(cutoff: datetime) -> DataFrame:
        active_traders = _build_customer_features(tables, cutoff).filter(
            f"trade_age <= {HORIZON_DAYS}"
        )
        return active_traders.selectExpr(
            "user_id", "later_trades = 0 AS churned", "features"
        )

    return with_chance(
        build_examples(train_at), build_examples(score_at), "churned", "score"
    ).drop("features")


def predict_deposit_value(
    tables: BrokerTables, train_at: datetime, score_at: datetime
) -> DataFrame:
    """Return next month's predicted and actual deposit totals for each customer who deposited before ``score_at``."""

    def build_examples(cutoff: datetime) -> DataFrame:
        depositors = _build_customer_features(tables, cutoff).filter(
            "deposit_count > 0"
        )
        return depositors.selectExpr("user_id", "later_deposits AS actual", "features")

    return with_forecast(
        build_examples(train_at), build_examples(score_at), "actual", "predicted"
    ).drop("features")


def _build_customer_features(tables: BrokerTables, cutoff: datetime) -> DataFrame:
    """Build per-customer ``features`` from before the cutoff and ``later_`` totals from the month after it."""

    def age_days(time_col: str) -> Column:
        return (
            seconds_between(time_col, timestamp_literal(cutoff))
            / timedelta(days=1).total_seconds()
        )

    kind = F.when(is_deposit(), "deposit").when(is_withdrawal(), "withdrawal")
    transactions = tables.deposits.withColumn("kind", kind).filter(
        "kind IS NOT NULL AND transaction_amount > 0"
    )
    # Exclude the P&L of positions still open at the cutoff, as it was not yet known.
    realised_pnl = F.when(
        F.col("position_closed") < timestamp_literal(cutoff), F.col("net_pnl_real")
    )
    trades = tables.trades.withColumn("amount", realised_pnl)
    events = union_by_name(
        [
            transactions.selectExpr(
                "user_id",
                "kind",
                "transaction_created AS time",
                "transaction_amount AS amount",
            ),
            trades.selectExpr(
                "user_id", "'trade' AS kind", "position_created AS time", "amount"
            ),
        ]
    )
    events = events.filter(
        F.col("time") < timestamp_literal(cutoff + timedelta(HORIZON_DAYS))
    ).withColumn("age", age_days("time"))
    totals = events.groupBy("user_id").agg(
        *map(F.expr, _history_aggregates()),
        F.expr("count_if(kind = 'trade' AND age <= 0) AS later_trades"),
        exact_total(F.expr("IF(kind = 'deposit' AND age <= 0, amount, NULL)")).alias(
            "later_deposits"
        ),
    )
    customers = totals.join(
        tables.users.select(
            "user_id", age_days("registered").alias("registration_age")
        ),
        "user_id",
    )
    features = customers.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features
    )


def _history_aggregates() -> list[str]:
    def filter_before_cutoff(aggregate: str, kind: str) -> str:
        return f"{aggregate} FILTER (WHERE kind = '{kind}' AND age > 0)"

    return [
        *(
            f"{filter_before_cutoff('min(age)', kind)} AS {kind}_age"
            for kind in EVENT_TYPES
        ),
        *(
            f"{filter_before_cutoff('count(*)', kind)} AS {kind}_count"
            for kind in EVENT_TYPES
        ),
        *(
            f"coalesce({filter_before_cutoff(f'sum(exp(-age / {days}))', kind)}, 0) AS {kind}_weight_{days}"
            for kind in EVENT_TYPES
            for days in DECAY_DAYS
        ),
        "max(age) AS first_age",
        f"{filter_before_cutoff('avg(amount)', 'deposit')} AS mean_deposit",
        f"{filter_before_cutoff('sum(amount)', 'trade')} AS result",
    ]
