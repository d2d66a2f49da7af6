"""Queries that train models on a dataset's earlier months and score later ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from brokerloom.models import behaviour, clusters, conversion
from brokerloom.models.unusual_traffic import detect_affiliate_anomalies
from brokerloom.periods import DayRange
from brokerloom.queries.affiliates import load_default_directory, load_default_roi
from brokerloom.queries.standard import AFFILIATE_MONTHS
from brokerloom.sources.dataset import read_warehouse_tables, read_tables

# The last training customer's six-day label window closes before the first scored customer registers.
TRAINING_REGISTRATION_CUTOFF = date(2025, 3, 26)
SCORING_REGISTRATION_RANGE = DayRange(date(2025, 4, 1), date(2025, 5, 25))
TRAINING_AS_OF = datetime(2025, 4, 1)
SCORING_AS_OF = datetime(2025, 5, 1)


def predict_first_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new customer's probability of depositing within six days of registration."""
    users, deposits = read_tables(spark, data_dir, "users", "deposits")
    return conversion.predict_first_deposit(
        users, deposits, TRAINING_REGISTRATION_CUTOFF, SCORING_REGISTRATION_RANGE
    )


def predict_trader_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active trader's probability of churn (no trades in the next 30 days)."""
    return behaviour.predict_trader_churn(
        read_warehouse_tables(spark, data_dir), TRAINING_AS_OF, SCORING_AS_OF
    )


def predict_deposit_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each depositor's total deposit amount over the next 30 days."""
    return behaviour.predict_deposit_value(
        read_warehouse_tables(spark, data_dir), TRAINING_AS_OF, SCORING_AS_OF
    )


def trader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traders into five clusters by trading behaviour."""
    return clusters.cluster_traders(*read_tables(spark, data_dir, "users", "trades"))


def unusual_affiliate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect affiliate-months whose traffic or customer metrics are anomalous relative to peers."""
    roi = load_default_roi(spark, data_dir)
    tables = read_warehouse_tables(spark, data_dir)
    return detect_affiliate_anomalies(
        roi, load_default_directory(spark, data_dir), tables, AFFILIATE_MONTHS
    )
