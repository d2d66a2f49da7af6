"""Customer reports: lifetime metrics, first deposits, funnels and linked accounts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import exact_sum, safe_divide, sum_subtotals
from brokerloom.functions.movements import (
    CASHFLOW_COLUMNS,
    cashflow_totals,
    is_deposit,
    net_inflow,
)
from brokerloom.functions.times import (
    interval_literal,
    format_month,
    truncate_to_month,
    calendar_months_between,
    month_sequence,
    seconds_between,
    is_at_or_before,
)
from brokerloom.operators.columns import fill_nulls_with_zero
from brokerloom.operators.components import connected_components
from brokerloom.operators.merging import top_n_per_key
from brokerloom.operators.skew import join_many_to_one
from brokerloom.operators.totals import (
    sum_by_keys,
    subtotal_by_keys,
    finalize_subtotals,
)
from brokerloom.session import materialize

FUNNEL_WINDOW = timedelta(days=30)
IDENTIFIER_COLUMNS = ("email", "phone", "android_advertising_id", "idfa")


def trading_activity(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's trade count, latest trade time and real-money PnL up to ``as_of``."""
    trades_to_date = trades.filter(is_at_or_before("position_created", as_of))
    return trades_to_date.groupBy("user_id").agg(
        F.count("*").alias("trade_count"),
        F.max("position_created").alias("last_trade"),
        exact_sum("net_pnl_real").alias("net_pnl_real"),
    )


def user_features(tables: BrokerTables, as_of: datetime) -> DataFrame:
    """Return one row per customer with lifetime cash flow and trading metrics up to ``as_of``."""
    cashflow = (
        tables.deposits.filter(is_at_or_before("transaction_created", as_of))
        .groupBy("user_id")
        .agg(*cashflow_totals())
    )
    features = (
        tables.users.select("user_id", "registered", "training_balance")
        .join(cashflow, "user_id", "left")
        .join(trading_activity(tables.trades, as_of), "user_id", "left")
    )
    return fill_nulls_with_zero(features, *CASHFLOW_COLUMNS, "trade_count")


def non_depositors(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return the customers who never deposited, with a count of their other cash movements."""
    movement_stats = deposits.groupBy("user_id").agg(
        F.bool_or(is_deposit()).alias("has_deposit"),
        F.count("*").alias("other_movements"),
    )
    customers = users.select(
        "user_id", "email", "aff", "registered", "training_balance"
    )
    without_deposits = customers.join(movement_stats, "user_id", "left").filter(
        "has_deposit IS NOT TRUE"
    )
    return fill_nulls_with_zero(without_deposits.drop("has_deposit"), "other_movements")


def first_time_deposits(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return each customer's first deposit, which earns the affiliate a commission, and the time of the second."""
    deposit_txns = deposits.filter(is_deposit()).dropna(
        subset=["user_id", "transaction_created"]
    )
    dedup_order = ["transaction_created", F.desc("transaction_amount")]
    deduplicated = top_n_per_key(
        deposit_txns, ["user_id", "transaction_id"], dedup_order, 1
    )
    first_two_deposits = top_n_per_key(
        deduplicated, ["user_id"], ["transaction_created", "transaction_id"], 2
    )
    next_deposit_time = F.lead("transaction_created").over(
        Window.partitionBy("user_id").orderBy("place")
    )
    first_deposits = first_two_deposits.withColumn(
        "second_deposit", next_deposit_time
    ).filter("place = 1")
    seconds_to_deposit = F.floor(seconds_between("registered", "transaction_created"))
    return first_deposits.join(
        users.selectExpr("user_id", "aff AS affiliate_id", "registered"), "user_id"
    ).select(
        "user_id",
        "affiliate_id",
        "transaction_id",
        "transaction_created",
        "transaction_amount",
        seconds_to_deposit.alias("seconds_to_deposit"),
        "second_deposit",
    )


def registration_funnel(
    tables: BrokerTables, window: timedelta = FUNNEL_WINDOW
) -> DataFrame:
    """Count the new customers who deposit, then trade, then deposit again within ``window`` of registering."""
    group_keys = ["cohort", "aff_model"]
    customers = tables.users.filter("registered IS NOT NULL").select(
        "user_id",
        format_month(truncate_to_month("registered")).alias("cohort"),
        "aff_model",
        "registered",
        (F.col("registered") + interval_literal(window)).alias("deadline"),
    )
    deposit_txns = tables.deposits.filter(is_deposit()).selectExpr(
        "user_id", "transaction_created AS time"
    )
    depositors = (
        join_many_to_one(deposit_txns, customers, "user_id")
        .filter("time BETWEEN registered AND deadline")
        .groupBy("user_id", *group_keys, "deadline")
        .agg(F.min("time").alias("first_deposit"), F.max("time").alias("last_deposit"))
        .transform(materialize)
    )
    traders = (
        join_many_to_one(
            tables.trades.select("user_id", "position_created"), depositors, "user_id"
        )
        .filter("position_created BETWEEN first_deposit AND deadline")
        .groupBy("user_id", *group_keys)
        .agg(F.expr("bool_or(position_created < last_deposit) AS came_back"))
    )
    return sum_by_keys(
        group_keys,
        customers.selectExpr(*group_keys, "1 AS registered_users"),
        depositors.selectExpr(*group_keys, "1 AS deposited"),
        traders.selectExpr(*group_keys, "1 AS traded", "int(came_back) AS redeposited"),
    )


def cohort_retention(tables: BrokerTables, end_date: date) -> DataFrame:
    """Compute monthly trader retention and cumulative net deposits per customer for each registration cohort."""
    cohorts = tables.users.select(
        "user_id", truncate_to_month("registered").alias("cohort")
    ).filter("cohort IS NOT NULL")
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    month_spine = cohort_sizes.withColumn(
        "month", F.explode(month_sequence("cohort", end_date))
    )
    trades = tables.trades.withColumns(
        {"month": truncate_to_month("position_created"), "trades": F.lit(1)}
    )
    movements = tables.deposits.withColumns(
        {"month": truncate_to_month("transaction_created"), "net": net_inflow()}
    )
    keys = ["user_id", "month"]
    user_months = subtotal_by_keys(
        keys, trades.select(*keys, "trades"), movements.select(*keys, "net")
    )
    activity = user_months.join(cohorts, "user_id").filter(
        F.col("month").between(F.col("cohort"), end_date)
    )
    activity = activity.selectExpr(
        "cohort", "month", "int(trades > 0) AS active_traders", "net AS net_deposits"
    )
    cumulative_net = sum_subtotals(
        "net_deposits", Window.partitionBy("cohort").orderBy("month")
    )
    cohort_months = finalize_subtotals(
        subtotal_by_keys(["cohort", "month"], month_spine, activity).withColumn(
            "so_far", cumulative_net
        )
    )
    return cohort_months.select(
        format_month("cohort").alias("cohort"),
        calendar_months_between("cohort", "month").alias("months_since"),
        "cohort_size",
        "active_traders",
        safe_divide("active_traders", "cohort_size").alias("retention"),
        "net_deposits",
        safe_divide("so_far", "cohort_size").alias("value_per_user"),
    )


def extract_user_identifiers(users: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and identifier ``value``, prefixed with its index in ``IDENTIFIER_COLUMNS``."""
    # An ID containing only zeros and hyphens means the device opted out of tracking.
    identifier_exprs = ", ".join(
        f"IF(btrim(trim({name}), '0-') != '', concat({index}, ':', lower(trim({name}))), NULL)"
        for index, name in enumerate(IDENTIFIER_COLUMNS)
    )
    return users.selectExpr(
        "user_id", f"explode(array({identifier_exprs})) AS value"
    ).filter("value IS NOT NULL")


def build_account_edges(users: DataFrame) -> DataFrame:
    """Build edges from the lowest user ID ``a`` with each shared identifier to every other user ``b`` that has it.

    This avoids a pairwise self-join, so an identifier shared by millions of users yields only one edge per user.
    """
    identifiers = extract_user_identifiers(users)
    user_id_bounds = identifiers.groupBy("value").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )
    shared_identifiers = join_many_to_one(
        identifiers, user_id_bounds.filter("first < last"), "value"
    )
    return shared_identifiers.selectExpr("first AS a", "user_id AS b").filter("a != b")


def linked_accounts(users: DataFrame) -> DataFrame:
    """Group the accounts that share an email, phone or device ID, directly or through other accounts."""
    components = connected_components(build_account_edges(users)).withColumnRenamed(
        "node", "user_id"
    )
    accounts = users.select("user_id", "aff")
    linked = materialize(accounts.join(components, "user_id"))
    groups = linked.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.countDistinct("aff").alias("affiliates"),
    )
    unlinked = accounts.join(
        linked.select("user_id"), "user_id", "left_anti"
    ).selectExpr(
        "user_id",
        "user_id AS group_id",
        "1L AS group_size",
        "bigint(aff IS NOT NULL) AS affiliates",
    )
    return unlinked.union(
        join_many_to_one(linked, groups, "component").select(*unlinked.columns)
    )
