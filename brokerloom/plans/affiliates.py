"""Affiliate reports built from the affiliate system's records and the warehouse fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerloom.books import BrokerTables
from brokerloom.functions.money import (
    CENT,
    dollar_text,
    exact_subtract,
    exact_total,
    grand_sum,
    or_zero,
    platform_pnl,
    safe_divide,
    subtotal,
    round_to_cents,
)
from brokerloom.functions.movements import (
    cashflow_totals,
    deposited,
    is_deposit,
    net_inflow,
)
from brokerloom.functions.times import (
    truncate_to_affiliate_month,
    in_affiliate_months,
    format_month,
    month_sequence,
)
from brokerloom.operators.columns import conform_to_schema
from brokerloom.operators.ranking import with_rank
from brokerloom.operators.totals import sum_by_keys, subtotal_by_keys, rollup_by_levels
from brokerloom.periods import DayRange
from brokerloom.plans.affiliate_tables import get_latest_directory, get_latest_roi
from brokerloom.schemas import AFFILIATE_ROI
from brokerloom.session import materialize

RECONCILIATION_METRICS = ("ftd", "deposit_sum", "pnl")


def monthly_summary(roi: DataFrame) -> DataFrame:
    """Return the distinct affiliate count, deposits and PnL for each month, sorted by month."""
    dated_records = conform_to_schema(roi, AFFILIATE_ROI).filter("month IS NOT NULL")
    return dated_records.groupBy("month").agg(*_summary_measures(roi)).orderBy("month")


def overall_summary(roi: DataFrame) -> DataFrame:
    """Return the grand totals in one row, with amounts also formatted for display."""
    totals = conform_to_schema(roi, AFFILIATE_ROI).agg(
        F.count("*").alias("record_count"), *_summary_measures(roi)
    )
    formatted_amounts = {
        f"{name}_text": dollar_text(name) for name in ("deposit_sum", "pnl")
    }
    return totals.withColumns(formatted_amounts)


def _summary_measures(roi: DataFrame) -> list[Column]:
    """Build the summary aggregates. Each is 0 if there are no values, but null if its source column is missing."""

    def build_measure(
        source_column: str, agg_expr: Column, name: str | None = None
    ) -> Column:
        return F.when(F.lit(source_column in roi.columns), agg_expr).alias(
            name or source_column
        )

    return [
        build_measure(
            "affiliate_id", F.countDistinct("affiliate_id"), name="affiliates"
        ),
        build_measure("deposit_count", or_zero(F.sum("deposit_count"))),
        build_measure("deposit_sum", round_to_cents(exact_total("deposit_sum"))),
        build_measure("pnl", round_to_cents(exact_total("pnl"))),
    ]


def scorecard(roi: DataFrame, directory: DataFrame) -> DataFrame:
    """Rank affiliates by the profit they generate, with funnel totals and directory attributes."""
    by_affiliate = get_latest_roi(roi).groupBy("affiliate_id")
    totals = by_affiliate.agg(
        F.count("*").alias("months"),
        *(
            or_zero(F.sum(name)).alias(name)
            for name in ("uniques", "registrations", "ftd")
        ),
        *(
            exact_total(name).alias(name)
            for name in ("deposit_sum", "our_profit", "aff_profit")
        ),
    )
    attributes = get_latest_directory(directory).selectExpr(
        "id AS affiliate_id", "program", "aff_segment", "manager_id"
    )
    rates = {
        "ftd_rate": safe_divide("ftd", "registrations"),
        "cost_per_ftd": safe_divide("aff_profit", "ftd"),
    }
    scorecards = attributes.join(totals, "affiliate_id", "right").withColumns(rates)
    return with_rank(scorecards, "our_profit", "affiliate_id", "profit_rank")


def manager_totals(
    directory: DataFrame, users: DataFrame, deposits: DataFrame
) -> DataFrame:
    """Roll up referred customers and their cash flow per program, per affiliate manager and overall."""
    cashflow = deposits.groupBy("user_id").agg(*cashflow_totals(subtotal))
    customers = users.join(cashflow, "user_id", "left").selectExpr(
        "aff AS id",
        "1 AS referred_users",
        "int(deposit_count > 0) AS depositors",
        "total_deposited",
        "total_withdrawn",
    )
    affiliates = get_latest_directory(directory).join(
        subtotal_by_keys(["id"], customers), "id", "left"
    )
    sum_fns = {
        "referred_users": F.sum,
        "depositors": F.sum,
        "total_deposited": grand_sum,
        "total_withdrawn": grand_sum,
    }
    measures = [or_zero(sum_fn(name)).alias(name) for name, sum_fn in sum_fns.items()]
    levels = {"manager_id": "manager", "program": "program"}
    return rollup_by_levels(
        affiliates, levels, [F.count("id").alias("affiliates"), *measures]
    )


def monthly_trend(roi: DataFrame, end_date: date) -> DataFrame:
    """Return each affiliate's monthly deposits since its first month, with change, share and cumulative profit."""
    reported = get_latest_roi(roi).select(
        "affiliate_id", F.col("month").cast("date"), "deposit_sum", "our_profit"
    )
    # Materialize to avoid re-parsing the pages for each of the three uses below.
    reported = materialize(reported.filter(F.col("month") <= end_date))
    first_months = reported.groupBy("affiliate_id").agg(
        F.min("month").alias("first_month")
    )
    month_spine = first_months.select(
        "affiliate_id",
        F.explode(month_sequence("first_month", end_date)).alias("month"),
    )
    # Safe to broadcast: one row per calendar month.
    month_totals = F.broadcast(
        reported.groupBy("month").agg(exact_total("deposit_sum").alias("month_total"))
    )

    affiliate_window = Window.partitionBy("affiliate_id").orderBy("month")
    gap_filled = sum_by_keys(["affiliate_id", "month"], month_spine, reported).join(
        month_totals, "month", "left"
    )
    trend = gap_filled.withColumn(
        "previous", F.lag("deposit_sum").over(affiliate_window)
    ).select(
        "affiliate_id",
        "month",
        "deposit_sum",
        exact_subtract("deposit_sum", "previous").alias("deposit_change"),
        safe_divide("deposit_sum", "month_total").alias("month_share"),
        exact_total("our_profit", affiliate_window).alias("running_profit"),
    )
    return trend.withColumn("month", format_month("month"))


def monthly_results_from_facts(tables: BrokerTables, date_range: DayRange) -> DataFrame:
    """Compute each affiliate's monthly results from the warehouse, using the affiliate system's calendar."""

    def select_monthly_measures(
        df: DataFrame, key: str, time_column: str, **measures: Column
    ) -> DataFrame:
        columns = (expr.alias(name) for name, expr in measures.items())
        return df.filter(in_affiliate_months(time_column, date_range)).select(
            truncate_to_affiliate_month(time_column).alias("month"), key, *columns
        )

    deposit_txns = tables.deposits.filter(is_deposit())
    first_deposits = deposit_txns.groupBy("user_id").agg(
        F.min("transaction_created").alias("time")
    )
    cash_measures = {
        "deposit_count": is_deposit().cast("int"),
        "deposit_sum": deposited(),
        "in_out": net_inflow(),
    }
    user_subtotals = subtotal_by_keys(
        ["month", "user_id"],
        select_monthly_measures(first_deposits, "user_id", "time", ftd=F.lit(1)),
        select_monthly_measures(
            tables.deposits, "user_id", "transaction_created", **cash_measures
        ),
        select_monthly_measures(
            tables.trades, "user_id", "position_created", pnl=platform_pnl()
        ),
    )
    referred_users = tables.users.filter("aff IS NOT NULL").withColumnRenamed(
        "aff", "affiliate_id"
    )
    totals = sum_by_keys(
        ["month", "affiliate_id"],
        select_monthly_measures(
            referred_users, "affiliate_id", "registered", registrations=F.lit(1)
        ),
        user_subtotals.join(
            referred_users.select("user_id", "affiliate_id"), "user_id"
        ).drop("user_id"),
    )
    return totals.withColumn("month", format_month("month"))


def reconcile_roi(
    roi: DataFrame, tables: BrokerTables, date_range: DayRange
) -> DataFrame:
    """Reconcile the affiliate system's monthly metrics with the warehouse, as a check before paying commissions."""
    join_keys = ["month", "affiliate_id"]

    def nest_metrics(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *join_keys, F.struct(*RECONCILIATION_METRICS).alias(struct_name)
        )

    def is_within_tolerance(metric: str) -> Column:
        return F.abs(exact_subtract(f"reported.{metric}", f"computed.{metric}")) < CENT

    joined = nest_metrics(get_latest_roi(roi), "reported").join(
        nest_metrics(monthly_results_from_facts(tables, date_range), "computed"),
        join_keys,
        "full",
    )
    status = (
        F.when(F.isnull("computed"), "only_reported")
        .when(F.isnull("reported"), "only_computed")
        .when(
            is_within_tolerance("ftd")
            & is_within_tolerance("deposit_sum")
            & is_within_tolerance("pnl"),
            "match",
        )
        .otherwise("mismatch")
    )
    metric_exprs = (
        f"{source}.{metric} AS {source}_{metric}"
        for metric in RECONCILIATION_METRICS
        for source in ("reported", "computed")
    )
    return joined.withColumn("status", status).selectExpr(
        *join_keys, *metric_exprs, "status"
    )
