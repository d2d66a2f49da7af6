"""Cash transaction and trade extracts, supporting the optional filters of the platform's two reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerloom.functions.times import in_date_range
from brokerloom.operators.skew import join_many_to_one
from brokerloom.periods import DayRange

Filter = DayRange | Collection[str | int] | str | int | None

DEPOSIT_FILTERS = (
    "transaction_id",
    "user_id",
    "country_name",
    "transaction_type",
    "transaction_created",
    "paygate",
    "payment_method",
    "transaction_platform_name",
    "transaction_platform_group",
    "aff_id",
    "aff_model",
    "traffic_group",
    "registration_date",
    "registration_platform_name",
    "registration_platform_group",
)
TRADE_FILTERS = (
    "position_id",
    "user_id",
    "position_created",
    "position_closed",
    "instrument_type",
    "asset",
    "close_reason",
    "trading_platform_name",
    "trading_platform_group",
)
# Trade filters on customer attributes, mapped to the corresponding ``users`` column.
CUSTOMER_FILTERS = {
    "aff_id": "aff",
    "aff_model": "aff_model",
    "country_name": "country",
    "registration_date": "registered",
    "registration_platform_name": "platform",
}
# Trade filters on customer acquisition attributes, which are only recorded in ``deposits``.
ORIGIN_FILTERS = ("traffic_group", "registration_platform_group")


def filter_deposits(deposits: DataFrame, **filters: Filter) -> DataFrame:
    """Return the cash transactions that match all given ``DEPOSIT_FILTERS``.

    A filter is a value or list of values, compared case-insensitively, or a ``DayRange`` for a timestamp
    column. Filters set to None are ignored. Rows with a null in a filtered column are excluded.
    """
    _validate_filter_names(filters, DEPOSIT_FILTERS)
    return _apply_filters(deposits, filters)


def filter_trades(
    trades: DataFrame,
    users: DataFrame | None = None,
    deposits: DataFrame | None = None,
    **filters: Filter,
) -> DataFrame:
    """Return the trades that match all given filters. See ``filter_deposits`` for the filter format.

    ``CUSTOMER_FILTERS`` require ``users``, and ``ORIGIN_FILTERS`` require ``deposits``. Trades whose customer
    is missing from a required lookup table are excluded.
    """
    _validate_filter_names(
        filters, (*TRADE_FILTERS, *CUSTOMER_FILTERS, *ORIGIN_FILTERS)
    )
    filtered_trades = _apply_filters(
        trades, {name: filters.get(name) for name in TRADE_FILTERS}
    )
    lookups = (
        (
            "users",
            users,
            {column: filters.get(name) for name, column in CUSTOMER_FILTERS.items()},
        ),
        ("deposits", deposits, {name: filters.get(name) for name in ORIGIN_FILTERS}),
    )
    for table_name, lookup_df, lookup_filters in lookups:
        if all(value is None for value in lookup_filters.values()):
            continue
        if lookup_df is None:
            raise ValueError(f"These filters need the {table_name} table")
        user_ids = (
            _apply_filters(lookup_df, lookup_filters).select("user_id").distinct()
        )
        filtered_trades = join_many_to_one(
            filtered_trades, user_ids, "user_id", "left_semi"
        )
    return filtered_trades.selectExpr(*trades.columns)


def _validate_filter_names(
    filters: Mapping[str, Filter], allowed: Sequence[str]
) -> None:
    if unknown := sorted(set(filters) - set(allowed)):
        raise ValueError(f"Unknown filters {unknown}; choose from {list(allowed)}")


def _apply_filters(df: DataFrame, filters: Mapping[str, Filter]) -> DataFrame:
    for col_name, filter_value in filters.items():
        if filter_value is not None:
            df = df.filter(_build_predicate(col_name, filter_value))
    return df


def _build_predicate(col_name: str, filter_value: Filter) -> Column:
    if isinstance(filter_value, DayRange):
        return in_date_range(col_name, filter_value)
    values = (
        [filter_value] if isinstance(filter_value, str | int) else list(filter_value)
    )
    if all(isinstance(value, str) for value in values):
        return F.lower(col_name).isin([value.lower() for value in values])
    return F.col(col_name).isin(values)
