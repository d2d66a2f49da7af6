"""Unit tests for column expressions. All malformed values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brokerloom.functions import money, parsing, times
from brokerloom.functions.csv_text import csv_fields, header_names
from brokerloom.periods import DayRange, Period
from tests.datasets import make_df


def assert_maps(spark, column_fn, cases: dict, input_type: str = "STRING") -> None:
    df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parses_dollar_amounts(spark, either_mode):
    valid_cases = {
        "$12.50": 12.5,
        "-$5.25": -5.25,
        "$-5.25": -5.25,
        " $1,234.50 ": 1234.5,
        "1.25E+01": 12.5,
        ".5": 0.5,
    }
    invalid_inputs = [
        None,
        "",
        "$",
        "#REF!",
        "USD 10",
        "12.5.0",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
    ]
    assert_maps(
        spark, parsing.dollar_amount, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_integers_without_precision_loss(spark, either_mode):
    valid_cases = {"12": 12, " 12.0 ": 12, "-7": -7, "1.2E1": 12}
    valid_cases |= {"9007199254740993.0": 2**53 + 1, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        None,
        "",
        "x",
        "1.5",
        "1.25e1",
        str(2**63),
        "1e40",
        "1.000000000000000000000001",
    ]
    assert_maps(
        spark, parsing.whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_converted_to_utc(spark, either_mode):
    valid_cases = {
        "2025-03-01T01:00:00+03:00": datetime(2025, 2, 28, 22),
        "2025-03-01 01:00:00.5-00:30 ": datetime(2025, 3, 1, 1, 30, 0, 500000),
        "2025-03-09T02:30:00.1234569Z": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-01": datetime(2025, 3, 1),
    }
    invalid_inputs = [
        None,
        "2025",
        "2025-02-30",
        "2025-03-01 24:00:00",
        "2025-03-01T01:00",
    ]
    invalid_inputs += ["2025-03-01Z", "0000-01-01", "+12:xx"]
    assert_maps(spark, parsing.utc_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_timezone_is_ignored_by_clock_time_and_rejected_by_zoneless_time(spark):
    assert_maps(
        spark,
        parsing.clock_time,
        {"2025-03-01T01:00:00+03:00": datetime(2025, 3, 1, 1)},
    )
    assert_maps(
        spark,
        parsing.zoneless_time,
        {"2025-03-01T01:00:00Z": None, "2025-03-01": datetime(2025, 3, 1)},
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.lists(st.text(',"\n\r\\ aé', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip_with_python_csv_writer(spark, records):
    def to_csv_record(fields: list[str]) -> str:
        csv.writer(buffer := io.StringIO()).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert_maps(
        spark, csv_fields, {to_csv_record(fields): fields for fields in records}
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert_maps(
        spark, csv_fields, {'a,"' + 'x"",' * 200_000 + '",': ["a", 'x",' * 200_000, ""]}
    )


def test_header_names(spark):
    cases = {
        '\N{BOM}"User ID", FIRST  name ,affId': ["user_id", "first__name", "affid"],
        " ": None,
        None: None,
    }
    assert_maps(spark, header_names, cases)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.decimals(-(10**8), 10**8, places=6), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_sums_match_decimal_arithmetic_regardless_of_partitioning(
    spark, amounts, num_partitions
):
    df = make_df(
        spark, "amount DOUBLE", [(float(amount),) for amount in amounts]
    ).repartition(num_partitions)
    assert df.agg(money.exact_sum("amount")).first()[0] == float(
        sum(amounts, Decimal(0))
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], "0.0"),
        ([-0.0], "0.0"),
        ([1e15, 0.01, -1e15], "0.01"),
        ([6e12] * 4, "24000000000000.0"),
    ],
)
def test_sums_avoid_rounding_error_and_overflow(spark, amounts, total):
    df = make_df(spark, "amount DOUBLE", [(amount,) for amount in amounts])
    assert str(df.agg(money.exact_sum("amount")).first()[0]) == total


def test_dollar_text_rounds_half_to_even(spark):
    cases = {
        1234.5: "$1234.50",
        -7.0: "$-7.00",
        0.125: "$0.12",
        2.675: "$2.68",
        -0.001: "$0.00",
        None: None,
    }
    assert_maps(spark, money.dollar_text, cases, "DOUBLE")


def test_period_ends_at_start_of_last_day_unless_whole_last_day_is_set(spark):
    midnight = datetime(2025, 5, 26)
    after_midnight = datetime(2025, 5, 26, 0, 0, 1)
    for whole_last_day in (False, True):
        period = Period.between(
            date(2025, 3, 26), date(2025, 5, 26), whole_last_day=whole_last_day
        )
        assert_maps(
            spark,
            lambda ts: times.in_period(ts, period),
            {midnight: True, after_midnight: whole_last_day},
            "TIMESTAMP_NTZ",
        )


def test_affiliate_months_end_three_hours_early(spark):
    cases = {
        datetime(2024, 12, 31, 21): "2025-01",
        datetime(2024, 12, 31, 20, 59, 59): "2024-12",
    }
    assert_maps(
        spark,
        lambda ts: times.format_month(times.truncate_to_affiliate_month(ts)),
        cases,
        "TIMESTAMP_NTZ",
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(times.timestamp_literal(aware_datetime)).first()[
        0
    ] == datetime(2024, 12, 31, 21)


def test_is_in_dates_handles_many_non_contiguous_dates(spark):
    alternate_dates = {None, *DayRange(date(2015, 1, 1), date(2025, 1, 1)).dates()[::2]}
    cases = {date(2015, 1, 1): True, date(2015, 1, 2): False, None: True}
    assert_maps(
        spark, lambda _: times.is_in_dates("value", alternate_dates), cases, "DATE"
    )
