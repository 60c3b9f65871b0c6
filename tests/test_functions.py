"""Tests for column expressions and clock utilities."""

from __future__ import annotations

import calendar
import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import parse_utc, create_df
from tillflow.clock import instant, week_to_date_range
from tillflow.functions import dates, money, retail, text
from tillflow.reports.payroll import get_pay_dates


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on inputs of the given types, preserving their order."""

    def evaluate(column_fn, input_types: str, inputs):
        schema = {
            f"c{index}": data_type
            for index, data_type in enumerate(input_types.split())
        }
        df = create_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
        )
        return df.select(column_fn(*map(F.col, schema))).toArrow().column(0).to_pylist()

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts a column function maps each key of a dictionary to its value."""

    def assert_maps(column_fn, input_types: str, expected: dict):
        assert dict(zip(expected, apply(column_fn, input_types, expected))) == expected

    return assert_maps


def test_profit(check):
    check(
        money.profit,
        "bigint bigint",
        {(2000, 1000): 1000, (1000, 1500): -500, (None, 1): None},
    )


def test_margin_is_zero_without_revenue(check):
    expected = {(2000, 1000): 50.0, (1000, -500): -50.0, (0, -9): 0.0, (None, 1): None}
    check(money.profit_margin, "bigint bigint", expected)


def test_margin_rounds_exact_halves_away_from_zero(check):
    def compute_exact_margin(revenue, profit):
        return float(
            (Decimal(100 * profit) / revenue).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    near_half_cases = [
        (20_000 * 10**14, sign * (201 * 10**14 + offset))
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    small_value_cases = [
        (revenue, profit)
        for revenue in (3, 7, 800, 20_000)
        for profit in range(-210, 210, 3)
    ]
    check(
        money.profit_margin,
        "bigint bigint",
        {
            pair: compute_exact_margin(*pair)
            for pair in near_half_cases + small_value_cases
        },
    )


def test_iso_week_of_month(check):
    expected = {
        date(2026, 5, 10): 2,
        date(2026, 6, 9): 3,
        date(2024, 1, 1): -50,
        date(2025, 12, 29): -46,
        None: None,
    }
    check(dates.iso_week_of_month, "date", expected)


def test_calendar_week_of_month_matches_monthcalendar(check):
    def get_week_number(day):
        return next(
            week_number
            for week_number, week in enumerate(
                calendar.monthcalendar(day.year, day.month), 1
            )
            if day.day in week
        )

    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(800)]
    check(
        dates.calendar_week_of_month,
        "date",
        {day: get_week_number(day) for day in days},
    )


def test_weeks_start_on_monday(check):
    sunday_night = parse_utc("2026-06-14 23:59:59.999999")
    monday = parse_utc("2026-06-15")
    check(
        dates.week_start,
        "timestamp",
        {sunday_night: date(2026, 6, 8), monday: date(2026, 6, 15)},
    )
    check(
        dates.last_week_start,
        "timestamp",
        {parse_utc("2026-06-09"): date(2026, 6, 1), monday: date(2026, 6, 8)},
    )
    check(dates.weekday_name, "date", {date(2026, 6, 9): "Tuesday", None: None})


def test_time_bucket_rounds_down_before_and_after_epoch(check):
    expected = {
        parse_utc("1969-12-31 23:59:59.5"): -1,
        parse_utc("1970-01-01 00:59:59.9"): 0,
        parse_utc("1970-01-01 01:00"): 1,
    }
    check(
        lambda timestamp: dates.time_bucket(timestamp, dates.HOUR),
        "timestamp",
        expected,
    )


def test_epoch_millis_must_be_all_digits(check):
    invalid_cases = dict.fromkeys(["", "-5", "12 ", "1e3", "12\n", "9" * 30, None])
    check(
        dates.from_epoch_millis,
        "string",
        {"1767225600999": parse_utc("2026-01-01 00:00:00.999")} | invalid_cases,
    )


def test_normalize_label_preserves_synonyms_tabs_and_inner_spaces(check):
    expected = {
        " CUSTOMER SUPPORT ": "Customer Support",
        "Infra": "Infra",
        "\tA  b-c": "\ta  B-c",
        "éTÉ": "Été",
    }
    check(text.normalize_label, "string", expected | {None: None})
    check(
        lambda label: text.normalize_label_or_default(label, "None"),
        "string",
        {" ": "None", None: "None", "x": "X"},
    )


def test_surrogate_key_hashes_timestamp_without_trailing_zeros(check):
    hash_inputs = {
        (7, parse_utc("10:00:00.250"), "U"): "7||2026-01-05 10:00:00.25||U",
        (7, parse_utc("10:00"), "I"): "7||2026-01-05 10:00:00||I",
    }
    expected = {
        row: hashlib.sha256(hash_input.encode()).hexdigest()
        for row, hash_input in hash_inputs.items()
    }
    check(
        lambda *_: text.surrogate_key("c0", "c1", "c2"),
        "bigint timestamp string",
        expected,
    )


def test_season_ranges_are_inclusive_and_wrap_at_year_end(check):
    year_end_factors = {"12-25": 1.0, "12-26": 2.2, "01-05": 2.2, "01-06": 1.0}
    factors_by_day = year_end_factors | {
        "01-23": 1.8,
        "03-15": 1.6,
        "08-13": 2.0,
        "10-11": 1.0,
    }
    expected = {
        parse_utc(f"2031-{day}"): factor for day, factor in factors_by_day.items()
    }
    check(
        lambda timestamp: retail.season_factor(
            timestamp, retail.FESTIVAL_SEASON_FACTORS
        ),
        "timestamp",
        expected,
    )


def test_hour_factors(apply):
    factors = apply(
        retail.hour_factor,
        "timestamp",
        [parse_utc(f"{hour:02}:59") for hour in range(24)],
    )
    assert factors == [0.2] * 9 + [0.8] + [1.0] * 6 + [0.8] * 2 + [0.9] * 4 + [0.2] * 2


def test_salary_band_uses_first_matching_keyword(check):
    expected = {
        "Senior MANAGER": [140_000, 200_000],
        "Lead Associate": [50_000, 80_000],
        None: [60_000, 100_000],
    }
    check(retail.salary_band, "string", expected)


def test_february_has_pay_date_only_when_clamped_to_month_end():
    date_range = date(2028, 1, 31), date(2028, 3, 30)
    assert get_pay_dates(*date_range) == [date(2028, 3, 30)]
    assert get_pay_dates(*date_range, clamp_to_month_end=True) == [
        date(2028, 2, 29),
        date(2028, 3, 30),
    ]


def test_clock_uses_utc():
    assert instant("2026-01-05 01:00+05:30") == datetime(
        2026, 1, 4, 19, 30, tzinfo=timezone.utc
    )
    assert week_to_date_range(instant("2026-01-05 01:00+05:30")) == (
        date(2025, 12, 29),
        date(2026, 1, 4),
    )
    assert week_to_date_range(instant(date(2026, 1, 7)), weeks_back=1) == (
        date(2025, 12, 29),
        date(2025, 12, 31),
    )
