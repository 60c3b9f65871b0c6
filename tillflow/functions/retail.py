"""Business rules for planning: trading calendar, cost factors and salary bands."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A season is an inclusive range from a start to an end (month, day) that recurs every year.
Season = tuple[tuple[int, int], tuple[int, int]]

MAIN_FESTIVAL: Season = ((10, 15), (11, 15))
YEAR_END: Season = ((12, 26), (1, 5))
JANUARY_SALE: Season = ((1, 23), (1, 26))
SPRING_FESTIVAL: Season = ((3, 10), (3, 15))
AUGUST_SALE: Season = ((8, 13), (8, 15))
EARLY_FESTIVAL: Season = ((9, 20), (10, 10))

# Seasonal multipliers for demand and for logistics costs.
FESTIVAL_SEASON_FACTORS = {
    MAIN_FESTIVAL: 2.5,
    YEAR_END: 2.2,
    JANUARY_SALE: 1.8,
    SPRING_FESTIVAL: 1.6,
    AUGUST_SALE: 2.0,
    EARLY_FESTIVAL: 2.3,
}
LOGISTICS_FACTORS = {
    MAIN_FESTIVAL: 2.2,
    YEAR_END: 1.9,
    EARLY_FESTIVAL: 2.0,
    AUGUST_SALE: 1.6,
}

# Demand relative to the peak, keyed by inclusive (start hour, end hour) range.
HOUR_FACTORS = {(9, 9): 0.8, (10, 15): 1.0, (16, 17): 0.8, (18, 21): 0.9}
NIGHT_FACTOR = 0.2
DAYTIME_HOURS = (9, 17)
SALARY_PERIOD_DAYS = (1, 5)

# Cost multipliers keyed by region id.
REGION_FACTORS = {1: 0.85, 2: 1.15, 3: 1.20, 4: 1.10, 5: 0.90, 6: 0.80}

# Annual salary bands by role keyword. Order matters: the first keyword in this list that the role contains is used.
SALARY_BANDS = (
    ("associate", 50_000, 80_000),
    ("manager", 140_000, 200_000),
    ("senior", 110_000, 160_000),
    ("lead", 110_000, 160_000),
    ("coordinator", 75_000, 105_000),
    ("executive", 70_000, 110_000),
    ("specialist", 80_000, 120_000),
)
DEFAULT_BAND = (60_000, 100_000)


def is_weekend(time: Column) -> Column:
    return F.weekday(time) >= 5


def is_daytime(time: Column) -> Column:
    return F.hour(time).between(*DAYTIME_HOURS)


def is_salary_period(time: Column) -> Column:
    """Check whether ``time`` falls in the first days of the month, when customers have just been paid."""
    return F.dayofmonth(time).between(*SALARY_PERIOD_DAYS)


def in_season(time: Column, season: Season) -> Column:
    start, end = (month * 100 + day for month, day in season)
    month_day = F.month(time) * 100 + F.dayofmonth(time)
    return (
        month_day.between(start, end)
        if start <= end
        else (month_day >= start) | (month_day <= end)
    )


def season_factor(time: Column, factors: Mapping[Season, float]) -> Column:
    """Return the factor of the season containing ``time``: 1 if no season matches, or null if ``time`` is null."""
    cases = ((in_season(time, season), factor) for season, factor in factors.items())
    return _first_match(cases, F.when(time.isNotNull(), 1.0))


def hour_factor(time: Column) -> Column:
    """Return the demand for the hour of ``time`` relative to the peak, or null if ``time`` is null."""
    cases = (
        (F.hour(time).between(*hour_range), factor)
        for hour_range, factor in HOUR_FACTORS.items()
    )
    return _first_match(cases, F.when(time.isNotNull(), NIGHT_FACTOR))


def region_factor(
    region_id: Column, factors: Mapping[int, float] = REGION_FACTORS
) -> Column:
    """Return the cost factor for a region, defaulting to 1 for a null or unlisted id."""
    return _first_match(
        ((region_id == region, factor) for region, factor in factors.items()), 1.0
    )


def salary_band(
    role: Column, bands: Sequence[tuple[str, int, int]] = SALARY_BANDS
) -> Column:
    """Return the salary band for a role as a ``[min, max]`` array."""
    role_lower = F.lower(role)
    cases = (
        (role_lower.contains(keyword), F.lit([low, high]))
        for keyword, low, high in bands
    )
    return _first_match(cases, list(DEFAULT_BAND)).cast("array<bigint>")


def _first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    return F.coalesce(
        *[F.when(condition, value) for condition, value in cases], F.lit(default)
    )
