"""Calendar effects on demand, estimated from orders, and a regional order forecast based on them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import retail
from tillflow.functions.money import total
from tillflow.models.poisson import fit_poisson_regression
from tillflow.session import materialize

CALENDAR_FEATURES = {
    "base": lambda day: F.lit(True),
    "weekend": retail.is_weekend,
    "salary_period": retail.is_salary_period,
    "early_festival": lambda day: retail.in_season(day, retail.EARLY_FESTIVAL),
    "main_festival": lambda day: retail.in_season(day, retail.MAIN_FESTIVAL),
}


@dataclass(frozen=True)
class CalendarModel:
    """Multiplicative model: a day's expected orders are the product of the ``factors`` of its active features."""

    factors: dict[str, float]
    day_counts: dict[str, int]

    def expected_orders(self, day: Column) -> Column:
        return prod(
            F.when(predicate(day), self.factors[name]).otherwise(1.0)
            for name, predicate in CALENDAR_FEATURES.items()
        )


def count_daily_orders(sales: DataFrame) -> DataFrame:
    grouped = sales.filter("event_time IS NOT NULL").groupBy(
        "region_id", F.to_date("event_time").alias("event_date")
    )
    return grouped.agg(F.count("*").alias("orders"))


def fit_calendar_model(
    daily_orders: DataFrame, count_empty_days: bool = True
) -> CalendarModel:
    """Fit a company-wide Poisson regression to the output of ``count_daily_orders``.

    With ``count_empty_days``, missing days within the date range count as zero orders. Spark aggregates the input to
    one order total per feature and one day count per combination of features.
    """
    flags = F.array(
        *[predicate(F.col("event_date")) for predicate in CALENDAR_FEATURES.values()]
    )
    dates = (
        F.sequence(F.min("event_date"), F.max("event_date"))
        if count_empty_days
        else F.collect_set("event_date")
    )
    rows = (
        daily_orders.agg(
            F.array(
                *[
                    total(F.when(flags[index], F.col("orders")))
                    for index in range(len(CALENDAR_FEATURES))
                ]
            ).alias("totals"),
            dates.alias("span"),
        )
        .selectExpr("totals", "explode(span) AS event_date")
        .groupBy("totals", flags.alias("applies"))
        .agg(F.count("*").alias("days"))
        .collect()
    )
    if not rows:
        return CalendarModel(
            dict.fromkeys(CALENDAR_FEATURES, 1.0), dict.fromkeys(CALENDAR_FEATURES, 0)
        )

    rows.sort(key=lambda row: row.applies)
    design = np.array([row.applies for row in rows], dtype=int)
    exposure = np.array([row.days for row in rows])
    day_counts = design.T @ exposure
    factors = np.where(
        day_counts > 0,
        np.exp(fit_poisson_regression(design, exposure, np.array(rows[0].totals))),
        1.0,
    )
    return CalendarModel(
        dict(zip(CALENDAR_FEATURES, factors.tolist())),
        dict(zip(CALENDAR_FEATURES, day_counts.tolist())),
    )


def select_trading_days(daily_orders: DataFrame) -> list[int]:
    """Return the epoch days with at least 10% of the order-weighted median daily order count.

    This excludes outlier dates and closures, which do not reflect demand. Collecting to the driver is safe because
    there is only one row per calendar day.
    """
    totals = sorted(
        map(
            tuple,
            daily_orders.groupBy(F.unix_date("event_date")).sum("orders").collect(),
        )
    )
    order_counts = np.sort([orders for _, orders in totals])
    weighted_median = (
        order_counts[np.searchsorted(np.cumsum(order_counts), order_counts.sum() / 2)]
        if totals
        else 0
    )
    return [day for day, orders in totals if 10 * orders >= weighted_median]


def estimate_demand_factors(sales: DataFrame) -> DataFrame:
    """Return one row per calendar feature with its fitted ``factor`` and the number of days it applies to."""
    model = fit_calendar_model(count_daily_orders(sales))
    structs = [
        F.struct(F.lit(name), F.lit(model.factors[name]), F.lit(model.day_counts[name]))
        for name in CALENDAR_FEATURES
    ]
    rows = F.array(*structs).cast(
        "array<struct<term: string, factor: double, day_count: bigint>>"
    )
    return sales.sparkSession.tvf.inline(rows)


def forecast_orders(
    sales: DataFrame, origin: date, horizon: int = 14, half_life: int = 42
) -> DataFrame:
    """Forecast each region's daily orders for ``horizon`` days from ``origin``, training only on earlier sales.

    The forecast is the calendar model, fitted on the days from ``select_trading_days``, times the region's share of
    expected orders. The share is exponentially weighted with a half-life of ``half_life`` days. The output also has
    the actual orders and a seasonal naive baseline: the same weekday in the week before ``origin``.
    """
    daily_orders = materialize(count_daily_orders(sales))
    day, orders = F.col("event_date"), F.col("orders")
    training_days = F.transform(
        F.lit(select_trading_days(daily_orders.filter(day < origin))).cast(
            "array<int>"
        ),
        F.date_from_unix_date,
    )
    model = fit_calendar_model(
        daily_orders.filter(F.array_contains(training_days, day)),
        count_empty_days=False,
    )

    def decay_weight(past_day: Column) -> Column:
        # Integer weights keep the sum deterministic regardless of the order in which tasks aggregate them.
        return F.ceil(
            F.pow(0.5, F.datediff(F.lit(origin), past_day) / half_life) * 10_000
        )

    def sum_orders_at_offsets(offsets: range) -> Column:
        return F.array(
            *[
                total(F.when(day == origin + timedelta(days=offset), orders))
                for offset in offsets
            ]
        )

    expected_total = F.aggregate(
        training_days,
        F.lit(0.0),
        lambda acc, d: acc + decay_weight(d) * model.expected_orders(d),
    )
    return (
        daily_orders.groupBy("region_id")
        .agg(
            (
                F.sum(F.when(day < origin, orders * decay_weight(day))) / expected_total
            ).alias("share"),
            sum_orders_at_offsets(range(-7, 0)).alias("last_week"),
            sum_orders_at_offsets(range(horizon)).alias("actual"),
        )
        .filter("share IS NOT NULL")
        .selectExpr("*", "posexplode(actual) AS (ahead, actual_orders)")
        .withColumn("event_date", F.date_add(F.lit(origin), "ahead"))
        .select(
            "region_id",
            "event_date",
            "actual_orders",
            F.expr("last_week[ahead % 7]").alias("baseline_orders"),
            (F.col("share") * model.expected_orders(day)).alias("forecast_orders"),
        )
    )
