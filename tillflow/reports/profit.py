"""Reports on profit over time, computed from the ledger of sales and expenses.

Facts are pre-aggregated per day and region. Window functions run over those daily rows, so the size of each
region's partition depends on the date range rather than on sales volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.clock import instant, week_to_date_range
from tillflow.functions.dates import (
    last_week_start,
    month_start,
    explode_periods,
    week_start,
)
from tillflow.functions.money import profit_columns, total
from tillflow.functions.text import normalize_label
from tillflow.operators.history import with_employee_as_of
from tillflow.operators.summaries import aggregate_daily_totals, ledger_aggregates
from tillflow.session import materialize


def profit_by_region(ledger: DataFrame) -> DataFrame:
    """Compute revenue, expenses, profit and margin per region."""
    return (
        ledger.groupBy("region_id")
        .agg(*ledger_aggregates())
        .withColumns(profit_columns())
    )


def filter_current_week(facts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter to facts with an ``event_date`` from Monday through the ``as_of`` date, inclusive."""
    return facts.filter(F.col("event_date").between(*week_to_date_range(as_of)))


def week_to_date_profit(ledger: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute week-to-date totals per region, with the week's Monday as ``week_start_date``."""
    now = instant(as_of)
    return profit_by_region(filter_current_week(ledger, now)).select(
        week_start(F.lit(now)).alias("week_start_date"), "*"
    )


def week_over_week(ledger: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compare each region's week-to-date revenue and profit with the same days of the previous week."""
    now = instant(as_of)
    event_date = F.to_date("event_time")
    in_this_week = event_date.between(*week_to_date_range(now))
    in_last_week = event_date.between(*week_to_date_range(now, weeks_back=1))
    revenue = F.col("sales_amount")
    profit = F.expr("sales_amount - expense_amount")
    return (
        ledger.filter(in_this_week | in_last_week)
        .withColumns(
            {
                "week_start_date": week_start(F.lit(now)),
                "last_week_start_date": last_week_start(F.lit(now)),
            }
        )
        .groupBy("region_id", "week_start_date", "last_week_start_date")
        .agg(
            total(F.when(in_this_week, revenue)).alias("revenue"),
            total(F.when(in_last_week, revenue)).alias("last_revenue"),
            total(F.when(in_this_week, profit)).alias("profit"),
            total(F.when(in_last_week, profit)).alias("last_profit"),
        )
        .selectExpr(
            "*",
            "profit - last_profit AS profit_change",
            "try_divide(revenue - last_revenue, last_revenue) AS revenue_growth",
        )
    )


def rollup(ledger: DataFrame) -> DataFrame:
    """Roll up profit per region by day, week, month and all time. Company-wide totals have a null ``region_id``."""
    period_keys = ["grain", "period_start"]
    return (
        aggregate_daily_totals(ledger)
        .select("*", explode_periods("event_date", ["day", "week", "month", "all"]))
        .groupingSets(
            [[*period_keys, "region_id"], period_keys], *period_keys, "region_id"
        )
        .agg(*_sum_aggregates())
        .withColumns(profit_columns())
    )


def running(ledger: DataFrame) -> DataFrame:
    """Compute each region's profit for every day in the ledger's date range, with week-to-date and trailing 28-day sums."""
    daily_totals = materialize(aggregate_daily_totals(ledger))
    date_range = daily_totals.agg(
        F.sequence(F.min("event_date"), F.max("event_date"))
    ).scalar()
    date_spine = (
        daily_totals.select("region_id").distinct().withColumn("span", date_range)
    )
    date_spine = date_spine.selectExpr(
        "region_id", "explode(span) AS event_date", "0L AS profit"
    )
    daily_profit = daily_totals.selectExpr(
        "region_id", "event_date", "total_revenue - total_expenses AS profit"
    )

    week_to_date_window = Window.partitionBy(
        "region_id", week_start("event_date")
    ).orderBy("event_date")
    trailing_28d_window = (
        Window.partitionBy("region_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-27, 0)
    )
    return (
        daily_profit.unionByName(date_spine)
        .groupBy("region_id", "event_date")
        .agg(F.sum("profit").alias("profit"))
        .withColumn("trailing_28_profit", F.sum("profit").over(trailing_28d_window))
        .withColumn("week_to_date_profit", F.sum("profit").over(week_to_date_window))
        .select(
            "region_id",
            "event_date",
            "profit",
            "week_to_date_profit",
            "trailing_28_profit",
        )
    )


def find_loss_streaks(ledger: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a region's expenses exceeded its revenue."""
    loss_day_number = F.row_number().over(
        Window.partitionBy("region_id").orderBy("event_date")
    )
    return (
        aggregate_daily_totals(ledger)
        .withColumn("loss", F.expr("total_expenses - total_revenue"))
        .filter("loss > 0")
        .withColumn("streak", F.date_sub("event_date", loss_day_number))
        .groupBy("region_id", "streak")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("loss_days"),
            F.sum("loss").alias("total_loss"),
            F.max("loss").alias("worst_day_loss"),
        )
        .filter(F.col("loss_days") >= min_days)
        .drop("streak")
    )


def profit_by_department(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute monthly profit by the employee's department as of each fact's event time, defaulting to 'Unassigned'."""
    facts = ledger.filter("event_time IS NOT NULL").select(
        "employee_id", "event_time", "sales_amount", "expense_amount"
    )
    return (
        with_employee_as_of(facts, changes, ["department"])
        .groupBy(month_start("event_time").alias("month_start"), "employee.department")
        .agg(*ledger_aggregates())
        .groupBy(
            "month_start",
            F.coalesce(normalize_label("department"), F.lit("Unassigned")).alias(
                "department"
            ),
        )
        .agg(*_sum_aggregates())
        .withColumns(profit_columns())
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_revenue", "total_expenses")]
