"""Regional summaries of sales, expenses and profit, for both batch and streaming input.

Facts are aggregated before the join to regions, and profit is computed from a union of sales and expenses (the
ledger) instead of a join. Each task then emits one partial aggregate per window even for a skewed region, and a
streaming query needs only one stateful operator.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.feeds import EXPENSES, FACT_FEEDS, SALES, FactFeed
from tillflow.functions.dates import HOUR, format_duration, window_bounds
from tillflow.functions.money import profit_columns
from tillflow.operators.latest import latest_per_key


def conform_regions(regions: DataFrame) -> DataFrame:
    """Add ``city``: the region's name in title case, untrimmed."""
    return regions.withColumn("city", F.initcap("region_name"))


def get_current_cities(regions: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the ``city`` from each region's latest event, so redelivered or renamed regions cannot fan out a join."""
    return latest_per_key(regions, ["region_id"], order).select("region_id", "city")


def with_city(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city`` after ``region_id`` and drop unknown regions. Spark broadcasts ``cities`` if it is small enough."""
    columns = list(summary.columns)
    columns.insert(columns.index("region_id") + 1, "city")
    return summary.join(cities, "region_id").select(*columns)


def to_ledger_entries(
    facts: DataFrame, feed: FactFeed, keep: Sequence[str] = ()
) -> DataFrame:
    """Map one feed's rows to the ledger schema, with 0 for the other feed's amount."""
    amount_cols = [
        fact_feed.amount if fact_feed is feed else f"0L AS {fact_feed.amount}"
        for fact_feed in FACT_FEEDS
    ]
    id_cols = [f"'{feed.kind}' AS kind", f"{feed.key} AS fact_id"]
    return facts.selectExpr(*id_cols, "region_id", "event_time", *amount_cols, *keep)


def build_ledger(
    sales: DataFrame, expenses: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union sales and expenses into one ledger. ``keep`` lists extra columns to retain, which both inputs must have."""
    return to_ledger_entries(sales, SALES, keep).unionByName(
        to_ledger_entries(expenses, EXPENSES, keep)
    )


def ledger_aggregates() -> list[Column]:
    return [
        F.sum("sales_amount").alias("total_revenue"),
        F.sum("expense_amount").alias("total_expenses"),
    ]


def order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.sum("sales_amount").alias("total_revenue"),
    ]


def aggregate_by_window(
    facts: DataFrame,
    aggregates: Sequence[Column],
    width: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per event-time window and region. Facts with a null ``event_time`` are dropped."""
    window = F.window(
        "event_time", format_duration(width), format_duration(slide or width)
    )
    return (
        facts.groupBy(window, "region_id")
        .agg(*aggregates)
        .select(*window_bounds(), "*")
        .drop("window")
    )


def sales_summary(sales: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Aggregate orders, distinct products, units, revenue and averages per window and region. The distinct count is
    exact in batch and approximate in streaming, where the state would otherwise hold every product per open window.
    """
    count_products = F.approx_count_distinct if sales.isStreaming else F.count_distinct
    aggregates = [
        F.count("*").alias("total_orders"),
        count_products("product_id").alias("uniq_prods_sold"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("sales_amount").alias("total_revenue"),
        F.avg("sales_amount").alias("aov"),
        F.avg("quantity").alias("avg_uts_per_order"),
    ]
    return aggregate_by_window(sales, aggregates, width)


def expense_summary(expenses: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Aggregate the count (``total_expenses``), sum and average of expenses per window and region."""
    aggregates = [
        F.count("*").alias("total_expenses"),
        F.sum("expense_amount").alias("total_spend"),
        F.avg("expense_amount").alias("avg_expense_per_event"),
    ]
    return aggregate_by_window(expenses, aggregates, width)


def profit_summary(ledger: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate revenue, expenses, profit and margin, including windows with only sales or only expenses."""
    return aggregate_by_window(ledger, ledger_aggregates(), width).withColumns(
        profit_columns()
    )


def aggregate_daily_totals(ledger: DataFrame) -> DataFrame:
    """Sum revenue and expenses per ``event_date`` and region, as a small pre-aggregate for longer-period reports."""
    dated_entries = ledger.filter("event_time IS NOT NULL").withColumn(
        "event_date", F.to_date("event_time")
    )
    return dated_entries.groupBy("event_date", "region_id").agg(*ledger_aggregates())
