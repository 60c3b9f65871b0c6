"""Batch aggregations of sales, expenses and profit over the full archive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.clock import instant, week_to_date_range
from tillflow.feeds import EXPENSES, FACT_FEEDS, SALES
from tillflow.functions.dates import DAY, HOUR
from tillflow.jobs import finance
from tillflow.operators.summaries import (
    expense_summary,
    profit_summary,
    sales_summary,
    build_ledger,
    with_city,
)
from tillflow.operators.validation import get_current_facts
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.reports import expenses, profit
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake


@query
def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, exact distinct product counts, units, revenue and averages per hour and region."""
    dataset = Dataset(spark, folder)
    return with_city(sales_summary(dataset.facts(SALES)), dataset.cities())


@query
def hourly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, sum and average of expenses per hour and region."""
    dataset = Dataset(spark, folder)
    return with_city(expense_summary(dataset.facts(EXPENSES)), dataset.cities())


@query
def hourly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, expenses, profit and margin per hour and region."""
    dataset = Dataset(spark, folder)
    return with_city(profit_summary(dataset.ledger(), HOUR), dataset.cities())


@query
def daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, expenses, profit and margin per day and region."""
    dataset = Dataset(spark, folder)
    return with_city(profit_summary(dataset.ledger(), DAY), dataset.cities())


@query
def week_to_date_profit(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.WEEKLY_AS_OF
) -> DataFrame:
    """Overwrite and return the snapshot of week-to-date profit per region."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "week", as_of=as_of)
    week_start, _ = week_to_date_range(as_of)
    facts = [
        dataset.facts(feed, since=week_start).withColumn(
            "event_date", F.to_date("event_time")
        )
        for feed in FACT_FEEDS
    ]
    finance.replace_week_snapshot(lake, *facts, dataset.cities())
    return finance.week_snapshot_table(lake).read()


@query
def week_over_week_profit(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.WEEKLY_AS_OF
) -> DataFrame:
    """Compare each region's week-to-date revenue and profit with the same days of the previous week."""
    prev_week_start, _ = week_to_date_range(as_of, weeks_back=1)
    return profit.week_over_week(
        Dataset(spark, folder).ledger(since=prev_week_start), as_of
    )


@query
def ledger_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union all sales and expense facts into one ledger."""
    return Dataset(spark, folder).ledger()


@query
def week_to_date_filter(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.WEEKLY_AS_OF
) -> DataFrame:
    """Return the ledger rows included in the week-to-date snapshot."""
    week_start, _ = week_to_date_range(as_of)
    ledger = (
        Dataset(spark, folder)
        .ledger(since=week_start)
        .withColumn("event_date", F.to_date("event_time"))
    )
    return profit.filter_current_week(ledger, as_of)


@query
def batch_region_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city and all-time profit of each region in the lookup table."""
    dataset = Dataset(spark, folder)
    return with_city(profit.profit_by_region(dataset.ledger()), dataset.cities())


@query
def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the date-partitioned ledger of sales and expenses."""
    lake = Lake.scratch(spark, "ledger")
    finance.export_ledger(lake, Dataset(spark, folder).ledger())
    return finance.ledger_table(lake).read()


@query
def daily_profit_restatement(
    spark: SparkSession, folder: str, *, published_on: date = defaults.PUBLISH_DATE
) -> DataFrame:
    """Publish daily profit as of ``published_on``, restate it from all events and return the differences."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "restatement")
    before_cutoff = F.col("ingestion_time") < instant(published_on)
    as_of_ledger = build_ledger(
        *[
            get_current_facts(dataset.events(feed).filter(before_cutoff), feed)
            for feed in FACT_FEEDS
        ]
    )
    finance.publish_days(lake, as_of_ledger, before=published_on)
    return finance.restate_days(lake, dataset.ledger(), before=published_on)


@query
def profit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up profit by day, week, month and all time, per region and company-wide."""
    return profit.rollup(Dataset(spark, folder).ledger())


@query
def running_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, week-to-date and trailing 28-day profit per region and day."""
    return profit.running(Dataset(spark, folder).ledger())


@query
def loss_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive days with negative profit per region."""
    return profit.find_loss_streaks(Dataset(spark, folder).ledger())


@query
def department_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly profit per department, using each employee's department as of the event time."""
    dataset = Dataset(spark, folder)
    return profit.profit_by_department(dataset.ledger(), dataset.changes())


@query
def expense_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's monthly spend by expense type, as a share of total spend and of revenue."""
    dataset = Dataset(spark, folder)
    return expenses.compute_expense_mix(dataset.facts(EXPENSES), dataset.facts(SALES))


@query
def adjust_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Scale expenses by the seasonal logistics factor and the regional cost factor."""
    return expenses.adjust_costs(Dataset(spark, folder).facts(EXPENSES))


@query
def expense_outlier_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier amounts within each expense type using iterative three-sigma clipping."""
    return expenses.find_sigma_clipped_outliers(Dataset(spark, folder).facts(EXPENSES))
