"""Feed monitoring queries: completeness, schema drift, reconciliation and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import EMPLOYEES, FACT_FEEDS, FEEDS, REGIONS, SALES
from tillflow.plans.registry import query
from tillflow.reports import estimates, feeds
from tillflow.sources.dataset import Dataset


@query
def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing offset ranges, which indicate messages lost by the broker."""
    dataset = Dataset(spark, folder)
    return feeds.find_offset_gaps({feed: dataset.raw(feed) for feed in FEEDS})


@query
def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields observed in message payloads, including those not in the declared schema."""
    dataset = Dataset(spark, folder)
    return feeds.detect_schema_drift({feed: dataset.raw(feed) for feed in FEEDS})


@query
def message_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sales and expense messages by day and processing outcome."""
    dataset = Dataset(spark, folder)
    return feeds.reconcile_messages(
        {feed: dataset.messages(feed) for feed in FACT_FEEDS}
    )


@query
def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue that is double-counted because of duplicate sales across hourly runs."""
    return feeds.reconcile_revenue(Dataset(spark, folder).events(SALES))


@query
def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find region, employee and product foreign keys that have no matching dimension row."""
    dataset = Dataset(spark, folder)
    dimensions = {
        "region": dataset.events(REGIONS),
        "employee": dataset.events(EMPLOYEES),
        "product": dataset.prices(),
    }
    return feeds.orphan_references(
        {feed: dataset.facts(feed) for feed in FACT_FEEDS}, dimensions
    )


@query
def watermark_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sales and revenue that the hourly summaries would drop under each of several watermark delays."""
    return feeds.compute_late_data_loss(Dataset(spark, folder).facts(SALES))


@query
def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of event arrival delay per feed and week."""
    dataset = Dataset(spark, folder)
    return estimates.estimate_lateness_quantiles(
        {feed: dataset.events(feed) for feed in (*FACT_FEEDS, EMPLOYEES)}
    )
