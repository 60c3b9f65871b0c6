"""Sales analytics queries by product, seller and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import SALES
from tillflow.jobs.sketches import sketch_table, store_sketches
from tillflow.operators.validation import get_latest_events
from tillflow.plans.registry import query
from tillflow.reports import estimates, sales
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake


@query
def retail_calendar_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each sale with weekend, daytime, salary period, festival factor and hour factor attributes."""
    return sales.tag_calendar_attributes(Dataset(spark, folder).facts(SALES))


@query
def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue, weekday, week of month, and current and previous week start for each day with sales."""
    return sales.build_date_dimension(Dataset(spark, folder).facts(SALES))


@query
def price_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price each sales line from the catalog and attribute it to the seller's current region."""
    dataset = Dataset(spark, folder)
    return sales.price_order_lines(
        get_latest_events(dataset.events(SALES), SALES),
        dataset.prices(),
        dataset.changes(),
    )


@query
def sales_with_seller_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sale to its seller's role, department and home region as of the time of sale."""
    dataset = Dataset(spark, folder)
    return sales.with_seller_as_of(dataset.facts(SALES), dataset.changes())


@query
def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue per week and region."""
    return sales.rank_top_products(Dataset(spark, folder).facts(SALES))


@query
def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue and flag those that make up the first 80% of cumulative revenue."""
    dataset = Dataset(spark, folder)
    return sales.compute_product_pareto(dataset.facts(SALES), dataset.prices())


@query
def seller_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sellers by monthly revenue and assign top 20%, middle and bottom 20% tiers."""
    return sales.assign_seller_tiers(Dataset(spark, folder).facts(SALES))


@query
def flash_sale_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours where order volume spikes relative to the same hour on preceding days."""
    return sales.detect_flash_sale_hours(Dataset(spark, folder).facts(SALES))


@query
def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its most likely original sale."""
    return sales.match_refunds(
        get_latest_events(Dataset(spark, folder).events(SALES), SALES)
    )


@query
def duplicate_sale_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate sales that were resent under new ids."""
    return sales.find_duplicate_clusters(Dataset(spark, folder).events(SALES))


@query
def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct products per region by day, week and month."""
    lake = Lake.scratch(spark, "sketches")
    store_sketches(lake, Dataset(spark, folder).facts(SALES))
    return estimates.estimate_distinct_products(sketch_table(lake).read())


@query
def approx_rolling_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sellers per region over rolling 7-day and 28-day windows."""
    return estimates.estimate_rolling_sellers(
        estimates.build_daily_sketches(Dataset(spark, folder).facts(SALES))
    )


@query
def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and region."""
    return estimates.estimate_order_value_quantiles(Dataset(spark, folder).facts(SALES))


@query
def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sellers and products that each account for at least 1% of sales events."""
    return estimates.find_heavy_hitters(Dataset(spark, folder).events(SALES))
