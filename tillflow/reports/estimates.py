"""Approximate distinct counts and quantiles from fixed-size sketches, and heavy hitter detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import Feed
from tillflow.functions.dates import HOUR, month_start, explode_periods, week_start
from tillflow.operators.combine import union_feeds
from tillflow.operators.lookup import with_group_aggregates

# HyperLogLog with 2^13 registers has a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# The rank error of a quantile is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and mergeable HLL sketches of ``products`` and ``sellers`` per day and region."""
    return (
        sales.filter("event_time IS NOT NULL")
        .groupBy(F.to_date("event_time").alias("event_date"), "region_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("products"),
            F.hll_sketch_agg("employee_id", _HLL_LG_CONFIG_K).alias("sellers"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_sketches`` output into orders and estimated distinct products per region by day, week and month."""
    return (
        sketches.select("*", explode_periods("event_date", ["day", "week", "month"]))
        .groupBy("grain", "period_start", "region_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("uniq_prods_sold"),
        )
    )


def estimate_rolling_sellers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sellers per region over trailing 7- and 28-day windows from ``build_daily_sketches`` output."""

    def estimate_sellers(days: int) -> Column:
        trailing_window = (
            Window.partitionBy("region_id").orderBy("day").rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(
            F.hll_union_agg("sellers").over(trailing_window)
        ).alias(f"sellers_{days}d")

    with_epoch_day = sketches.withColumn("day", F.unix_date("event_date"))
    return with_epoch_day.select(
        "region_id",
        "event_date",
        "total_orders",
        estimate_sellers(7),
        estimate_sellers(28),
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum order value per month and region."""
    return (
        sales.filter("event_time IS NOT NULL")
        .groupBy(month_start("event_time").alias("month_start"), "region_id")
        .agg(
            F.count("*").alias("total_orders"),
            *_quantile_aggregates("sales_amount"),
            F.max("sales_amount").alias("max_amount"),
        )
    )


def estimate_lateness_quantiles(events: Mapping[Feed, DataFrame]) -> DataFrame:
    """Estimate ingestion delay quantiles, in whole seconds, for distinct events per feed and ingestion week."""
    delay = F.floor(
        (F.unix_micros("ingestion_time") - F.unix_micros("event_time")) / 1_000_000
    )
    arrival_columns = [
        "event_id",
        week_start("ingestion_time").alias("week_start_date"),
        delay.alias("delay"),
    ]
    return (
        union_feeds(
            {
                feed: df.filter("event_time IS NOT NULL").select(*arrival_columns)
                for feed, df in events.items()
            }
        )
        .distinct()
        .groupBy("entity", "week_start_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("delay") > (2 * HOUR).total_seconds()).alias(
                "over_two_hours"
            ),
            *_quantile_aggregates("delay"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find seller and product ids that appear in at least ``min_percent`` of the sale events where that id is not null.

    The counts are exact: partial aggregation counts ids before the shuffle, which is faster than using a sketch.
    """
    ids = events.selectExpr(
        "stack(2, 'employee', employee_id, 'product', product_id) AS (dimension, hot_id)"
    )
    counts = (
        ids.filter("hot_id IS NOT NULL")
        .groupBy("dimension", "hot_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    return (
        with_group_aggregates(counts, ["dimension"], count=F.sum("estimated_rows"))
        .filter(F.col("estimated_rows") * 100 >= F.col("count") * min_percent)
        .drop("count")
    )


def _quantile_aggregates(column: str) -> list[Column]:
    """Return the ``p50``, ``p90`` and ``p99`` aggregates, which Spark computes from one shared sketch."""
    quantiles = F.percentile_approx(
        column, [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent}")
        for index, percent in enumerate(_PERCENTILES)
    ]
