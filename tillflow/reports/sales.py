"""Sales reports: calendar attributes, product and seller rankings, refund matching and duplicate detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import SALES
from tillflow.functions import retail
from tillflow.functions.dates import (
    DAY,
    calendar_columns,
    calendar_week_of_month,
    last_week_start,
    month_start,
    week_start,
)
from tillflow.functions.money import total
from tillflow.operators.components import connected_components
from tillflow.operators.history import get_active_employees, with_employee_as_of
from tillflow.operators.latest import top_n_per_key
from tillflow.operators.lookup import lookup_join, with_group_aggregates
from tillflow.operators.ranking import with_rank_and_running_weight
from tillflow.operators.summaries import order_aggregates
from tillflow.operators.timeline import as_of_join
from tillflow.operators.validation import filter_valid_rows
from tillflow.session import materialize


def tag_calendar_attributes(sales_df: DataFrame) -> DataFrame:
    """Tag each sale with retail calendar attributes. All attributes are null when ``event_time`` is null."""
    event_time = F.col("event_time")
    attributes = {
        "is_weekend": retail.is_weekend(event_time),
        "is_daytime": retail.is_daytime(event_time),
        "is_salary_period": retail.is_salary_period(event_time),
        "festival_factor": retail.season_factor(
            event_time, retail.FESTIVAL_SEASON_FACTORS
        ),
        "hour_factor": retail.hour_factor(event_time),
    }
    return sales_df.select("sales_id", event_time).withColumns(attributes)


def build_date_dimension(sales_df: DataFrame) -> DataFrame:
    """Build a date dimension of the days with sales, including both week-of-month numbering schemes."""
    event_date = F.to_date("event_time").alias("event_date")
    daily_df = (
        sales_df.filter("event_time IS NOT NULL")
        .groupBy(event_date)
        .agg(*order_aggregates())
    )
    week_columns = {
        "calendar_week_of_month": calendar_week_of_month("event_date"),
        "week_start_date": week_start("event_date"),
        "last_week_start_date": last_week_start("event_date"),
    }
    return daily_df.withColumns(calendar_columns("event_date") | week_columns)


def price_order_lines(
    lines_df: DataFrame, prices_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Enrich order lines with the catalog price and the seller's current region. Unmatched lookups yield nulls."""
    priced_df = lines_df.select(
        "sales_id", "employee_id", "product_id", "quantity"
    ).join(prices_df, "product_id", "left")
    sellers_df = get_active_employees(changes_df).select("employee_id", "region_id")
    return lookup_join(priced_df, sellers_df, ["employee_id"]).selectExpr(
        "sales_id",
        "employee_id",
        "product_id",
        "quantity",
        "unit_price",
        "unit_price * quantity AS sales_amount",
        "region_id",
    )


def with_seller_as_of(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add the seller's point-in-time status ('active', 'left' or 'unknown') and, if active, their attributes."""
    facts_df = sales_df.select(
        "sales_id", "employee_id", "region_id", "sales_amount", "event_time"
    )
    return with_employee_as_of(
        facts_df, changes_df, ["role", "department", "region_id"]
    ).selectExpr(
        *facts_df.columns,
        "CASE employee.is_active WHEN true THEN 'active' WHEN false THEN 'left' ELSE 'unknown' END AS seller_status",
        "employee.version_from",
        "employee.role",
        "employee.department",
        "employee.region_id AS home_region_id",
    )


def rank_top_products(sales_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` products by revenue per week and region, breaking ties by lowest product id."""
    group_keys = ["week_start_date", "region_id"]
    products_df = (
        sales_df.dropna(subset=["product_id", "event_time"])
        .withColumn("week_start_date", week_start("event_time"))
        .groupBy(*group_keys, "product_id")
        .agg(*order_aggregates(), total("quantity").alias("total_units_sold"))
    )
    top_df = top_n_per_key(
        products_df, group_keys, [F.desc("total_revenue"), F.asc("product_id")], limit
    )
    return top_df.select(
        *group_keys,
        "place",
        "product_id",
        "total_orders",
        "total_units_sold",
        "total_revenue",
    )


def compute_product_pareto(
    sales_df: DataFrame, prices_df: DataFrame, core_percent: int = 80
) -> DataFrame:
    """Rank all sold or listed products by descending revenue and flag those needed to reach ``core_percent`` of it."""
    sold_df = sales_df.filter("product_id IS NOT NULL").selectExpr(
        "product_id", "false AS is_listed", "sales_amount"
    )
    listed_df = prices_df.selectExpr(
        "product_id", "true AS is_listed", "0L AS sales_amount"
    )
    products_df = (
        sold_df.unionByName(listed_df)
        .groupBy("product_id")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )
    preceding_revenue = (F.col("running_weight") - F.col("total_revenue")).cast(
        "decimal(20,0)"
    )
    return with_rank_and_running_weight(
        products_df, [], [F.desc("total_revenue"), F.asc("product_id")], "total_revenue"
    ).select(
        *products_df.columns,
        "place",
        F.try_divide("running_weight", "group_weight").alias("cumulative_share"),
        (
            preceding_revenue * 100
            < F.col("group_weight").cast("decimal(20,0)") * core_percent
        ).alias("is_core"),
    )


def assign_seller_tiers(sales_df: DataFrame) -> DataFrame:
    """Rank each month's sellers by descending revenue and assign them to the top 20%, middle or bottom 20% tier."""
    sellers_df = (
        sales_df.filter("event_time IS NOT NULL")
        .groupBy(month_start("event_time").alias("month_start"), "employee_id")
        .agg(*order_aggregates())
    )
    rank = F.col("place")
    seller_count = F.col("group_size")
    tier = (
        F.when(5 * rank <= seller_count, "top")
        .when(5 * (seller_count - rank + 1) <= seller_count, "bottom")
        .otherwise("middle")
    )
    ranked_df = with_rank_and_running_weight(
        sellers_df,
        ["month_start"],
        [F.desc("total_revenue"), F.asc("employee_id")],
        "total_revenue",
    )
    return ranked_df.select(*sellers_df.columns, "place", tier.alias("tier"))


def detect_flash_sale_hours(
    sales_df: DataFrame, min_orders: int = 5, min_lift: float = 2.5
) -> DataFrame:
    """Return hours with at least ``min_orders`` orders and ``min_lift`` times that hour's median over the prior 7 days."""
    hourly_df = materialize(
        sales_df.filter("event_time IS NOT NULL")
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"))
        .agg(F.count("*").alias("total_orders"))
        .withColumn("day", F.unix_date(F.to_date("window_start")))
    )
    baseline_window = (
        Window.partitionBy(F.hour("window_start")).orderBy("day").rangeBetween(-7, -1)
    )
    # The median of seven counts is the fourth largest. Hours without sales have no row and count as 0.
    counts_desc = F.sort_array(
        F.collect_list("total_orders").over(baseline_window), asc=False
    )
    order_count = F.col("total_orders")
    return (
        hourly_df.withColumn("baseline", F.coalesce(F.get(counts_desc, 3), F.lit(0)))
        .filter(F.col("day") >= hourly_df.agg(F.min("day") + 7).scalar())
        .filter(
            (order_count >= min_orders) & (order_count >= F.col("baseline") * min_lift)
        )
        .select(
            "window_start",
            order_count,
            "baseline",
            F.try_divide(order_count, "baseline").alias("lift"),
        )
    )


def match_refunds(lines_df: DataFrame, lookback: timedelta = 30 * DAY) -> DataFrame:
    """Match each refund in the deduplicated ``lines_df`` to the sale it most likely reverses, if any.

    The match is the latest sale with the same seller, product and amount within ``lookback``; the highest id wins ties.
    Sales are semi-joined to the refund keys first, so only candidate matches are sorted.
    """
    join_keys = ["employee_id", "product_id", "sales_amount"]
    lines_df = materialize(
        lines_df.select("sales_id", "region_id", "event_time", *join_keys)
    )
    refunds_df = lines_df.filter("sales_amount < 0").selectExpr(
        "sales_id AS refund_id",
        "employee_id",
        "product_id",
        "-sales_amount AS sales_amount",
        "event_time",
    )
    candidates_df = lookup_join(
        filter_valid_rows(lines_df, SALES),
        refunds_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    matched_df = as_of_join(
        refunds_df,
        candidates_df,
        join_keys,
        ["event_time", "sales_id"],
        ["sales_id", "event_time"],
        "sale",
    )
    is_within_lookback = F.col("sale.event_time") >= F.col("event_time") - F.lit(
        lookback
    )
    return matched_df.withColumn(
        "sale", F.when(is_within_lookback, F.col("sale"))
    ).selectExpr(
        "refund_id",
        "sales_amount AS refund_amount",
        "event_time AS refund_time",
        "sale.sales_id",
        "sale.event_time AS sale_time",
    )


def find_duplicate_clusters(events_df: DataFrame) -> DataFrame:
    """Cluster sales ids that are connected, directly or transitively, by events with identical content.

    Ids with the same content are linked to their minimum id rather than pairwise, so edges never outnumber events.
    """
    content_columns = [
        "employee_id",
        "product_id",
        "quantity",
        "sales_amount",
        "event_time",
    ]
    non_null_df = events_df.select("sales_id", *content_columns).dropna()
    duplicate_groups_df = (
        non_null_df.groupBy(*content_columns)
        .agg(F.min("sales_id").alias("first_id"), F.max("sales_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    components_df = connected_components(
        lookup_join(non_null_df, duplicate_groups_df, content_columns, "inner"),
        "sales_id",
        "first_id",
    )
    clusters_df = with_group_aggregates(
        components_df, ["component"], cluster_size=F.count("*")
    )
    return clusters_df.selectExpr(
        "node AS sales_id", "component AS cluster_id", "cluster_size"
    )
