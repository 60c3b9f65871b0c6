"""Expense reports: spend by type, costs adjusted by planning factors, and outlier detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import retail
from tillflow.functions.dates import month_start
from tillflow.functions.money import scale_amount
from tillflow.functions.text import (
    UNLABELLED,
    normalize_label_or_default,
    normalize_label,
)
from tillflow.operators.combine import union_all
from tillflow.operators.lookup import lookup_join, with_group_aggregates
from tillflow.session import materialize

# Prevents floating-point error from flagging an amount that lies exactly on a clipping bound.
_ROUNDING_TOLERANCE = 1e-9


def adjust_costs(
    expenses: DataFrame,
    season_factors: Mapping[retail.Season, float] = retail.LOGISTICS_FACTORS,
    region_factors: Mapping[int, float] = retail.REGION_FACTORS,
) -> DataFrame:
    """Scale logistics costs by season and then all costs by region, truncating after each step."""
    logistics_factor = F.when(
        F.col("expense_type") == "Logistics",
        retail.season_factor(F.col("event_time"), season_factors),
    )
    season_adjusted_amount = scale_amount(
        F.col("expense_amount"), F.col("season_factor")
    )
    return (
        expenses.withColumn("expense_type", normalize_label("expense_type"))
        .select(
            "expense_id",
            "region_id",
            "expense_type",
            "expense_amount",
            F.coalesce(logistics_factor, F.lit(1.0)).alias("season_factor"),
            retail.region_factor(F.col("region_id"), region_factors).alias(
                "region_factor"
            ),
        )
        .withColumn(
            "adjusted_amount",
            scale_amount(season_adjusted_amount, F.col("region_factor")),
        )
    )


def count_label_variants(expenses: DataFrame) -> DataFrame:
    """Return each raw spelling of an expense type with its normalized label and expense count."""
    variant_counts = expenses.groupBy(F.col("expense_type").alias("spelling")).agg(
        F.count("*").alias("expense_count")
    )
    return variant_counts.select(
        "spelling", normalize_label("spelling").alias("expense_type"), "expense_count"
    )


def compute_expense_mix(expenses: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each region's monthly spend by expense type, as a share of its total spend and of its revenue."""
    group_keys = ["month_start", "region_id"]
    normalized_expenses = expenses.select(
        "region_id",
        "event_time",
        "expense_amount",
        normalize_label_or_default("expense_type", UNLABELLED).alias("expense_type"),
    )
    totals_by_type = (
        normalized_expenses.unionByName(
            sales.select("region_id", "event_time", "sales_amount"),
            allowMissingColumns=True,
        )
        .filter("event_time IS NOT NULL")
        .groupBy(
            month_start("event_time").alias("month_start"), "region_id", "expense_type"
        )
        .agg(
            F.count("*").alias("expense_count"),
            F.sum("expense_amount").alias("total_spend"),
            F.sum("sales_amount").alias("revenue"),
        )
    )
    return (
        with_group_aggregates(
            totals_by_type,
            group_keys,
            market_spend=F.sum("total_spend"),
            market_revenue=F.sum("revenue"),
        )
        .filter("expense_type IS NOT NULL")
        .selectExpr(
            *group_keys,
            "expense_type",
            "expense_count",
            "total_spend",
            "total_spend / market_spend AS spend_share",
            "total_spend / market_revenue AS revenue_share",
        )
    )


def find_sigma_clipped_outliers(
    expenses: DataFrame, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Find expenses whose log amount is more than ``deviations`` standard deviations from the mean of their type.

    Each pass recomputes the mean and standard deviation without the outliers found so far, so a large outlier
    cannot mask a smaller one. Iteration stops when a pass flags nothing or after ``max_passes``. ``round_no`` is the
    pass that flagged an expense. Passes operate on counts per type and amount. The remaining amounts of a type
    always form a single interval, so each pass only needs the bounds from the previous one.
    """
    normalized_expenses = materialize(
        expenses.select(
            "expense_id",
            normalize_label_or_default("expense_type", UNLABELLED).alias(
                "expense_type"
            ),
            "expense_amount",
        )
    )
    log_amount = F.log("expense_amount").alias("x")
    counts = materialize(
        normalized_expenses.groupBy("expense_type", log_amount).count()
    )

    pass_bounds = [
        materialize(
            _compute_clipping_bounds(
                counts.withColumn("mean", F.lit(0.0)), deviations, 1
            )
        )
    ]
    while len(pass_bounds) < max_passes and not pass_bounds[-1].isEmpty():
        inliers = lookup_join(
            counts, pass_bounds[-1], ["expense_type"], "inner"
        ).filter("x BETWEEN low AND high")
        pass_bounds.append(
            materialize(
                _compute_clipping_bounds(inliers, deviations, len(pass_bounds) + 1)
            )
        )

    bounds = F.struct("round_no", "mean", "deviation", "low", "high")
    bounds_by_type = (
        union_all(pass_bounds)
        .groupBy("expense_type")
        .agg(F.sort_array(F.collect_list(bounds)).alias("limits"))
    )
    return (
        lookup_join(
            normalized_expenses.select("*", log_amount),
            bounds_by_type,
            ["expense_type"],
            "inner",
        )
        .withColumn(
            "broken",
            F.expr("get(filter(limits, l -> x NOT BETWEEN l.low AND l.high), 0)"),
        )
        .filter("broken IS NOT NULL")
        .selectExpr(
            *normalized_expenses.columns,
            "broken.round_no",
            "(x - broken.mean) / broken.deviation AS z_score",
        )
    )


def _compute_clipping_bounds(
    counts: DataFrame, deviations: float, pass_no: int
) -> DataFrame:
    """Compute the mean, standard deviation and clipping bounds for expense types with outliers in this pass.

    Moments are centered on the previous ``mean`` to avoid catastrophic cancellation in the variance.
    """
    moments = counts.groupBy("expense_type").agg(
        F.max("mean").alias("origin"),
        F.expr("sum(count * (x - mean)) / sum(count)").alias("shift"),
        F.expr("sum(count * pow(x - mean, 2)) / sum(count)").alias("square"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
    )
    mean = F.col("mean")
    threshold = F.col("deviation") * (deviations + _ROUNDING_TOLERANCE)
    return (
        moments.selectExpr(
            "*",
            "origin + shift AS mean",
            "sqrt(greatest(square - shift * shift, 0)) AS deviation",
        )
        .withColumns(
            {
                "low": F.greatest(mean - threshold, "least"),
                "high": F.least(mean + threshold, "most"),
            }
        )
        .filter("least < most AND deviation > 0 AND (least < low OR most > high)")
        .select(
            "expense_type",
            F.lit(pass_no).alias("round_no"),
            "mean",
            "deviation",
            "low",
            "high",
        )
    )
