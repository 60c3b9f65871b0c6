"""Expressions for monetary amounts, which are stored as whole currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def profit(revenue: Column, expenses: Column) -> Column:
    return revenue - expenses


def profit_margin(revenue: Column, profit_amount: Column) -> Column:
    """Return ``profit_amount`` as a percentage of revenue, or 0 if revenue is 0.

    The result is rounded to two decimals, half away from zero. Rounding uses integer arithmetic because a double
    cannot distinguish an exact tie from a value close to it.
    """
    decimal_revenue = revenue.cast("decimal(20,0)")
    scaled_profit = profit_amount.cast("decimal(20,0)") * 20_000
    numerator = F.when(
        profit_amount < 0, scaled_profit - F.abs(decimal_revenue)
    ).otherwise(scaled_profit + F.abs(decimal_revenue))
    basis_points = F.call_function("div", numerator, decimal_revenue * 2)
    return F.when(revenue == 0, 0.0).otherwise(basis_points / 100.0)


def profit_columns() -> dict[str, Column]:
    """Derive ``profit`` and ``profit_margin`` from ``total_revenue`` and ``total_expenses``, for ``withColumns``."""
    revenue = F.col("total_revenue")
    profit_amount = profit(revenue, F.col("total_expenses"))
    return {
        "profit": profit_amount,
        "profit_margin": profit_margin(revenue, profit_amount),
    }


def scale_amount(amount: Column, factor: Column) -> Column:
    """Multiply an amount by a factor in double precision and truncate the result to whole units."""
    return (amount * factor).cast("bigint")
