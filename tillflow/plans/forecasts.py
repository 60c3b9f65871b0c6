"""Queries that fit models to archived data and return their predictions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import EXPENSES, SALES
from tillflow.models.attrition import score_attrition
from tillflow.models.demand import estimate_demand_factors, forecast_orders
from tillflow.models.expense_types import predict_expense_types
from tillflow.models.headcount import project_headcount
from tillflow.models.salaries import benchmark_salaries
from tillflow.models.segments import segment_sellers
from tillflow.operators.history import get_active_employees
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.sources.dataset import Dataset


@query
def demand_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the uplift in order volume from weekends, salary periods and festivals."""
    return estimate_demand_factors(Dataset(spark, folder).facts(SALES))


@query
def daily_orders_forecast(
    spark: SparkSession, folder: str, *, origin: date = defaults.FORECAST_ORIGIN
) -> DataFrame:
    """Forecast daily orders per region over a two-week horizon, alongside the actuals."""
    return forecast_orders(Dataset(spark, folder).facts(SALES), origin)


@query
def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group sellers into five segments by volume, order value and bulk sales."""
    return segment_sellers(Dataset(spark, folder).facts(SALES))


@query
def expense_type_model(
    spark: SparkSession, folder: str, *, cutoff: datetime = defaults.EXPENSE_TYPE_CUTOFF
) -> DataFrame:
    """Predict the type of every unlabelled or new expense."""
    return predict_expense_types(Dataset(spark, folder).facts(EXPENSES), cutoff)


@query
def attrition_risk_model(
    spark: SparkSession, folder: str, *, cutoff: datetime = defaults.ATTRITION_CUTOFF
) -> DataFrame:
    """Score each active employee's risk of leaving within six weeks."""
    return score_attrition(Dataset(spark, folder).changes(), cutoff)


@query
def salary_benchmark_model(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.CLOSING_AS_OF
) -> DataFrame:
    """Compare each active employee's salary with the expected salary for their role and tenure."""
    return benchmark_salaries(
        get_active_employees(Dataset(spark, folder).changes()), as_of.date()
    )


@query
def headcount_projection(
    spark: SparkSession,
    folder: str,
    *,
    base_period: tuple[date, date] = defaults.PROJECTION_BASE_PERIOD,
) -> DataFrame:
    """Project headcount per region for twelve months, assuming the base month's hires, exits and transfers continue."""
    return project_headcount(Dataset(spark, folder).changes(), *base_period)
