"""Payroll reports: salary postings, payment reconciliation and salary band checks."""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import retail
from tillflow.functions.money import scale_amount, total
from tillflow.functions.text import has_label
from tillflow.operators.history import get_workforce_as_of

PAY_DAY = 30
DEFAULT_SALARY = 80_000
SALARY_LABEL = "Salary"


def get_pay_dates(
    start_date: date, end_date: date, clamp_to_month_end: bool = False
) -> list[date]:
    """Return the pay dates in the inclusive date range. February is skipped unless ``clamp_to_month_end`` is set."""

    def is_pay_day(day: date) -> bool:
        month_end = calendar.monthrange(day.year, day.month)[1]
        return day.day == (min(PAY_DAY, month_end) if clamp_to_month_end else PAY_DAY)

    return list(
        filter(
            is_pay_day,
            (
                start_date + timedelta(days=n)
                for n in range((end_date - start_date).days + 1)
            ),
        )
    )


def build_salary_postings(
    changes: DataFrame,
    pay_dates: Sequence[date],
    region_factors: Mapping[int, float] = retail.REGION_FACTORS,
) -> DataFrame:
    """Build one expense per pay date and employee active at the end of that day: annual salary / 12, scaled by region."""
    monthly_salary = F.expr(f"coalesce(salary, {DEFAULT_SALARY}) div 12")
    return get_workforce_as_of(changes, pay_dates).select(
        F.col("as_of_date").alias("pay_date"),
        "employee_id",
        "region_id",
        F.lit(SALARY_LABEL).alias("expense_type"),
        scale_amount(
            monthly_salary, retail.region_factor(F.col("region_id"), region_factors)
        ).alias("expense_amount"),
    )


def reconcile_payroll(
    expenses: DataFrame, changes: DataFrame, pay_dates: Sequence[date]
) -> DataFrame:
    """Return payment discrepancies per pay date and employee, classified as 'unpaid', 'paid_repeatedly' or 'not_due'."""
    expected_payments = get_workforce_as_of(changes, pay_dates).selectExpr(
        "as_of_date AS pay_date", "employee_id", "true AS is_due"
    )
    actual_payments = (
        expenses.selectExpr("*", "to_date(event_time) AS pay_date", "false AS is_due")
        .filter(
            F.col("pay_date").isin(list(pay_dates))
            & has_label("expense_type", SALARY_LABEL)
        )
        .filter("employee_id IS NOT NULL")
        .select(*expected_payments.columns, "expense_amount")
    )
    payment_count = F.count("expense_amount")
    is_due = F.bool_or("is_due")
    finding = (
        F.when(~is_due, "not_due")
        .when(payment_count == 0, "unpaid")
        .when(payment_count > 1, "paid_repeatedly")
    )
    return (
        actual_payments.unionByName(expected_payments, allowMissingColumns=True)
        .groupBy("pay_date", "employee_id")
        .agg(
            payment_count.alias("payments"),
            total("expense_amount").alias("paid_amount"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def check_salary_bands(employees: DataFrame) -> DataFrame:
    """Return the salary band for each employee's role and whether their salary is 'below', 'within' or 'above' it."""
    salary = F.col("salary")
    band_min = F.col("band")[0]
    band_max = F.col("band")[1]
    band_status = (
        F.when(salary < band_min, "below")
        .when(salary <= band_max, "within")
        .when(salary > band_max, "above")
    )
    return employees.withColumn("band", retail.salary_band(F.col("role"))).select(
        "employee_id",
        "role",
        salary,
        band_min.alias("band_min"),
        band_max.alias("band_max"),
        band_status.alias("standing"),
    )
