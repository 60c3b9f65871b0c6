"""Salary benchmarks from a least-squares fit of log salary, with an intercept per role and a shared tenure slope."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import lookup_join
from tillflow.session import materialize


def benchmark_salaries(employees: DataFrame, as_of_date: date) -> DataFrame:
    """Return ``expected_salary`` and ``pay_ratio`` for employees with a role, a joining date and a positive salary.

    The fit has a closed form in each role's means and co-moments, so one aggregation covers any number of roles.
    """
    eligible_employees = materialize(
        employees.filter(
            "role IS NOT NULL AND joining_date IS NOT NULL AND salary > 0"
        ).select(
            "employee_id",
            F.lower(F.trim("role")).alias("role"),
            F.datediff(F.lit(as_of_date), "joining_date").alias("tenure_days"),
            "salary",
        )
    )
    log_salary = F.log("salary")
    employee_count = F.count("*")
    role_stats = eligible_employees.groupBy("role").agg(
        F.avg("tenure_days").alias("mean_tenure"),
        F.avg(log_salary).alias("mean_log_salary"),
        (F.covar_pop("tenure_days", log_salary) * employee_count).alias("covariation"),
        (F.var_pop("tenure_days") * employee_count).alias("variation"),
    )
    slope = role_stats.agg(
        F.coalesce(F.try_divide(F.sum("covariation"), F.sum("variation")), F.lit(0.0))
    ).scalar()
    fitted_log_salary = F.col("mean_log_salary") + slope * (
        F.col("tenure_days") - F.col("mean_tenure")
    )
    return (
        lookup_join(eligible_employees, role_stats, ["role"])
        .withColumn("pay_ratio", F.exp(log_salary - fitted_log_salary))
        .selectExpr(
            *eligible_employees.columns,
            "salary / pay_ratio AS expected_salary",
            "pay_ratio",
        )
    )
