"""Reports on the employee CDC log: roster, headcount, retention and log consistency checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import EVENT_ORDER
from tillflow.functions.dates import month_start, week_start
from tillflow.functions.money import total
from tillflow.functions.text import normalize_label
from tillflow.operators import history
from tillflow.schemas import EMPLOYEE_SCHEMA

SALES_DEPARTMENT = "sales"
IMMUTABLE_FIELDS = ("employee_name", "department", "joining_date")


def build_roster(changes_df: DataFrame) -> DataFrame:
    """Return the active employees, with an ``is_seller`` flag for those in the sales department."""
    is_seller = F.lower("department").eqNullSafe(SALES_DEPARTMENT)
    return history.get_active_employees(changes_df).withColumn("is_seller", is_seller)


def get_issued_ids(changes_df: DataFrame) -> DataFrame:
    """Return every employee id ever inserted or updated, including former employees, so that ids are not reused."""
    return (
        history.filter_valid_changes(changes_df)
        .filter("operation != 'D'")
        .select("employee_id")
        .distinct()
    )


def extract_field_changes(changes_df: DataFrame) -> DataFrame:
    """Unpivot updates into one row per changed field, with values as strings and immutable fields flagged."""
    stack_args = ", ".join(
        f"'{name}', string(before_{name}), string(after_{name})"
        for name in EMPLOYEE_SCHEMA
    )
    return (
        changes_df.filter("operation = 'U' AND employee_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "employee_id",
            "event_time",
            f"stack({len(EMPLOYEE_SCHEMA)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
        .withColumn("is_immutable", F.col("field_name").isin(*IMMUTABLE_FIELDS))
    )


def find_cdc_inconsistencies(changes_df: DataFrame) -> DataFrame:
    """Return changes inconsistent with the employee's previous change, which indicates lost or duplicated events."""

    def build_image_struct(prefix: str) -> Column:
        return F.struct(
            *[F.col(f"{prefix}_{name}").alias(name) for name in EMPLOYEE_SCHEMA]
        ).alias(prefix)

    events_df = history.filter_valid_changes(changes_df).select(
        "employee_id",
        "operation",
        *EVENT_ORDER,
        build_image_struct("before"),
        build_image_struct("after"),
    )
    problem_sql = """CASE
        WHEN operation = 'I' THEN IF(previous.operation != 'D', 'repeated_insert', NULL)
        WHEN previous IS NULL THEN 'missing_insert'
        WHEN previous.operation = 'D' THEN 'after_delete'
        WHEN before IS DISTINCT FROM previous.after THEN 'image_mismatch'
    END"""
    return (
        history.with_adjacent_changes(
            events_df.distinct(), ["event_id", "operation", "after"]
        )
        .selectExpr(
            "event_id",
            "employee_id",
            "operation",
            "event_time",
            "previous.event_id AS previous_event_id",
            f"{problem_sql} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def daily_headcount(
    changes_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day headcount and annual salary cost per region and department over an inclusive date range.

    Each employee state contributes a positive delta on the day it starts and a negative one on the day it ends. Only
    the groups' running totals are exploded into daily rows, never the individual employees.
    """
    event_date = F.to_date("event_time")
    group_keys = ["region_id", "department"]
    group_window = Window.partitionBy(*group_keys).orderBy("day")
    return (
        history.get_period_end_states(
            changes_df,
            F.when(event_date <= end_date, F.greatest(event_date, F.lit(start_date))),
        )
        .withColumn("department", normalize_label("department"))
        .selectExpr(
            *group_keys,
            "salary",
            "stack(2, from_date, 1, until_date, -1) AS (day, sign)",
        )
        .filter("day IS NOT NULL")
        .groupBy(*group_keys, "day")
        .agg(
            F.sum("sign").alias("joined"),
            total(F.expr("sign * salary")).alias("added_salary"),
        )
        .withColumns(
            {
                "headcount": F.sum("joined").over(group_window),
                "total_salary": F.sum("added_salary").over(group_window),
                "last_day": F.coalesce(
                    F.date_sub(F.lead("day").over(group_window), 1), F.lit(end_date)
                ),
            }
        )
        .filter("headcount > 0")
        .selectExpr(
            "explode(sequence(day, last_day)) AS as_of_date",
            *group_keys,
            "headcount",
            "total_salary",
        )
    )


def compute_headcount_movement(changes_df: DataFrame) -> DataFrame:
    """Count hires, exits and transfers per month and region by comparing each employee's consecutive states."""
    states_df = history.derive_employee_states(changes_df).selectExpr(
        "employee_id", "region_id", "operation != 'D' AS active", *EVENT_ORDER
    )
    movements_sql = """stack(
        2,
        IF(active, IF(was_active, 'transfers_in', 'hires'), NULL), region_id,
        IF(was_active, IF(active, 'transfers_out', 'exits'), NULL), previous.region_id
    ) AS (move, region_id)"""
    movement_types = ("hires", "exits", "transfers_in", "transfers_out")
    return (
        history.with_adjacent_changes(states_df.distinct(), ["active", "region_id"])
        .withColumn("was_active", F.expr("previous.active <=> true"))
        .filter("active != was_active OR region_id IS DISTINCT FROM previous.region_id")
        .selectExpr("event_time", movements_sql)
        .filter("move IS NOT NULL")
        .groupBy(month_start("event_time").alias("month_start"), "region_id")
        .agg(
            *[
                F.count_if(F.col("move") == movement_type).alias(movement_type)
                for movement_type in movement_types
            ]
        )
        .withColumn(
            "net_change", F.expr("hires + transfers_in - exits - transfers_out")
        )
    )


def compute_cohort_retention(changes_df: DataFrame) -> DataFrame:
    """Compute end-of-week retention for cohorts of employees grouped by the week of their first hire.

    An employee stops counting as retained at their first exit after that hire, even if they are later rehired.
    """
    sort_key = F.struct(*EVENT_ORDER)
    employee_weeks_df = (
        history.filter_valid_changes(changes_df)
        .groupBy("employee_id", week_start("event_time").alias("week"))
        .agg(
            F.min(F.when(F.col("operation") == "I", sort_key)).alias("hire"),
            F.max(F.when(F.col("operation") == "D", sort_key)).alias("last_exit"),
        )
    )
    tenures_df = (
        employee_weeks_df.withColumn(
            "hire", F.min("hire").over(Window.partitionBy("employee_id"))
        )
        .groupBy("employee_id", week_start("hire.event_time").alias("cohort_week"))
        .agg(
            F.expr("min(IF(last_exit > hire, week, NULL)) AS exit_week"),
            F.max("week").alias("last_week"),
        )
    )
    # From here on there is one row per pair of weeks, regardless of the number of employees.
    cohort_exits_df = (
        tenures_df.groupBy("cohort_week", "exit_week")
        .agg(F.count("*").alias("employees"), F.max("last_week").alias("last_week"))
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    return (
        cohort_exits_df.selectExpr(
            "*",
            "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (weeks_since, week)",
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(
            F.sum("employees").alias("cohort_size"),
            F.expr("sum(IF(exit_week <= week, 0, employees)) AS retained"),
        )
        .withColumn("retention", F.expr("retained / cohort_size"))
    )
