"""Derive current, point-in-time and SCD type 2 views of employees from the change data capture (CDC) log.

Except for ``flatten_changes``, functions that read the change log expect it flattened and ignore invalid changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import EVENT_ORDER
from tillflow.functions.text import surrogate_key
from tillflow.operators.latest import earliest_per_key, latest_per_key
from tillflow.operators.lookup import lookup_join
from tillflow.operators.timeline import as_of_lookup, with_adjacent_rows
from tillflow.schemas import EMPLOYEE_SCHEMA, LOG_POSITION_SCHEMA

VERSION_KEY = ("employee_id", "event_time", "operation")
# Duplicates of a message can differ if one was corrupted. Breaking ties on the attributes keeps the more complete one.
STATE_ORDER = (*EVENT_ORDER, "operation", *EMPLOYEE_SCHEMA)


def flatten_changes(events: DataFrame) -> DataFrame:
    """Flatten the ``before`` and ``after`` images into prefixed columns. A null image yields six null columns."""
    image_cols = [
        f"{image}.{field} AS {image}_{field}"
        for image in ("before", "after")
        for field in EMPLOYEE_SCHEMA
    ]
    ingestion_cols = ["ingestion_time", *_log_position_columns(events)]
    return events.selectExpr(
        "event_id",
        "employee_id",
        *image_cols,
        "operation",
        "event_time",
        *ingestion_cols,
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the hires (I), updates (U) and exits (D) that have an employee id and an event time."""
    return changes.filter(
        "employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')"
    )


def derive_employee_states(changes: DataFrame) -> DataFrame:
    """Return each valid change with its after-image attributes, renamed without the ``after_`` prefix."""
    attribute_cols = [f"after_{field} AS {field}" for field in EMPLOYEE_SCHEMA]
    order_cols = [*EVENT_ORDER, *_log_position_columns(changes)]
    return filter_valid_changes(changes).selectExpr(
        "employee_id", *attribute_cols, "operation", *order_cols
    )


def with_adjacent_changes(
    changes: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Add the ``columns`` of the same employee's ``previous`` and ``next`` change.

    ``once_per`` is an optional deduplication key and must include ``employee_id``. The latest duplicate is kept.
    """
    return with_adjacent_rows(
        changes, ["employee_id"], order, columns, once_per=once_per
    )


def get_latest_states(
    changes: DataFrame, order: Sequence[str] = STATE_ORDER
) -> DataFrame:
    """Return each employee's state after their latest change, including exits."""
    return latest_per_key(derive_employee_states(changes), ["employee_id"], order)


def get_active_employees(changes: DataFrame) -> DataFrame:
    """Return the id and attributes of every employee whose latest change is not an exit."""
    latest_states = latest_per_key(
        derive_employee_states(changes), ["employee_id"], EVENT_ORDER
    )
    return latest_states.filter("operation != 'D'").select(
        "employee_id", *EMPLOYEE_SCHEMA
    )


def get_period_end_states(changes: DataFrame, period_end: Column) -> DataFrame:
    """Return the states in effect at the end of a period. ``period_end`` is the last day of each change's period.

    A state is valid for period ends in ``[from_date, until_date)``, and ``until_date`` is null if it is still current.
    Changes are reduced to one per employee and period before the per-employee window, which limits skew.
    """
    states = (
        derive_employee_states(changes)
        .withColumn("from_date", period_end)
        .filter("from_date IS NOT NULL")
    )
    return (
        latest_per_key(states, ["employee_id", "from_date"], EVENT_ORDER)
        .withColumn(
            "until_date",
            F.lead("from_date").over(
                Window.partitionBy("employee_id").orderBy("from_date")
            ),
        )
        .filter("operation != 'D'")
    )


def get_workforce_as_of(changes: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per ``as_of_date`` in ``days`` and employee who is active at the end of that day."""
    as_of_dates = F.lit(sorted(set(days))).cast("array<date>")
    next_as_of_date = F.get(
        F.filter(as_of_dates, lambda day: day >= F.to_date("event_time")), 0
    )
    active_dates = F.filter(
        as_of_dates,
        lambda day: (day >= F.col("from_date"))
        & F.coalesce(day < F.col("until_date"), F.lit(True)),
    )
    states = get_period_end_states(changes, next_as_of_date)
    return states.select(
        F.explode(active_dates).alias("as_of_date"), "employee_id", *EMPLOYEE_SCHEMA
    )


def with_employee_as_of(
    facts: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add an ``employee`` struct from the latest change to each fact's employee at or before its ``event_time``.

    The struct is null if there is no such change. After an exit, ``is_active`` is false, and ``version_from`` and
    the attributes listed in ``fields`` are null.
    """
    is_active = F.col("operation") != "D"
    attributes = {"version_from": F.col("event_time")} | {
        field: F.col(field) for field in fields
    }
    states = derive_employee_states(changes).withColumns(
        {"is_active": is_active}
        | {name: F.when(is_active, value) for name, value in attributes.items()}
    )
    return as_of_lookup(
        facts,
        states,
        "employee_id",
        EVENT_ORDER,
        ["is_active", *attributes],
        "employee",
    )


def with_scd2_columns(states: DataFrame) -> DataFrame:
    """Add ``valid_to``, ``is_curr`` and ``is_del`` to the output of ``derive_employee_states``. Exit rows are kept.

    Redelivered changes are deduplicated, so the result does not depend on arrival order or batch boundaries.
    """
    with_adjacent = with_adjacent_changes(
        states, ["event_time", "operation"], STATE_ORDER, once_per=VERSION_KEY
    )
    return with_adjacent.selectExpr(
        *states.columns,
        "next.event_time AS valid_to",
        "next IS NULL AS is_curr",
        "next.operation <=> 'D' AS is_del",
    )


def build_scd2_versions(scd2_states: DataFrame) -> DataFrame:
    """Build SCD type 2 versions, with surrogate keys and validity dates, from the output of ``with_scd2_columns``."""
    return scd2_states.filter("operation != 'D'").select(
        surrogate_key(*VERSION_KEY).alias("surrogate_key"),
        "employee_id",
        "operation",
        *EMPLOYEE_SCHEMA,
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.to_date("event_time").alias("start_date"),
        F.to_date("valid_to").alias("end_date"),
        "is_curr",
        "is_del",
    )


def full_history(changes: DataFrame) -> DataFrame:
    """Return every version of every employee. Versions never overlap, and at most one per employee is current."""
    return build_scd2_versions(with_scd2_columns(derive_employee_states(changes)))


def get_first_hires(
    changes: DataFrame, order: Sequence[str] = STATE_ORDER
) -> DataFrame:
    """Return each employee's state after their earliest insert."""
    return earliest_per_key(
        derive_employee_states(changes).filter("operation = 'I'"),
        ["employee_id"],
        order,
    )


def open_versions(states: DataFrame) -> DataFrame:
    """Build a current dimension row for every state that is not an exit."""
    return states.filter("operation != 'D'").select(
        surrogate_key(*VERSION_KEY).alias("surrogate_key"),
        "employee_id",
        *EMPLOYEE_SCHEMA,
        F.to_date("event_time").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_curr"),
        F.lit(False).alias("is_del"),
    )


def close_versions(dimension: DataFrame, states: DataFrame) -> DataFrame:
    """Expire the current versions of employees with an update or exit in ``states``, which has one row per employee."""
    expirations = states.filter("operation != 'I'").selectExpr(
        "employee_id",
        "true AS is_curr",
        "to_date(event_time) AS ended_on",
        "operation = 'D' AS has_left",
    )
    updated = lookup_join(
        dimension, expirations, ["employee_id", "is_curr"]
    ).withColumns(
        {
            "end_date": F.coalesce("ended_on", "end_date"),
            "is_curr": F.expr("is_curr AND ended_on IS NULL"),
            "is_del": F.coalesce("has_left", "is_del"),
        }
    )
    return updated.select(*dimension.columns)


def apply_changes(
    dimension: DataFrame, changes: DataFrame, order: Sequence[str] = STATE_ORDER
) -> DataFrame:
    """Merge one batch into the dimension, applying only each employee's latest change in it, even if that is stale."""
    latest_states = get_latest_states(changes, order)
    return close_versions(dimension, latest_states).unionByName(
        open_versions(latest_states)
    )


def _log_position_columns(changes: DataFrame) -> list[str]:
    """Return the log position columns present in ``changes``. Archived changes do not have them."""
    return [name for name in LOG_POSITION_SCHEMA if name in changes.columns]
