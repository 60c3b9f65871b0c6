"""Schemas for messages, events and facts, as ordered ``{name: Spark SQL type}`` mappings.

A nested mapping represents a struct. Table schemas are composed by merging mappings with ``|``.
"""

from __future__ import annotations

ColumnTypes = dict[str, "str | Columns"]

MESSAGE_SCHEMA: ColumnTypes = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
}
RAW_MESSAGE_SCHEMA: ColumnTypes = MESSAGE_SCHEMA | {
    "msg_key": "string",
    "msg_value": "string",
}
LOG_POSITION_SCHEMA: ColumnTypes = {"msg_partition": "int", "msg_offset": "bigint"}

SALE_SCHEMA: ColumnTypes = {
    "sales_id": "bigint",
    "employee_id": "bigint",
    "region_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "sales_amount": "bigint",
    "event_time": "timestamp",
}
EXPENSE_SCHEMA: ColumnTypes = {
    "expense_id": "bigint",
    "employee_id": "bigint",
    "region_id": "bigint",
    "expense_type": "string",
    "expense_amount": "bigint",
    "event_time": "timestamp",
}
REGION_SCHEMA: ColumnTypes = {
    "region_id": "bigint",
    "region_name": "string",
    "operation": "string",
    "event_time": "timestamp",
}
EMPLOYEE_SCHEMA: ColumnTypes = {
    "employee_name": "string",
    "role": "string",
    "department": "string",
    "region_id": "bigint",
    "joining_date": "date",
    "salary": "bigint",
}
EMPLOYEE_CHANGE_SCHEMA: ColumnTypes = {
    "employee_id": "bigint",
    "before": EMPLOYEE_SCHEMA,
    "after": EMPLOYEE_SCHEMA,
    "operation": "string",
    "event_time": "timestamp",
}

CALENDAR_SCHEMA: ColumnTypes = {
    "event_date": "date",
    "day": "string",
    "week_of_month": "int",
}
PROCESSED_TIME_SCHEMA: ColumnTypes = {"processed_time": "timestamp"}
PROFIT_SCHEMA: ColumnTypes = {
    "total_revenue": "bigint",
    "total_expenses": "bigint",
    "profit": "bigint",
    "profit_margin": "double",
}

PRODUCT_PRICE_SCHEMA: ColumnTypes = {"product_id": "bigint", "unit_price": "bigint"}
ID_COUNTER_SCHEMA: ColumnTypes = {
    "topic": "string",
    "last_id": "bigint",
    "updated_at": "timestamp",
}
JOB_RUN_SCHEMA: ColumnTypes = {
    "run_id": "bigint",
    "job_id": "bigint",
    "task_name": "string",
    "run_start": "string",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string that Spark readers accept."""
    return ", ".join(
        f"{name} {to_sql_type(data_type)}" for name, data_type in schema.items()
    )


def to_sql_type(data_type: str | ColumnTypes) -> str:
    return data_type if isinstance(data_type, str) else f"struct<{to_ddl(data_type)}>"
