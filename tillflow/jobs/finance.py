"""Finance tables: the week-to-date snapshot, the ledger, and daily profit with its restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import calendar_columns, week_start
from tillflow.operators.summaries import aggregate_daily_totals, build_ledger, with_city
from tillflow.reports.profit import week_to_date_profit
from tillflow.schemas import PROFIT_SCHEMA
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.sources.tables import MergeTable, SnapshotTable


def week_snapshot_table(lake: Lake) -> SnapshotTable:
    schema = {
        "week_start_date": "date",
        "region_id": "bigint",
        "city": "string",
    } | PROFIT_SCHEMA
    return lake.table(SnapshotTable, "gld.week_to_date_profit", schema)


def replace_week_snapshot(
    lake: Lake, sales_df: DataFrame, expenses_df: DataFrame, cities_df: DataFrame
) -> None:
    """Overwrite the snapshot with the totals from Monday through the lake's as-of date.

    The facts are filtered on ``event_date``, so partition pruning limits fact table scans to that week.
    """
    ledger_df = build_ledger(sales_df, expenses_df, keep=["event_date"])
    week_snapshot_table(lake).replace(
        with_city(week_to_date_profit(ledger_df, lake.as_of), cities_df)
    )


def ledger_table(lake: Lake) -> SnapshotTable:
    schema = {
        "kind": "string",
        "fact_id": "bigint",
        "region_id": "bigint",
        "event_time": "timestamp",
        "sales_amount": "bigint",
        "expense_amount": "bigint",
        "event_date": "date",
        "day": "string",
        "week_start_date": "date",
        "week_of_month": "int",
    }
    return lake.table(SnapshotTable, "gld.ledger", schema, "event_date")


def export_ledger(lake: Lake, ledger_df: DataFrame) -> None:
    """Overwrite the ledger table with all facts and their calendar columns, partitioned by date."""
    date_columns = calendar_columns("event_time", calendar_weeks=True) | {
        "week_start_date": week_start("event_time")
    }
    ledger_table(lake).replace(ledger_df.withColumns(date_columns))


def published_days_table(lake: Lake) -> MergeTable:
    schema = {
        "event_date": "date",
        "region_id": "bigint",
        "total_revenue": "bigint",
        "total_expenses": "bigint",
    }
    return lake.table(
        MergeTable,
        "gld.published_daily_profit",
        schema | {"profit": "bigint"},
        "event_date",
    )


def publish_days(lake: Lake, ledger_df: DataFrame, before: date) -> None:
    """Overwrite the published table with daily profit per region for all dates earlier than ``before``."""
    table = published_days_table(lake)
    daily_df = aggregate_daily_totals(ledger_df).filter(F.col("event_date") < before)
    table.replace_partitions(
        table.partitions(), _with_profit_column(daily_df), table.next_number()
    )


def restate_days(lake: Lake, ledger_df: DataFrame, before: date) -> DataFrame:
    """Reconcile published dates earlier than ``before`` with ``ledger_df`` and return the changes by date and region.

    Only the date partitions that differ are rewritten.
    """
    table = published_days_table(lake)
    join_keys = ["event_date", "region_id"]

    def select_totals(df: DataFrame, prefix: str) -> DataFrame:
        total_exprs = [
            f"total_revenue AS {prefix}_revenue",
            f"total_expenses AS {prefix}_expenses",
        ]
        return df.filter(F.col("event_date") < before).selectExpr(
            *join_keys, *total_exprs
        )

    joined_df = select_totals(table.read(), "published").join(
        select_totals(aggregate_daily_totals(ledger_df), "restated"), join_keys, "full"
    )
    joined_df = materialize(joined_df.fillna(0))
    changes_df = joined_df.filter(
        "published_revenue != restated_revenue OR published_expenses != restated_expenses"
    )

    affected_dates = table.partitions_of(changes_df)
    if affected_dates:
        restated_df = joined_df.filter(F.col("event_date").isin(affected_dates)).filter(
            "restated_revenue + restated_expenses > 0"
        )
        daily_df = restated_df.selectExpr(
            *join_keys,
            "restated_revenue AS total_revenue",
            "restated_expenses AS total_expenses",
        )
        table.replace_partitions(
            affected_dates, _with_profit_column(daily_df), table.next_number()
        )
    return changes_df.selectExpr(
        *join_keys,
        "published_revenue",
        "restated_revenue",
        "published_expenses",
        "restated_expenses",
        "(restated_revenue - restated_expenses) - (published_revenue - published_expenses) AS profit_change",
    )


def _with_profit_column(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("profit", F.expr("total_revenue - total_expenses"))
