"""Streaming jobs for seller activity: sessionizing sales and matching commissions to sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EXPENSES, SALES
from tillflow.functions.dates import HOUR, format_duration, time_bucket
from tillflow.functions.text import has_label
from tillflow.operators.summaries import order_aggregates, build_ledger
from tillflow.sources.lake import Lake
from tillflow.sources.tables import (
    BatchTable,
    SnapshotTable,
    StreamSinkTable,
    write_and_commit_in_order,
)
from tillflow.streaming.runner import start_foreach_batch
from tillflow.streaming.watermarks import in_real_time, with_watermark


def session_table(lake: Lake) -> StreamSinkTable:
    schema = {
        "employee_id": "bigint",
        "first_time": "timestamp",
        "last_time": "timestamp",
        "total_orders": "bigint",
        "total_revenue": "bigint",
    }
    return lake.table(StreamSinkTable, "gld.seller_sessions", schema)


def start_sessions(
    lake: Lake,
    sales: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    lateness: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Sessionize sales by seller and append each session once it is closed by inactivity longer than ``gap``.

    Session state holds only running aggregates, and each task merges its sales into sessions before the shuffle, so
    a continuously active seller produces only one row per task.
    """
    sessions = (
        with_watermark(sales, lateness)
        .groupBy("employee_id", F.session_window("event_time", format_duration(gap)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *order_aggregates(),
        )
        .transform(in_real_time, "first_time", "last_time")
    )
    return session_table(lake).start_appending(
        sessions, lake.checkpoint("seller_sessions")
    )


def commission_table(lake: Lake) -> BatchTable:
    schema = {
        "expense_id": "bigint",
        "sales_id": "bigint",
        "employee_id": "bigint",
        "expense_time": "timestamp",
        "sale_time": "timestamp",
        "expense_amount": "bigint",
        "sales_amount": "bigint",
    }
    return lake.table(BatchTable, "gld.commission_matches", schema)


def pending_matches_table(lake: Lake) -> SnapshotTable:
    """Return the state table of sales and commissions that can still be matched, versioned by batch id.

    Each ``kind`` also has one row with a null id that stores the maximum event time of its feed.
    """
    schema = {
        "kind": "string",
        "fact_id": "bigint",
        "employee_id": "bigint",
        "event_time": "timestamp",
        "sales_amount": "bigint",
        "expense_amount": "bigint",
    }
    return lake.table(SnapshotTable, "slv.awaiting_commission_match", schema)


def start_commission_matching(
    lake: Lake,
    sales: DataFrame,
    expenses: DataFrame,
    reach: timedelta = 2 * HOUR,
    lateness: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Join each commission to its employee's sales up to ``reach`` before it, and append each match once.

    Inputs must be deduplicated by id. A row stays in state until any possible match would be more than ``lateness``
    behind the other feed's maximum event time, so a lagging feed loses no matches. A stream-stream join would pass
    the entire backlog through its state store and could not split a skewed seller key. Instead, each micro-batch is
    combined with the pending rows for a batch join, and only unexpired rows are persisted.
    """
    matches = commission_table(lake)
    pending = pending_matches_table(lake)
    # Non-commission expenses get a null join key: they never match but still advance their feed's max event time.
    commission_employee_id = F.when(
        has_label("expense_type", "commission"), F.col("employee_id")
    )
    entries = build_ledger(
        sales,
        expenses.withColumn("employee_id", commission_employee_id),
        keep=["employee_id"],
    )
    entries = entries.select(*pending.columns).dropna(subset="event_time")
    event_time = F.col("event_time")
    is_sale = F.col("kind") == SALES.kind

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = pending.read(batch_id - 1).withColumn("is_new", F.lit(False))
        combined = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            previous_state
        )
        max_times = combined.groupBy("kind").agg(F.max(event_time).alias("event_time"))
        max_by_kind = max_times.agg(
            F.map_from_entries(F.collect_list(F.struct("kind", event_time)))
        ).scalar()
        other_feed_time = F.when(
            is_sale, max_by_kind[EXPENSES.kind] - F.lit(reach)
        ).otherwise(max_by_kind[SALES.kind])
        candidates = combined.dropna(subset="employee_id")
        unexpired = candidates.filter(
            F.isnull(other_feed_time)
            | (event_time >= other_feed_time - F.lit(lateness))
        )
        outputs = {
            pending: unexpired.unionByName(max_times, True),
            matches: _find_new_matches(candidates, reach),
        }
        write_and_commit_in_order(lake.spark, outputs, batch_id)

    return start_foreach_batch(
        entries, lake.checkpoint("commission_matches"), match_batch, matches.has
    )


def _find_new_matches(entries: DataFrame, reach: timedelta) -> DataFrame:
    """Return the sale-commission matches in which at least one side is new.

    The join key is the employee and a time bucket of width ``reach``. Each commission is exploded into its own bucket
    and the previous one, so it is compared only with sales that are close in time.
    """
    bucketed = entries.withColumn("slice", time_bucket("event_time", reach))
    sales = bucketed.filter(F.col("kind") == SALES.kind).selectExpr(
        "employee_id",
        "slice",
        "fact_id AS sales_id",
        "event_time AS sale_time",
        "sales_amount",
        "is_new AS new_sale",
    )
    commissions = bucketed.filter(F.col("kind") == EXPENSES.kind).selectExpr(
        "employee_id",
        "explode(array(slice - 1, slice)) AS slice",
        "fact_id AS expense_id",
        "event_time AS expense_time",
        "expense_amount",
        "is_new AS new_commission",
    )
    in_time_range = F.col("sale_time").between(
        F.col("expense_time") - F.lit(reach), F.col("expense_time")
    )
    return (
        sales.join(commissions, ["employee_id", "slice"])
        .filter(in_time_range)
        .filter("new_sale OR new_commission")
    )
