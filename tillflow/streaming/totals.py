"""Running totals that are upserted by each micro-batch, with no limit on late data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EVENT_ORDER, EXPENSES, SALES, FactFeed
from tillflow.functions.dates import week_start
from tillflow.functions.money import profit_columns
from tillflow.operators.combine import union_all, union_feeds
from tillflow.operators.latest import latest_per_key
from tillflow.operators.lookup import lookup_join
from tillflow.operators.messages import parse_payloads
from tillflow.operators.summaries import to_ledger_entries
from tillflow.operators.validation import is_invalid
from tillflow.schemas import PROFIT_SCHEMA
from tillflow.session import materialize
from tillflow.sources.compacting import IdRangeTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import MergeTable
from tillflow.streaming.runner import start_foreach_batch

_FACT_KEY = ["kind", "fact_id"]


def weekly_profit_table(lake: Lake) -> MergeTable:
    schema = (
        {"week_start_date": "date", "region_id": "bigint"}
        | PROFIT_SCHEMA
        | {"facts": "bigint"}
    )
    return lake.table(MergeTable, "gld.weekly_profit", schema, "week_start_date")


def fact_version_table(lake: Lake) -> IdRangeTable:
    """Return the log of each batch's latest sale and expense versions, used to look up what a correction replaces."""
    schema = {
        "kind": "string",
        "fact_id": "bigint",
        "region_id": "bigint",
        "sales_amount": "bigint",
        "expense_amount": "bigint",
        "is_fact": "boolean",
        "event_time": "timestamp",
        "ingestion_time": "timestamp",
        "event_id": "string",
    }
    return lake.id_table(IdRangeTable, "slv.fact_versions", schema, "fact_id")


def start_weekly_profit(
    lake: Lake, sale_events: DataFrame, expense_events: DataFrame
) -> StreamingQuery:
    """Incrementally maintain profit per week and region from the latest version of each fact.

    A newer version retracts the previous version's contribution, even from a different week or region. An invalid
    version only retracts. Only the affected week partitions are rewritten.
    """
    profit_table = weekly_profit_table(lake)
    version_log = fact_version_table(lake)
    versions = union_all(
        to_ledger_entries(
            events.withColumn("is_fact", ~is_invalid(feed)),
            feed,
            ["is_fact", "ingestion_time", "event_id"],
        )
        for feed, events in ((SALES, sale_events), (EXPENSES, expense_events))
    ).filter("fact_id IS NOT NULL AND event_time IS NOT NULL")

    def with_profit(totals: DataFrame) -> DataFrame:
        return totals.filter("facts > 0").withColumns(profit_columns())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        version_log.append(latest_per_key(batch_df, _FACT_KEY, EVENT_ORDER), batch_id)
        updates = version_log.read_batch(batch_id)
        deltas = _compute_weekly_deltas(
            updates, version_log.earlier_rows(updates, batch_id)
        )
        _merge_deltas(
            profit_table,
            deltas,
            ["week_start_date", "region_id"],
            with_profit,
            batch_id,
        )

    return start_foreach_batch(
        versions, lake.checkpoint("weekly_profit"), merge_batch, profit_table.has
    )


def _compute_weekly_deltas(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return signed deltas that add each update to its week and retract the superseded version from its own week."""
    version = F.struct(
        *EVENT_ORDER, "region_id", "sales_amount", "expense_amount", "is_fact"
    )
    current = latest_per_key(history, _FACT_KEY, EVENT_ORDER)
    return (
        lookup_join(
            updates.withColumn("new", version),
            current.select(*_FACT_KEY, version.alias("old")),
            _FACT_KEY,
        )
        .filter("old IS NULL OR new > old")
        .selectExpr("stack(2, new, 1L, old, -1L) AS (version, sign)")
        .filter("version.is_fact")
        .select(
            week_start("version.event_time").alias("week_start_date"),
            "version.region_id",
            F.col("sign").alias("facts"),
            F.expr("sign * version.sales_amount").alias("total_revenue"),
            F.expr("sign * version.expense_amount").alias("total_expenses"),
        )
    )


def quality_alert_table(lake: Lake) -> MergeTable:
    schema = {
        "entity": "string",
        "window_start": "timestamp",
        "messages": "bigint",
        "invalid_messages": "bigint",
        "invalid_share": "double",
        "is_alert": "boolean",
        "msg_date": "date",
    }
    return lake.table(MergeTable, "gld.quality_alerts", schema, "msg_date")


def start_quality_alerts(
    lake: Lake, raw: Mapping[FactFeed, DataFrame], alert_percent: float = 5
) -> StreamingQuery:
    """Count total and invalid messages per feed and arrival hour, and flag hours above ``alert_percent`` invalid."""
    table = quality_alert_table(lake)
    validation_results = union_feeds(
        {feed: _validate_messages(messages, feed) for feed, messages in raw.items()}
    )

    def with_alerts(hourly_counts: DataFrame) -> DataFrame:
        invalid_count = F.col("invalid_messages")
        total_count = F.col("messages")
        return hourly_counts.withColumns(
            {
                "invalid_share": invalid_count / total_count,
                "is_alert": invalid_count * 100 > total_count * alert_percent,
            }
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_deltas(
            table,
            batch_df,
            ["entity", "window_start", "msg_date"],
            with_alerts,
            batch_id,
        )

    return start_foreach_batch(
        validation_results, lake.checkpoint("quality_alerts"), merge_batch, table.has
    )


def _validate_messages(raw: DataFrame, feed: FactFeed) -> DataFrame:
    validation_schema = {
        name: feed.fields[name] for name in (*feed.required, feed.amount)
    }
    return parse_payloads(raw, validation_schema, ["msg_time"]).select(
        F.date_trunc("hour", "msg_time").alias("window_start"),
        F.to_date("msg_time").alias("msg_date"),
        F.lit(1).alias("messages"),
        is_invalid(feed).cast("int").alias("invalid_messages"),
    )


def _merge_deltas(
    table: MergeTable,
    deltas: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Add the non-key columns of ``deltas`` to the stored totals per key, and recompute the rest with ``derive``."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    deltas = materialize(deltas.groupBy(*keys).agg(*sums))
    affected_partitions = table.partitions_of(deltas)
    totals = (
        table.read(affected_partitions)
        .select(*deltas.columns)
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*sums)
    )
    table.replace_partitions(affected_partitions, derive(totals), batch_id)
