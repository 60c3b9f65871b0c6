"""Feed health reports: offset gaps, schema drift, reconciliation, orphan references and late data loss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import EVENT_ORDER, LOG_ORDER, SALES, FactFeed, Feed
from tillflow.functions.dates import HOUR, time_bucket
from tillflow.functions.money import total
from tillflow.operators.combine import union_all, union_feeds
from tillflow.operators.latest import latest_per_key
from tillflow.operators.lookup import lookup_join, with_group_aggregates
from tillflow.operators.messages import read_json_objects
from tillflow.operators.summaries import order_aggregates
from tillflow.operators.timeline import with_neighbours
from tillflow.operators.validation import is_invalid, filter_valid_rows

_OFFSETS_PER_SLICE = 2**16


def get_latest_messages(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest messages, ranked from 1 in ``place``. Each task emits only its local top ``limit`` rows."""
    newest_first = [F.desc("msg_time"), F.desc("msg_partition"), F.desc("msg_offset")]
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return raw.orderBy(*newest_first).limit(limit).select(rank.alias("place"), "*")


def find_offset_gaps(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the message times before and after each gap."""
    offsets = union_feeds(raw).select(
        "entity", "msg_partition", "msg_offset", "msg_time"
    )
    messages_before_gaps = with_neighbours(
        offsets,
        keys=["entity", "msg_partition"],
        order=["msg_offset"],
        slices=F.expr(f"msg_offset div {_OFFSETS_PER_SLICE}"),
        columns=["msg_offset", "msg_time"],
        keep=F.expr("next.msg_offset - 1 > msg_offset"),
    )
    return messages_before_gaps.selectExpr(
        "entity",
        "msg_partition",
        "msg_offset + 1 AS first_missing",
        "next.msg_offset - 1 AS last_missing",
        "next.msg_offset - msg_offset - 1 AS missing_count",
        "msg_time AS time_before",
        "next.msg_time AS time_after",
    )


def detect_schema_drift(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each top-level field in well-formed payloads: whether it is declared, its counts, and first and last seen.

    Payloads are first counted by schema, so only the few distinct schemas are exploded into fields. Each payload is
    also counted once under a null field name, which gives the feed's total in the same pass.
    """
    schema_counts = (
        read_json_objects(union_feeds(raw), None, ["entity", "msg_time"])
        .groupBy(
            "entity",
            F.map_keys("payload").alias("names"),
            F.map_keys(F.map_filter("payload", lambda _, value: value.isNull())).alias(
                "null_names"
            ),
        )
        .agg(
            F.count("*").alias("sent"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    field_stats = (
        schema_counts.selectExpr(
            "*", "explode(array_append(array_distinct(names), NULL)) AS field_name"
        )
        .groupBy("entity", "field_name")
        .agg(
            F.sum("sent").alias("present"),
            F.expr(
                "sum(IF(array_contains(null_names, field_name), sent, 0)) AS null_values"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    entity = F.col("entity")
    field_name = F.col("field_name")
    is_declared = F.coalesce(
        *[F.when(entity == feed.entity, field_name.isin(*feed.payload)) for feed in raw]
    )
    return (
        with_group_aggregates(field_stats, ["entity"], messages=F.max("present"))
        .filter(field_name.isNotNull())
        .withColumns(
            {"is_declared": is_declared, "absent": F.expr("messages - present")}
        )
        .select(
            entity,
            field_name,
            "is_declared",
            "present",
            "null_values",
            "absent",
            "first_seen",
            "last_seen",
        )
    )


def reconcile_messages(messages: Mapping[FactFeed, DataFrame]) -> DataFrame:
    """Total the parsed messages per feed, arrival date and outcome: 'no_id', 'superseded', 'accepted' or 'rejected'.

    Messages are pre-aggregated per id and day, so a hot key contributes only one row per day.
    """
    classified = union_feeds(
        {
            feed: df.select(
                F.col(feed.key).alias("id"),
                F.to_date("msg_time").alias("msg_date"),
                F.coalesce(feed.amount, F.lit(0)).alias("amount"),
                F.when(is_invalid(feed), "rejected")
                .otherwise("accepted")
                .alias("outcome"),
                *LOG_ORDER,
            )
            for feed, df in messages.items()
        }
    )
    daily_totals_by_id = classified.groupBy("entity", "id", "msg_date").agg(
        F.count("*").alias("sent"),
        F.sum("amount").alias("amount"),
        F.max(F.struct(*LOG_ORDER, "outcome", "amount")).alias("last"),
    )
    has_latest_message = F.isnotnull("id") & (
        F.col("last") == F.max("last").over(Window.partitionBy("entity", "id"))
    )
    unpivot_expr = """stack(
        2,
        last.outcome, final, final * last.amount,
        IF(id IS NULL, 'no_id', 'superseded'), sent - final, amount - final * last.amount
    ) AS (outcome, messages, total_amount)"""
    return (
        daily_totals_by_id.withColumn("final", has_latest_message.cast("bigint"))
        .selectExpr("entity", "msg_date", unpivot_expr)
        .filter("messages > 0")
        .groupBy("entity", "msg_date", "outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def reconcile_revenue(events: DataFrame) -> DataFrame:
    """Total the sales that hourly runs append to the fact table, and the cross-run duplicates, per day and region.

    The profit summaries double-count these duplicates; ``deduplicated_revenue`` is the revenue without them.
    """
    batched = events.filter("sales_id IS NOT NULL").withColumn(
        "batch", time_bucket("ingestion_time", HOUR)
    )
    appended = filter_valid_rows(
        latest_per_key(batched, ["sales_id", "batch"], EVENT_ORDER), SALES
    )
    return (
        appended.withColumn(
            "is_repeat",
            F.col("batch") > F.min("batch").over(Window.partitionBy("sales_id")),
        )
        .filter("event_time IS NOT NULL")
        .groupBy(F.to_date("event_time").alias("event_date"), "region_id")
        .agg(
            F.count("*").alias("appended_orders"),
            F.sum("sales_amount").alias("appended_revenue"),
            F.count_if("is_repeat").alias("repeat_orders"),
            total(F.when(F.col("is_repeat"), F.col("sales_amount"))).alias(
                "repeat_revenue"
            ),
        )
        .withColumn("deduplicated_revenue", F.expr("appended_revenue - repeat_revenue"))
    )


def orphan_references(
    facts: Mapping[FactFeed, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys in the facts that have no matching dimension row, with the affected fact count and amount.

    ``dimensions`` maps a name such as 'region' to a table with the column ``region_id``. Facts are aggregated per key
    before the join, so a hot key is looked up only once.
    """

    def aggregate_by_foreign_key(feed: FactFeed, df: DataFrame) -> DataFrame:
        key_columns = {
            name: f"{name}_id" for name in dimensions if f"{name}_id" in feed.fields
        }
        totals_by_key = df.groupingSets(
            [[column] for column in key_columns.values()], *key_columns.values()
        ).agg(
            F.count("*").alias("facts"),
            F.sum(feed.amount).alias("total_amount"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        return totals_by_key.select(
            F.lit(feed.kind).alias("kind"),
            F.coalesce(
                *[
                    F.when(F.isnotnull(column), name)
                    for name, column in key_columns.items()
                ]
            ).alias("dimension"),
            F.coalesce(*key_columns.values()).alias("missing_id"),
            "*",
        ).drop(*key_columns.values())

    fact_keys = union_all(
        aggregate_by_foreign_key(feed, df) for feed, df in facts.items()
    ).filter("missing_id IS NOT NULL")
    dimension_keys = union_all(
        df.selectExpr(f"'{name}' AS dimension", f"{name}_id AS missing_id")
        for name, df in dimensions.items()
    )
    return lookup_join(
        fact_keys, dimension_keys.distinct(), ["dimension", "missing_id"], "left_anti"
    ).select(*fact_keys.columns)


def compute_late_data_loss(
    sales: DataFrame, delays: Sequence[int] = (30, 60, 120, 720, 1440, 10080)
) -> DataFrame:
    """Compute the orders and revenue that hourly runs would drop as late for each watermark delay, in minutes.

    A sale is late if its event time is at or before the watermark: the maximum event time of all earlier runs minus
    the delay.
    """
    batched = sales.filter("event_time IS NOT NULL").withColumn(
        "batch", time_bucket("ingestion_time", HOUR)
    )
    # There is only one row per hour, so an unpartitioned window is safe for the running maximum.
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = batched.groupBy("batch").agg(F.max("event_time").alias("newest"))
    max_event_times = max_event_times.select(
        "batch", F.max("newest").over(earlier_batches).alias("newest_before")
    )

    late_conditions = {
        minutes: f"event_time <= newest_before - INTERVAL {minutes:d} MINUTES"
        for minutes in delays
    }
    max_delay_exceeded = F.coalesce(
        *[
            F.when(F.expr(late_conditions[delay]), delay)
            for delay in sorted(delays, reverse=True)
        ]
    )
    by_lateness = lookup_join(batched, max_event_times, ["batch"]).groupBy(
        max_delay_exceeded.alias("late_by")
    )

    def build_loss_metrics(minutes: int) -> Column:
        is_late = F.col("late_by") >= minutes
        late_orders = total(F.when(is_late, F.col("total_orders")))
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            late_orders.alias("late_orders"),
            total(F.when(is_late, F.col("total_revenue"))).alias("late_revenue"),
            (late_orders / F.greatest(F.sum("total_orders"), F.lit(1))).alias(
                "late_share"
            ),
        )

    losses = by_lateness.agg(*order_aggregates()).agg(
        F.array(*map(build_loss_metrics, delays)).alias("losses")
    )
    return losses.select(F.inline("losses"))
