"""Producer jobs that publish events to their topics and maintain the id counters that producers resume from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.clock import instant
from tillflow.feeds import EMPLOYEES, EXPENSES, SALES, Feed
from tillflow.operators.combine import upsert_by_key, union_feeds
from tillflow.operators.messages import encode_events
from tillflow.schemas import ID_COUNTER_SCHEMA
from tillflow.session import run_in_parallel, materialize
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SnapshotTable
from tillflow.sources.topics import Publisher

COUNTED_FEEDS = (SALES, EXPENSES, EMPLOYEES)


def publish(
    spark: SparkSession,
    events_by_feed: Mapping[Feed, DataFrame],
    publisher: Publisher,
    env: str,
) -> None:
    """Publish every event, valid or not, to its feed's topic in the environment ``env``."""
    messages_by_feed = {
        feed: encode_events(df, feed, env) for feed, df in events_by_feed.items()
    }
    run_in_parallel(
        spark,
        [
            partial(publisher.publish, df, feed, env)
            for feed, df in messages_by_feed.items()
        ],
    )


def counter_table(lake: Lake) -> SnapshotTable:
    return lake.table(SnapshotTable, "brz.id_counters", ID_COUNTER_SCHEMA)


def get_max_ids(events_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per feed with its name as ``topic`` and its maximum event id, or 0 if there is none."""
    max_ids = {
        feed: df.agg(F.coalesce(F.max(feed.key), F.lit(0)).alias("last_id"))
        for feed, df in events_by_feed.items()
    }
    return union_feeds(max_ids).withColumnRenamed("entity", "topic")


def update_counters(lake: Lake, events_by_feed: Mapping[Feed, DataFrame]) -> None:
    """Upsert each feed's maximum id into the counter table, setting ``updated_at`` to the lake's ``as_of`` time."""
    updates_df = materialize(
        get_max_ids(events_by_feed).withColumn("updated_at", F.lit(instant(lake.as_of)))
    )
    table = counter_table(lake)
    table.replace(upsert_by_key(table.read(), updates_df, ["topic"]))


def get_resume_ids(
    counters_df: DataFrame, feeds: Sequence[Feed] = COUNTED_FEEDS
) -> DataFrame:
    """Return one row per feed with the maximum id stored for its topic, or 0 if there is none."""
    resume_points = [
        F.struct(
            F.lit(feed.entity).alias("topic"),
            F.coalesce(
                F.max(F.when(F.col("topic") == feed.entity, F.col("last_id"))), F.lit(0)
            ).alias("last_id"),
        )
        for feed in feeds
    ]
    return counters_df.agg(F.array(*resume_points).alias("points")).select(
        F.inline("points")
    )
