"""Queries for message ingestion, parsing, publishing and producer id high-water marks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import EMPLOYEES, EXPENSES, FEEDS, REGIONS, SALES
from tillflow.jobs import producers
from tillflow.operators.combine import union_all, union_feeds
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.reports.feeds import get_latest_messages
from tillflow.schemas import LOG_POSITION_SCHEMA
from tillflow.session import new_scratch_path
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.replay import replay_topics
from tillflow.sources.topics import ExportedTopics, FileTopics
from tillflow.streaming import ingest
from tillflow.streaming.runner import await_queries


@query
def ingest_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four topics concurrently and return the union of the raw tables."""
    lake = Lake.scratch(spark, "ingest")
    ingest.ingest(lake, ExportedTopics(folder))
    return union_feeds(
        {feed: ingest.raw_table(lake, feed).read() for feed in FEEDS}
    ).drop("processed_time")


@query
def stream_resume(
    spark: SparkSession, folder: str, *, cutoffs: Sequence[str] = defaults.TOPIC_CUTOFFS
) -> DataFrame:
    """Ingest the sales topic over several runs that resume from the same checkpoint and return the raw table."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "resume")
    for topics in replay_topics(
        lake, {SALES: dataset.raw(SALES)}, cutoffs, others=dataset.topics
    ):
        ingest.ingest(lake, topics, [SALES])
    return ingest.raw_table(lake, SALES).read().drop("processed_time")


@query
def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest raw sales messages."""
    return get_latest_messages(Dataset(spark, folder).raw(SALES))


@query
def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sales messages into typed columns, keeping their log positions."""
    return Dataset(spark, folder).messages(SALES)


@query
def parse_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse expense messages into typed columns, keeping their log positions."""
    return Dataset(spark, folder).messages(EXPENSES)


@query
def flatten_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived employee CDC events with their before and after images flattened into columns."""
    return Dataset(spark, folder).changes()


@query
def conform_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the region messages into the lookup table and return its ids and cities."""
    lake = Lake.scratch(spark, "regions")
    await_queries(
        ingest.start_region_load(lake, Dataset(spark, folder).raw_stream(REGIONS))
    )
    return ingest.region_table(lake).read().select("region_id", "city")


@query
def land_employee_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the employee messages into the flattened change log and return it."""
    lake = Lake.scratch(spark, "changes")
    await_queries(
        ingest.start_change_log_ingestion(
            lake, Dataset(spark, folder).raw_stream(EMPLOYEES)
        )
    )
    return (
        ingest.change_log_table(lake)
        .read()
        .drop("ingestion_time", *LOG_POSITION_SCHEMA, "processed_time")
    )


@query
def publish_events(spark: SparkSession, folder: str, *, env: str = "test") -> DataFrame:
    """Publish the four archived feeds to the topics for ``env`` and return the messages as strings."""
    dataset = Dataset(spark, folder)
    topics = FileTopics(new_scratch_path(spark, "topics"))
    producers.publish(
        spark, {feed: dataset.events(feed) for feed in FEEDS}, topics, env
    )
    messages = union_all(topics.published(spark, feed, env) for feed in FEEDS)
    return messages.selectExpr(
        "topic",
        "event_id",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


@query
def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored high-water mark for each topic that has an id counter."""
    return producers.get_resume_ids(Dataset(spark, folder).id_counters())


@query
def high_water_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum id used by each feed that has an id counter."""
    dataset = Dataset(spark, folder)
    return producers.get_max_ids(
        {feed: dataset.events(feed) for feed in producers.COUNTED_FEEDS}
    )


@query
def high_water_upsert(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.CLOSING_AS_OF
) -> DataFrame:
    """Upsert the maximum archived ids into a copy of the counter table and return it."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "counters", as_of=as_of)
    producers.counter_table(lake).replace(dataset.id_counters())
    producers.update_counters(
        lake, {feed: dataset.events(feed) for feed in producers.COUNTED_FEEDS}
    )
    return producers.counter_table(lake).read()
