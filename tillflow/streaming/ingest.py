"""Ingest topics into raw tables, and load the two feeds that only need parsing: regions and employee changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EMPLOYEES, FEEDS, LOG_ORDER, REGIONS, Feed
from tillflow.operators.history import flatten_changes
from tillflow.operators.messages import decode_messages, parse_payloads
from tillflow.operators.summaries import conform_regions, get_current_cities
from tillflow.schemas import (
    EMPLOYEE_SCHEMA,
    LOG_POSITION_SCHEMA,
    PROCESSED_TIME_SCHEMA,
    RAW_MESSAGE_SCHEMA,
)
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SMALL_ROW_GROUP_OPTIONS, StreamSinkTable
from tillflow.sources.topics import Subscriber
from tillflow.streaming.runner import DEFAULT_TIMEOUT, await_queries


def raw_table(lake: Lake, feed: Feed) -> StreamSinkTable:
    return lake.table(
        StreamSinkTable,
        f"brz.{feed.entity}_raw",
        RAW_MESSAGE_SCHEMA | PROCESSED_TIME_SCHEMA,
        options=SMALL_ROW_GROUP_OPTIONS,
    )


def region_table(lake: Lake) -> StreamSinkTable:
    columns = {
        "region_id": "bigint",
        "city": "string",
        "event_time": "timestamp",
    } | LOG_POSITION_SCHEMA
    return lake.table(StreamSinkTable, "slv.regions", columns | PROCESSED_TIME_SCHEMA)


def change_log_table(lake: Lake) -> StreamSinkTable:
    columns = {
        "event_id": "string",
        "employee_id": "bigint",
        **{
            f"{image}_{field}": data_type
            for image in ("before", "after")
            for field, data_type in EMPLOYEE_SCHEMA.items()
        },
        "operation": "string",
        "event_time": "timestamp",
        "ingestion_time": "timestamp",
    }
    return lake.table(
        StreamSinkTable,
        "brz.employee_changes",
        columns | LOG_POSITION_SCHEMA | PROCESSED_TIME_SCHEMA,
    )


def start_ingestion(lake: Lake, topics: Subscriber, feed: Feed) -> StreamingQuery:
    """Append a topic's new messages to its raw table as text, including malformed ones."""
    messages_df = decode_messages(topics.subscribe(lake.spark, feed, lake.env))
    return raw_table(lake, feed).start_appending(
        lake.stamp(messages_df), lake.checkpoint(f"ingest_{feed.entity}")
    )


def ingest(
    lake: Lake,
    topics: Subscriber,
    feeds: Sequence[Feed] = FEEDS,
    timeout: timedelta = DEFAULT_TIMEOUT,
) -> None:
    """Ingest topics concurrently, each with its own checkpoint and table. Raise if any query fails or times out."""
    await_queries((start_ingestion(lake, topics, feed) for feed in feeds), timeout)


def start_region_load(lake: Lake, raw_df: DataFrame) -> StreamingQuery:
    """Append one row per region message, regardless of its operation."""
    regions_df = conform_regions(
        parse_payloads(raw_df, REGIONS.fields, LOG_POSITION_SCHEMA)
    )
    return region_table(lake).start_appending(
        lake.stamp(regions_df), lake.checkpoint("regions")
    )


def read_cities(lake: Lake) -> DataFrame:
    """Return the current city of each region in the region table."""
    return get_current_cities(region_table(lake).read(), LOG_ORDER)


def parse_changes(raw_df: DataFrame) -> DataFrame:
    """Parse raw employee messages into a flat change log, keeping each message's log position."""
    return flatten_changes(
        parse_payloads(raw_df, EMPLOYEES.payload, LOG_POSITION_SCHEMA)
    )


def start_change_log_ingestion(lake: Lake, raw_df: DataFrame) -> StreamingQuery:
    """Append one flattened row per employee message, without filtering or deduplication."""
    return change_log_table(lake).start_appending(
        lake.stamp(parse_changes(raw_df)), lake.checkpoint("employee_changes")
    )
