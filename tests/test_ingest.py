"""Tests for ingesting topics into raw tables and for the streaming query lifecycle."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import timedelta
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal
from tests.rows import (
    append_to_stream,
    parse_utc,
    make_employee_change,
    events,
    delete_last_commit,
    create_df,
    create_raw_messages_df,
    make_region_event,
    sale,
    write_to_topic,
    values,
)
from tillflow.feeds import EXPENSES, SALES
from tillflow.operators.messages import encode_events
from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.sources.topics import ExportedTopics, FileTopics, KafkaTopics
from tillflow.streaming import ingest
from tillflow.streaming.refine import FeedRefiner
from tillflow.streaming.runner import await_queries


def test_messages_are_ingested_exactly_once_across_runs(lake, tmp_path):
    topics = FileTopics(str(tmp_path))
    write_to_topic(tmp_path, SALES, "first", "", None)
    ingest.ingest(lake, topics, [SALES])
    write_to_topic(tmp_path, SALES, "first")
    ingest.ingest(lake, topics, [SALES])
    delete_last_commit(lake, "ingest_sales")
    ingest.ingest(lake, topics, [SALES])
    ingest.ingest(lake, topics, [SALES])

    raw_df = ingest.raw_table(lake, SALES).read()
    assert values(raw_df, "msg_value") == ["", "first", "first", None]
    assert set(values(raw_df, "string(processed_time)")) == {"2026-01-07 12:00:00"}


def test_restored_file_with_old_mtime_is_ingested_once(lake, tmp_path):
    topics = FileTopics(str(tmp_path))
    month_ago = time.time() - 30 * 86_400
    write_to_topic(tmp_path, SALES, "new")
    ingest.ingest(lake, topics, [SALES])
    os.utime(write_to_topic(tmp_path, SALES, "restored"), (month_ago, month_ago))
    for _ in range(2):
        ingest.ingest(lake, topics, [SALES])
    assert values(ingest.raw_table(lake, SALES).read(), "msg_value") == [
        "new",
        "restored",
    ]


def test_rejects_missing_topic_and_export_from_another_environment(
    lake, tmp_path, small
):
    for topics in (
        FileTopics(str(tmp_path / "missing")),
        FileTopics(small),
        ExportedTopics(str(tmp_path), lake.env),
    ):
        with pytest.raises(FileNotFoundError):
            ingest.ingest(lake, topics, [SALES])
    with pytest.raises(ValueError, match="export of prod"):
        ingest.ingest(lake, ExportedTopics(small), [SALES])


def test_environments_are_isolated(lake, tmp_path):
    dev_lake = replace(lake, env="dev")
    for env_lake in (lake, dev_lake):
        write_to_topic(tmp_path, SALES, env_lake.env, env=env_lake.env)
        ingest.ingest(env_lake, FileTopics(str(tmp_path)), [SALES])
    assert [
        values(ingest.raw_table(env_lake, SALES).read(), "msg_value")
        for env_lake in (lake, dev_lake)
    ] == [["test"], ["dev"]]


def test_topic_failure_raises_and_stops_all_queries(lake, tmp_path):
    write_to_topic(tmp_path, EXPENSES, "fine")
    write_to_topic(tmp_path, SALES, "lost").write_text("made up: this is not Parquet")
    with pytest.raises(StreamingQueryException):
        ingest.ingest(lake, FileTopics(str(tmp_path)), [SALES, EXPENSES])
    assert not lake.spark.streams.active


def test_query_is_stopped_on_timeout(lake):
    writer = lake.spark.readStream.format("rate").load().writeStream.format("noop")
    unbounded_query = writer.start(checkpointLocation=lake.checkpoint("endless"))
    with pytest.raises(TimeoutError):
        await_queries(unbounded_query, timedelta(seconds=1))
    assert not unbounded_query.isActive


def test_failure_is_raised_while_earlier_query_is_still_active(lake, tmp_path):
    writer = lake.spark.readStream.format("rate").load().writeStream.format("noop")
    unbounded_query = writer.start(checkpointLocation=lake.checkpoint("endless"))
    write_to_topic(tmp_path, SALES, "lost").write_text("made up: this is not Parquet")
    with pytest.raises(StreamingQueryException):
        await_queries(
            [
                unbounded_query,
                ingest.start_ingestion(lake, FileTopics(str(tmp_path)), SALES),
            ],
            timedelta(minutes=1),
        )


def test_rejects_new_checkpoint_for_table_with_existing_batches(lake, tmp_path):
    raw_stream = append_to_stream(lake, create_raw_messages_df(lake.spark, sale(1)))
    await_queries(FeedRefiner(lake, SALES).start(raw_stream))
    with pytest.raises(ValueError, match="another checkpoint"):
        FeedRefiner(
            replace(lake, checkpoints=str(tmp_path / "elsewhere")), SALES
        ).start(raw_stream)


def test_region_load_keeps_all_messages_and_uses_latest_city_name(lake):
    newer_event = make_region_event(1, "new  OAKTON", "09:00")
    older_event = make_region_event(1, "oakton", "08:00")
    for messages in (
        [newer_event, "unreadable"],
        [older_event, make_region_event(2, " saint-émile")],
    ):
        await_queries(
            ingest.start_region_load(
                lake,
                append_to_stream(lake, create_raw_messages_df(lake.spark, *messages)),
            )
        )
    assert ingest.region_table(lake).read().count() == 4
    cities = values(ingest.read_cities(lake), "region_id", "city")
    assert cities == [(1, "New  Oakton"), (2, " Saint-émile"), (None, None)]


def test_change_log_ingestion_flattens_events_without_filtering(lake):
    hire = make_employee_change(1, "I", "10:00", salary=5)
    for messages in (
        [hire, make_employee_change(1, "D", "11:00")],
        [hire, make_employee_change(None, "u", None), "unreadable"],
    ):
        await_queries(
            ingest.start_change_log_ingestion(
                lake,
                append_to_stream(lake, create_raw_messages_df(lake.spark, *messages)),
            )
        )
    assert values(
        ingest.change_log_table(lake).read(),
        "operation",
        "before_role",
        "after_role",
        "after_salary",
    ) == [
        ("D", None, None, None),
        ("I", None, "Clerk", 5),
        ("I", None, "Clerk", 5),
        ("u", None, "Clerk", None),
        (None, None, None, None),
    ]


def test_kafka_subscribe_reads_from_earliest_offset_into_message_schema(spark):
    """The Kafka connector is mocked to return a synthetic record in the Kafka source schema."""
    message_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [(b"1", b"{}", "sales_topic_dev", 3, 2**40, parse_utc("10:00"))],
    )
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = message_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )

    assert_tables_equal(
        KafkaTopics("broker.example:9092").subscribe(mock_spark, SALES, "dev"),
        message_df,
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sales_topic_dev",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_publish_writes_binary_key_and_value_to_environment_topic(spark):
    """The Kafka connector is replaced by a mock writer that only records its inputs."""
    messages = encode_events(events(spark, SALES, sale(7)), SALES, "dev")
    mock_writer, written_dfs = MagicMock(), []
    with patch.object(
        type(messages),
        "write",
        property(lambda df: written_dfs.append(df) or mock_writer),
    ):
        KafkaTopics("broker.example:9092", {"kafka.acks": "all"}).publish(
            messages, SALES, "dev"
        )

    assert [df.dtypes for df in written_dfs] == [
        [("key", "binary"), ("value", "binary")]
    ]
    assert mock_writer.save.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
        "topic": "sales_topic_dev",
    }
