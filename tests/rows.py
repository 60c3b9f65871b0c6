"""Factories for synthetic test rows, and helpers to load them into Spark and collect results."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import to_sorted_rows
from tillflow.clock import instant
from tillflow.feeds import EMPLOYEES, Feed
from tillflow.operators.history import flatten_changes
from tillflow.schemas import MESSAGE_SCHEMA, RAW_MESSAGE_SCHEMA, ColumnTypes
from tillflow.sources.lake import Lake
from tillflow.sources.replay import replay_as_streams

MONDAY = date(2026, 1, 5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_event_counter = itertools.count()


def parse_utc(time: str | None) -> datetime | None:
    """Parse an ISO date or timestamp as UTC. The date defaults to ``MONDAY`` if only a time is given."""
    return time and instant(time if "-" in time else f"{MONDAY} {time}")


def sale(
    sales_id: int | None,
    time: str | None = "10:00",
    amount: int | None = 100,
    **fields: object,
) -> dict:
    defaults = {"employee_id": 1, "region_id": 1, "product_id": 1, "quantity": 1}
    return (
        _make_event_metadata(time)
        | defaults
        | {"sales_id": sales_id, "sales_amount": amount}
        | fields
    )


def expense(
    expense_id: int | None,
    time: str | None = "10:00",
    amount: int | None = 10,
    **fields: object,
) -> dict:
    defaults = {"employee_id": 1, "region_id": 1, "expense_type": "Logistics"}
    return (
        _make_event_metadata(time)
        | defaults
        | {"expense_id": expense_id, "expense_amount": amount}
        | fields
    )


def make_employee_change(
    employee_id: int | None,
    operation: str | None,
    time: str | None,
    **after_fields: object,
) -> dict:
    after_image = (
        None
        if operation == "D"
        else {"role": "Clerk", "department": "Sales", "region_id": 1} | after_fields
    )
    return _make_event_metadata(time) | {
        "employee_id": employee_id,
        "before": None,
        "after": after_image,
        "operation": operation,
    }


def make_region_event(region_id: int, name: str, time: str = "00:00") -> dict:
    return _make_event_metadata(time) | {
        "region_id": region_id,
        "region_name": name,
        "operation": "I",
    }


def to_json(event: dict, **options: object) -> str:
    return json.dumps(
        event, default=lambda time: str(time).removesuffix("+00:00"), **options
    )


def create_arrow_table(schema: ColumnTypes, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(_to_arrow_type(schema)))


def create_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def events(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return create_df(spark, feed.payload, rows)


def create_change_log_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return flatten_changes(events(spark, EMPLOYEES, *rows))


def make_message_rows(*payloads: dict | str | None) -> list[dict]:
    """Build one message row per payload, with offsets that increase monotonically across calls."""
    message_values = [
        to_json(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    envelope = {"topic": "test", "msg_partition": 0, "msg_time": parse_utc("12:00")}
    return [
        envelope | {"msg_value": value, "msg_offset": next(_event_counter)}
        for value in message_values
    ]


def create_raw_messages_df(
    spark: SparkSession, *payloads: dict | str | None
) -> DataFrame:
    return create_df(spark, RAW_MESSAGE_SCHEMA, make_message_rows(*payloads))


def write_to_topic(
    topics_dir: Path, feed: Feed, *payloads: dict | str | None, env: str = "test"
) -> Path:
    """Write a Parquet file of messages to the feed's topic under ``topics_dir`` and return its path."""
    path = topics_dir / feed.topic(env) / f"{next(_event_counter)}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(MESSAGE_SCHEMA, make_message_rows(*payloads)), path
    )
    return path


def append_to_stream(
    lake: Lake, df: DataFrame, stream_name: str = "input"
) -> DataFrame:
    """Append rows to the named stream in the lake and return the streaming DataFrame."""
    return replay_as_streams(lake, **{stream_name: df})[0]


def stream(lake: Lake, feed: Feed, *rows: dict) -> DataFrame:
    """Append events to the feed's stream and return the streaming DataFrame."""
    return append_to_stream(lake, events(lake.spark, feed, *rows), feed.entity)


def delete_last_commit(lake: Lake, job: str) -> None:
    """Simulate a crash just before the last checkpoint commit, so that the next run replays that batch."""
    commits_dir = Path(lake.checkpoint(job), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def values(df: DataFrame, *expressions: str) -> list:
    """Collect the sorted results of SQL expressions: scalars for one expression, tuples for several."""
    rows = to_sorted_rows(
        df.selectExpr(
            *[f"{expression} AS c{i}" for i, expression in enumerate(expressions)]
        )
    )
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def _make_event_metadata(time: str | None) -> dict:
    return {
        "event_id": f"event-{next(_event_counter):08d}",
        "event_time": parse_utc(time),
        "ingestion_time": parse_utc(time or "00:00"),
    }


def _to_arrow_type(data_type: str | ColumnTypes) -> pa.DataType:
    if isinstance(data_type, str):
        return _ARROW_TYPES[data_type]
    return pa.struct(
        [(name, _to_arrow_type(field_type)) for name, field_type in data_type.items()]
    )
