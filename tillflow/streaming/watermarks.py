"""Watermark helpers that support event times at or before the Unix epoch.

Spark's watermark starts at the epoch, so a fact dated at or before it (e.g. by an unset clock) is late even in the
first batch. Streams therefore shift event times forward by whole days, which keeps hourly and daily windows aligned.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import format_duration

# Large enough to shift year 0 past the epoch. Changing it breaks existing checkpoints.
_CLOCK_OFFSET_MICROS = timedelta(days=800_000) // timedelta(microseconds=1)


def with_watermark(facts: DataFrame, lateness: timedelta) -> DataFrame:
    """Drop facts with a null ``event_time``, shift that column forward by the clock offset, and watermark it."""
    shifted_time = F.timestamp_micros(
        F.unix_micros("event_time") + _CLOCK_OFFSET_MICROS
    )
    shifted_facts = facts.filter("event_time IS NOT NULL").withColumn(
        "event_time", shifted_time
    )
    return shifted_facts.withWatermark("event_time", format_duration(lateness))


def in_real_time(rows: DataFrame, *columns: str) -> DataFrame:
    """Subtract the clock offset added by ``with_watermark`` from the given timestamp columns."""
    return rows.withColumns(
        {
            name: F.timestamp_micros(F.unix_micros(name) - _CLOCK_OFFSET_MICROS)
            for name in columns
        }
    )
