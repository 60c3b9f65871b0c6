"""Refine raw sales and expense messages into validated facts, quarantined rows and per-batch data quality metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.clock import instant
from tillflow.feeds import LOG_ORDER, FactFeed
from tillflow.functions.dates import calendar_columns
from tillflow.operators.latest import latest_per_key
from tillflow.operators.messages import parse_payloads
from tillflow.operators.validation import (
    compute_quality_metrics,
    get_latest_or_unkeyed_events,
    quality_aggregates,
    filter_rejected_rows,
    filter_valid_rows,
    with_normalized_labels,
)
from tillflow.schemas import CALENDAR_SCHEMA, LOG_POSITION_SCHEMA, PROCESSED_TIME_SCHEMA
from tillflow.sources.compacting import CompactingTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import BatchTable, write_and_commit_in_order
from tillflow.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class RunIdentity:
    """Scheduler metadata that identifies a run. If ``started`` is unset, the lake's ``as_of`` time is used."""

    job_id: int = 0
    task_name: str = "manual"
    run_id: int = 0
    started: datetime | None = None


def fact_table(lake: Lake, feed: FactFeed) -> CompactingTable:
    return lake.table(
        CompactingTable,
        f"slv.{feed.entity}",
        feed.fields | CALENDAR_SCHEMA | PROCESSED_TIME_SCHEMA,
        "event_date",
    )


def quarantine_table(lake: Lake, feed: FactFeed) -> BatchTable:
    return lake.table(
        BatchTable,
        f"brz.{feed.entity}_quarantine",
        feed.fields | LOG_POSITION_SCHEMA | PROCESSED_TIME_SCHEMA,
    )


def quality_table(lake: Lake, feed: FactFeed) -> BatchTable:
    columns = {
        "job_id": "bigint",
        "task_name": "string",
        "run_id": "bigint",
        "job_start_ts": "timestamp",
        "run_date": "date",
        "stage": "string",
        "source_table": "string",
        "target_table": "string",
        **dict.fromkeys(quality_aggregates(feed), "bigint"),
        "status": "string",
    }
    return lake.table(BatchTable, f"slv.{feed.entity}_metrics", columns)


def fact_rows(
    lake: Lake, feed: FactFeed, latest_df: DataFrame, calendar_weeks: bool = False
) -> DataFrame:
    """Filter a batch's latest events to the valid ones, and add the fact table's calendar and processing-time columns."""
    return lake.stamp(
        filter_valid_rows(latest_df, feed).withColumns(
            calendar_columns("event_time", calendar_weeks)
        )
    )


def stage_audit_columns(lake: Lake, feed: FactFeed) -> dict[str, Column]:
    """Return the audit columns of a quality record: stage, source table, target table and status."""
    return {
        "stage": F.lit(f"brz_to_slv_{feed.entity}"),
        "source_table": F.lit(f"{lake.env}.brz.{feed.entity}_raw"),
        "target_table": F.lit(f"{lake.env}.slv.{feed.entity}"),
        "status": F.lit("success"),
    }


@dataclass(frozen=True)
class FeedRefiner:
    """Deduplicates and validates one feed in micro-batches.

    Each batch is deduplicated to the latest message per id before validation, so an invalid correction supersedes
    a valid original. Facts, quarantined rows and the quality record are each committed once per batch, the quality
    record last. A run that fails between commits writes only the missing outputs on restart.

    ``keep_null_keys`` quarantines every message with a null id, not only the latest one in the batch.
    ``quarantine_unknown`` also quarantines expenses whose amount is not yet known.
    ``calendar_weeks`` numbers the weeks of a month by the calendar, not by ISO week.
    """

    lake: Lake
    feed: FactFeed
    run: RunIdentity = RunIdentity()
    keep_null_keys: bool = False
    quarantine_unknown: bool = False
    calendar_weeks: bool = False

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        messages_df = parse_payloads(raw_df, self.feed.fields, LOG_POSITION_SCHEMA)
        checkpoint = self.lake.checkpoint(f"refine_{self.feed.entity}")
        return start_foreach_batch(
            messages_df,
            checkpoint,
            self._refine,
            quality_table(self.lake, self.feed).has,
        )

    @property
    def quarantine(self) -> BatchTable:
        return quarantine_table(self.lake, self.feed)

    def _refine(self, messages_df: DataFrame, batch_id: int) -> None:
        lake, feed = self.lake, self.feed
        metrics_table = quality_table(lake, feed)
        deduplicated_df = with_normalized_labels(
            self._deduplicate(messages_df), feed
        ).persist()
        try:
            rejected_df = filter_rejected_rows(
                deduplicated_df,
                feed,
                feed.null_amount_is_fault or self.quarantine_unknown,
            )
            outputs = {
                fact_table(lake, feed): fact_rows(
                    lake, feed, deduplicated_df, self.calendar_weeks
                ),
                self.quarantine: lake.stamp(rejected_df).hint("rebalance"),
                metrics_table: self._quality_record(deduplicated_df),
            }
            write_and_commit_in_order(
                lake.spark, outputs, batch_id, fills_cache=metrics_table
            )
        finally:
            deduplicated_df.unpersist()

    def _deduplicate(self, messages_df: DataFrame) -> DataFrame:
        if self.keep_null_keys:
            return get_latest_or_unkeyed_events(messages_df, self.feed, LOG_ORDER)
        return latest_per_key(messages_df, [self.feed.key], LOG_ORDER)

    def _quality_record(self, deduplicated_df: DataFrame) -> DataFrame:
        run_columns = {
            "job_id": F.lit(self.run.job_id).cast("bigint"),
            "task_name": F.lit(self.run.task_name),
            "run_id": F.lit(self.run.run_id).cast("bigint"),
            "job_start_ts": F.lit(
                instant(self.run.started or self.lake.as_of).replace(microsecond=0)
            ),
            "run_date": F.lit(instant(self.lake.as_of).date()),
        }
        return compute_quality_metrics(deduplicated_df, self.feed).withColumns(
            run_columns | stage_audit_columns(self.lake, self.feed)
        )
