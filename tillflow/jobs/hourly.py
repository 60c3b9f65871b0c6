"""Hourly job that ingests the four topics and updates the employee dimension and five summary tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.clock import week_to_date_range
from tillflow.feeds import EMPLOYEES, FACT_FEEDS, FEEDS, LOG_ORDER, REGIONS, Feed
from tillflow.jobs.finance import replace_week_snapshot, week_snapshot_table
from tillflow.session import run_in_parallel, materialize
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.sources.topics import Subscriber
from tillflow.streaming import summaries
from tillflow.streaming.employees import dimension_table, start_dimension, start_history
from tillflow.streaming.ingest import (
    change_log_table,
    ingest,
    raw_table,
    region_table,
    start_change_log_ingestion,
    start_region_load,
    read_cities,
)
from tillflow.streaming.refine import (
    FeedRefiner,
    RunIdentity,
    fact_table,
    quality_table,
    quarantine_table,
)
from tillflow.streaming.runner import DEFAULT_TIMEOUT, await_queries
from tillflow.streaming.summaries import WindowedSummary

STAGES = ("ingest", "refine", "employees", "summaries", "week")


def hourly_tables(lake: Lake) -> list[Table]:
    """Return the tables that the job maintains for downstream consumers."""
    return [
        *(raw_table(lake, feed) for feed in FEEDS),
        region_table(lake),
        change_log_table(lake),
        dimension_table(lake),
        *(
            get_table(lake, feed)
            for get_table in (fact_table, quarantine_table, quality_table)
            for feed in FACT_FEEDS
        ),
        *(summary.table(lake) for summary in summaries.TUMBLING_SUMMARIES),
        week_snapshot_table(lake),
    ]


@dataclass(frozen=True)
class HourlyJob:
    """Incrementally process all data that has arrived since the previous run.

    Each stage reads the upstream stage's tables using its own checkpoint, so stages can also be scheduled separately.
    ``full_history`` stores a version for every employee change instead of one per batch. The remaining options are
    passed to ``FeedRefiner`` and the streaming summaries.
    """

    lake: Lake
    topics: Subscriber
    identity: RunIdentity = RunIdentity()
    timeout: timedelta = DEFAULT_TIMEOUT
    keep_null_keys: bool = False
    quarantine_unknown: bool = False
    calendar_weeks: bool = False
    full_history: bool = False
    deduplicate_profit: bool = False
    bounded_state: bool = False

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the stages in dependency order. A failed stage raises, and its downstream stages are not started."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        phases = [
            {"ingest": self.ingest},
            {"refine": self.refine},
            {
                "employees": self.update_employees,
                "summaries": self.summarize,
                "week": self.snapshot_week,
            },
        ]
        for phase in phases:
            run_in_parallel(
                self.lake.spark,
                [stage for name, stage in phase.items() if name in stages],
            )
        for table in hourly_tables(self.lake):
            table.announce()

    def ingest(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Ingest topic messages into the raw tables."""
        ingest(self.lake, self.topics, feeds, self.timeout)

    def refine(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Load raw messages into the fact, quarantine, quality, region and employee change log tables."""
        await_queries((self._start_refining(feed) for feed in feeds), self.timeout)

    def update_employees(self) -> None:
        """Apply the change log to the SCD Type 2 employee dimension."""
        start_queries = (
            start_history
            if self.full_history
            else partial(start_dimension, order=LOG_ORDER)
        )
        await_queries(
            start_queries(self.lake, change_log_table(self.lake).stream()), self.timeout
        )

    def summarize(
        self,
        windowed_summaries: Sequence[WindowedSummary] = summaries.TUMBLING_SUMMARIES,
    ) -> None:
        """Update the hourly and daily summaries from facts and regions, and record the number of late facts."""
        # Materialize once, because a stream-static join recomputes its static side in every micro-batch.
        cities_df = materialize(read_cities(self.lake))
        run_in_parallel(
            self.lake.spark,
            [
                partial(self._update_summary, summary, cities_df)
                for summary in windowed_summaries
            ],
        )

    def snapshot_week(self) -> None:
        """Rebuild the week-to-date snapshot from facts and regions."""
        monday, today = week_to_date_range(self.lake.as_of)
        dates = {
            str(monday + timedelta(days=offset))
            for offset in range((today - monday).days + 1)
        }
        tables = [fact_table(self.lake, feed) for feed in FACT_FEEDS]
        sales_df, expenses_df = (
            table.read() if table.identifier else table.read_partitions(dates)
            for table in tables
        )
        replace_week_snapshot(self.lake, sales_df, expenses_df, read_cities(self.lake))

    def _start_refining(self, feed: Feed) -> StreamingQuery:
        raw_df = raw_table(self.lake, feed).stream()
        if feed is REGIONS:
            return start_region_load(self.lake, raw_df)
        if feed is EMPLOYEES:
            return start_change_log_ingestion(self.lake, raw_df)
        refiner = FeedRefiner(
            self.lake,
            feed,
            self.identity,
            self.keep_null_keys,
            self.quarantine_unknown,
            self.calendar_weeks,
        )
        return refiner.start(raw_df)

    def _update_summary(self, summary: WindowedSummary, cities_df: DataFrame) -> None:
        with ExitStack() as stack:
            tables = [fact_table(self.lake, feed) for feed in summary.feeds]
            summary.update(
                self.lake,
                *[
                    stack.enter_context(table.unread_by(summary.name))
                    for table in tables
                ],
                cities=cities_df,
                count_once=self.deduplicate_profit,
                bounded_state=self.bounded_state,
                timeout=self.timeout,
            )
