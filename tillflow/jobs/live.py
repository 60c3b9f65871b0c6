"""Optional tables updated incrementally from the hourly job's output, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EMPLOYEES, EXPENSES, FACT_FEEDS, SALES, FactFeed, Feed
from tillflow.jobs.corrections import start_corrections
from tillflow.operators.messages import parse_payloads
from tillflow.sources.lake import Lake
from tillflow.streaming.dedup import (
    deduplicated_facts_table,
    start_event_deduplication,
    start_fact_deduplication,
    start_ttl_deduplication,
)
from tillflow.streaming.employees import start_staff_upsert
from tillflow.streaming.ingest import raw_table
from tillflow.streaming.refine import fact_table
from tillflow.streaming.runner import DEFAULT_TIMEOUT, await_queries
from tillflow.streaming.sellers import start_commission_matching, start_sessions
from tillflow.streaming.summaries import SLIDING_REVENUE
from tillflow.streaming.totals import start_quality_alerts, start_weekly_profit

_MESSAGE_STREAM_JOBS: dict[str, Callable[[Lake], StreamingQuery]] = {
    "slv.current_employees": lambda lake: start_staff_upsert(
        lake, _read_raw_stream(lake, EMPLOYEES)
    ),
    "slv.current_sales": lambda lake: start_corrections(
        lake, _read_raw_stream(lake, SALES)
    ),
    "slv.sales_first_arrivals": lambda lake: start_event_deduplication(
        lake, _read_event_stream(lake, SALES)
    ),
    "slv.sales_without_resends": lambda lake: start_ttl_deduplication(
        lake, _read_event_stream(lake, SALES)
    ),
    "gld.quality_alerts": lambda lake: start_quality_alerts(
        lake, {feed: _read_raw_stream(lake, feed) for feed in FACT_FEEDS}
    ),
    "gld.weekly_profit": lambda lake: start_weekly_profit(
        lake, _read_event_stream(lake, SALES), _read_event_stream(lake, EXPENSES)
    ),
}
# Resent ids appear as duplicates in the fact tables, so these jobs read only the first fact per id.
_FIRST_FACT_STREAM_JOBS: dict[
    str, tuple[Callable[..., StreamingQuery], tuple[FactFeed, ...]]
] = {
    "gld.commission_matches": (start_commission_matching, FACT_FEEDS),
    "gld.seller_sessions": (start_sessions, (SALES,)),
    "gld.sliding_revenue": (SLIDING_REVENUE.start, (SALES,)),
}

LIVE_TABLES = (*_MESSAGE_STREAM_JOBS, *_FIRST_FACT_STREAM_JOBS)


def update_live_tables(
    lake: Lake,
    table_names: Collection[str] = LIVE_TABLES,
    timeout: timedelta = DEFAULT_TIMEOUT,
) -> None:
    """Update the given tables concurrently. Raises if a query fails or times out."""
    fact_jobs = {
        name: _FIRST_FACT_STREAM_JOBS[name]
        for name in table_names
        if name not in _MESSAGE_STREAM_JOBS
    }
    _update_first_facts(
        lake, {feed for _, feeds in fact_jobs.values() for feed in feeds}, timeout
    )
    with ExitStack() as stack:
        start_fns = [
            partial(_MESSAGE_STREAM_JOBS[name], lake)
            for name in table_names
            if name in _MESSAGE_STREAM_JOBS
        ]
        for name, (start_fn, feeds) in fact_jobs.items():
            readers = [
                deduplicated_facts_table(lake, feed).unread_by(name.partition(".")[2])
                for feed in feeds
            ]
            start_fns.append(
                partial(start_fn, lake, *map(stack.enter_context, readers))
            )
        await_queries((start_fn() for start_fn in start_fns), timeout)


def _update_first_facts(
    lake: Lake, feeds: Collection[FactFeed], timeout: timedelta
) -> None:
    with ExitStack() as stack:
        readers = {
            feed: fact_table(lake, feed).unread_by(f"{feed.entity}_first_facts")
            for feed in feeds
        }
        await_queries(
            (
                start_fact_deduplication(lake, feed, stack.enter_context(readers[feed]))
                for feed in feeds
            ),
            timeout,
        )


def _read_raw_stream(lake: Lake, feed: Feed) -> DataFrame:
    return raw_table(lake, feed).stream()


def _read_event_stream(lake: Lake, feed: Feed) -> DataFrame:
    return parse_payloads(_read_raw_stream(lake, feed), feed.payload)
