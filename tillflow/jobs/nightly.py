"""Tables recomputed from the full raw history, so that they include all late-arriving corrections."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillflow.clock import instant
from tillflow.feeds import EXPENSES, FACT_FEEDS, LOG_ORDER, SALES, FactFeed, Feed
from tillflow.jobs.finance import export_ledger, restate_days
from tillflow.jobs.producers import COUNTED_FEEDS, update_counters
from tillflow.jobs.quality import quarantine_messages
from tillflow.jobs.sketches import store_sketches
from tillflow.operators.messages import parse_payloads
from tillflow.operators.summaries import build_ledger
from tillflow.operators.validation import get_current_facts
from tillflow.schemas import LOG_POSITION_SCHEMA
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.streaming.ingest import raw_table


@dataclass(frozen=True)
class RawHistory:
    """The full contents of a lake's raw tables, as input for batch jobs and reports."""

    lake: Lake

    def messages(self, feed: Feed) -> DataFrame:
        """Return a feed's parsed messages with their log position and timestamp."""
        return parse_payloads(
            raw_table(self.lake, feed).read(),
            feed.fields,
            [*LOG_POSITION_SCHEMA, "msg_time"],
        )

    @cached_property
    def facts(self) -> dict[FactFeed, DataFrame]:
        """The latest version of each sale and expense, if that version is valid. Computed once, on first access."""
        return {
            feed: materialize(get_current_facts(self.messages(feed), feed, LOG_ORDER))
            for feed in FACT_FEEDS
        }

    def ledger(self) -> DataFrame:
        return build_ledger(
            self.facts[SALES], self.facts[EXPENSES], keep=["employee_id"]
        )


NIGHTLY_TABLES: dict[str, Callable[[Lake, RawHistory], object]] = {
    "brz.sales_invalid_messages": lambda lake, raw: quarantine_messages(
        lake, SALES, raw.messages(SALES)
    ),
    "brz.expenses_invalid_messages": lambda lake, raw: quarantine_messages(
        lake, EXPENSES, raw.messages(EXPENSES)
    ),
    "brz.id_counters": lambda lake, raw: update_counters(
        lake, {feed: raw.messages(feed) for feed in COUNTED_FEEDS}
    ),
    "gld.daily_sales_sketches": lambda lake, raw: store_sketches(
        lake, raw.facts[SALES]
    ),
    "gld.ledger": lambda lake, raw: export_ledger(lake, raw.ledger()),
    "gld.published_daily_profit": lambda lake, raw: restate_days(
        lake, raw.ledger(), instant(lake.as_of).date()
    ),
}


def rebuild_tables(lake: Lake, table_names: Collection[str] = NIGHTLY_TABLES) -> None:
    """Rebuild the given tables from the raw tables."""
    raw = RawHistory(lake)
    for name in table_names:
        NIGHTLY_TABLES[name](lake, raw)
