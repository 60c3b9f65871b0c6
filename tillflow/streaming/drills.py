"""Fault injection for recovery drills, which verify that a failed job resumes correctly on the target storage."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillflow.feeds import FactFeed
from tillflow.sources.lake import Lake
from tillflow.sources.tables import BatchTable
from tillflow.streaming.refine import FeedRefiner
from tillflow.streaming.runner import await_queries

_INJECTED_FAILURE_MESSAGE = "Stopped on purpose for a recovery drill"


class _FailingTable(BatchTable):
    def publish(self, staging_dir: str, version: int) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


class _FailingFeedRefiner(FeedRefiner):
    @property
    def quarantine(self) -> BatchTable:
        table = super().quarantine
        return self.lake.table(_FailingTable, table.name, table.columns)


def inject_failure_after_facts(lake: Lake, feed: FactFeed, raw_df: DataFrame) -> None:
    """Run the refiner until the next batch's facts are committed, then fail the query before the batch completes."""
    try:
        await_queries(_FailingFeedRefiner(lake, feed).start(raw_df))
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    else:
        raise RuntimeError("The drill stopped nothing, because no batch was waiting")
