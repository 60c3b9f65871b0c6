"""Replay stored rows unchanged as streams, to backfill a streaming job or test it against archived data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.clock import instant
from tillflow.feeds import Feed
from tillflow.session import run_in_parallel
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SMALL_ROW_GROUP_OPTIONS, BatchTable
from tillflow.sources.topics import Subscriber

Cutoffs = Sequence[datetime | str]


def split_by_arrival(df: DataFrame, time_column: str, cuts: Cutoffs) -> list[DataFrame]:
    """Split ``df`` into time ranges before, between and after the ascending ``cuts``. ``time_column`` must be non-null."""
    lower_bounds = [
        F.lit(True),
        *[F.col(time_column) >= instant(cutoff) for cutoff in cuts],
    ]
    upper_bounds = [
        *[F.col(time_column) < instant(cutoff) for cutoff in cuts],
        F.lit(True),
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def append_incrementally(
    spark: SparkSession, batches: Mapping[BatchTable, Sequence[DataFrame]]
) -> Iterator[list[DataFrame]]:
    """Append the next batch to each table on every iteration, and yield the tables as streams.

    All batches are staged in parallel up front, then committed one at a time. A job that processes all available
    data on every iteration sees each batch as one micro-batch, even if it is empty.
    """
    steps = list(zip(*batches.values()))
    staging_dirs = iter(
        run_in_parallel(
            spark,
            [
                partial(table.draft, df)
                for step in steps
                for table, df in zip(batches, step)
            ],
        )
    )
    for _ in steps:
        for table in batches:
            table.publish(next(staging_dirs), table.next_number())
        yield [table.stream() for table in batches]


def replay_as_streams(lake: Lake, **inputs: DataFrame) -> list[DataFrame]:
    """Append each input to a replay table named after it, and return the tables as streams in argument order."""
    return next(
        append_incrementally(
            lake.spark,
            {_replay_input_table(lake, name, df): [df] for name, df in inputs.items()},
        )
    )


def replay_incrementally(
    lake: Lake, time_column: str, cuts: Cutoffs, **inputs: DataFrame
) -> Iterator[list[DataFrame]]:
    """Like ``replay_as_streams``, but append one arrival-time range to the streams per iteration."""
    batches = {
        _replay_input_table(lake, name, df): split_by_arrival(df, time_column, cuts)
        for name, df in inputs.items()
    }
    return append_incrementally(lake.spark, batches)


def replay_topics(
    lake: Lake, raw_by_feed: Mapping[Feed, DataFrame], cuts: Cutoffs, others: Subscriber
) -> Iterator[Subscriber]:
    """Yield subscribers that replay raw messages, one time range per iteration. Other feeds fall back to ``others``."""
    for streams in replay_incrementally(
        lake, "msg_time", cuts, **{feed.entity: df for feed, df in raw_by_feed.items()}
    ):
        yield _ReplayedTopics(dict(zip(raw_by_feed, streams)), others)


def _replay_input_table(lake: Lake, name: str, df: DataFrame) -> BatchTable:
    return lake.table(
        BatchTable, f"replay.{name}", dict(df.dtypes), options=SMALL_ROW_GROUP_OPTIONS
    )


@dataclass(frozen=True)
class _ReplayedTopics:
    streams: Mapping[Feed, DataFrame]
    others: Subscriber

    def subscribe(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        return (
            self.streams[feed]
            if feed in self.streams
            else self.others.subscribe(spark, feed, env)
        )
