"""Backfill the fact tables from an archive in daily batches, compact them and report their file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.feeds import EVENT_ORDER, FactFeed
from tillflow.operators.latest import latest_per_key
from tillflow.operators.validation import with_normalized_labels
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.streaming.refine import fact_rows, fact_table


def backfill_facts(lake: Lake, feed: FactFeed, events_df: DataFrame) -> None:
    """Initialize the fact table with one batch per ingestion date, as daily runs would have written it.

    The number of batches is bounded by the number of calendar days, regardless of data volume.
    """
    ingestion_day = F.unix_date(F.to_date("ingestion_time"))
    days = sorted(
        day for (day,) in events_df.select(ingestion_day).distinct().collect()
    )
    batched_df = events_df.withColumn(
        "batch_id", F.array_position(F.lit(days).cast("array<int>"), ingestion_day) - 1
    )
    latest_df = latest_per_key(batched_df, ["batch_id", feed.key], EVENT_ORDER)
    fact_table(lake, feed).backfill(
        fact_rows(lake, feed, with_normalized_labels(latest_df, feed)), len(days)
    )


def compact_facts(lake: Lake, feed: FactFeed) -> DataFrame:
    """Compact a fact table and return the row count, total amount and file counts before and after for each date."""
    table = fact_table(lake, feed)

    def get_file_stats(phase: str) -> DataFrame:
        by_file = (
            table.read_partitions()
            .withColumn("file", F.input_file_name())
            .groupBy("event_date", "file")
        )
        return by_file.agg(
            F.lit(phase).alias("moment"),
            F.count("*").alias("facts"),
            F.sum(feed.amount).alias("amount"),
        )

    before_df = materialize(get_file_stats("before"))
    table.compact()
    return (
        before_df.unionByName(get_file_stats("after"))
        .groupBy("event_date")
        .agg(
            F.expr("sum(facts) FILTER (WHERE moment = 'after') AS fact_rows"),
            F.expr("sum(amount) FILTER (WHERE moment = 'after') AS total_amount"),
            F.expr("count_if(moment = 'before') AS files_before"),
            F.expr("count_if(moment = 'after') AS files_after"),
        )
    )
