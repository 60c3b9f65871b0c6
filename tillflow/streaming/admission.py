"""Count late facts and flag duplicates ahead of a windowed aggregation.

Seen ids are stored in a table rather than the state store, so streaming state holds only the open windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import time_bucket
from tillflow.operators.lookup import lookup_join
from tillflow.schemas import PROCESSED_TIME_SCHEMA
from tillflow.session import cached_on_disk
from tillflow.sources.compacting import IdRangeTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import BatchTable, write_and_commit_in_order
from tillflow.streaming.runner import start_foreach_batch


def lateness_table(lake: Lake, summary: str) -> BatchTable:
    """Return the per-batch metrics table: watermark, incoming and late row counts, and max event time so far (``newest``)."""
    columns = {
        "watermark": "timestamp",
        "incoming_rows": "bigint",
        "late_rows": "bigint",
        "newest": "timestamp",
    }
    return lake.table(
        BatchTable, f"gld.{summary}_late_rows", columns | PROCESSED_TIME_SCHEMA
    )


@dataclass(frozen=True)
class LateDataFilter:
    """Detects late facts using a per-batch watermark.

    The watermark is the maximum event time of all earlier batches, truncated to milliseconds, minus ``lateness``.
    """

    lake: Lake
    summary: str
    lateness: timedelta

    def start_tally(
        self, facts_df: DataFrame, window: timedelta | None = None
    ) -> StreamingQuery:
        """Count facts whose event time, or window end if ``window`` is given, is at or before the watermark."""
        metrics_table, comparison_time = lateness_table(self.lake, self.summary), F.col(
            "event_time"
        )
        if window:
            comparison_time = F.timestamp_seconds(
                (time_bucket(comparison_time, window) + 1) * int(window.total_seconds())
            )

        def count_late_rows(batch_df: DataFrame, batch_id: int) -> None:
            metrics_table.append(
                self._tally(batch_df, comparison_time, self._newest_before(batch_id)),
                batch_id,
            )

        return start_foreach_batch(
            facts_df.select("event_time").dropna(),
            self._checkpoint,
            count_late_rows,
            metrics_table.has,
        )

    def start_marking(
        self, facts_df: DataFrame, on_time_table: IdRangeTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Count late facts and append the rest to ``on_time_table``, flagging each id's first row with ``is_first``.

        Duplicates are kept because they also advance the watermark. A late fact's id is not recorded, so a later
        on-time fact with that id can still count as the first.
        """
        metrics_table = lateness_table(self.lake, self.summary)
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("event_time", *facts_df.columns)
        )

        def flag_first_occurrences(batch_df: DataFrame, batch_id: int) -> None:
            event_time = F.col("event_time")
            max_event_time = self._newest_before(batch_id)
            with cached_on_disk(batch_df):
                on_time_df = batch_df.filter(
                    F.isnull(max_event_time)
                    | (event_time > self._watermark(max_event_time))
                )
                seen_keys_df = (
                    on_time_table.earlier_rows(on_time_df, batch_id)
                    .filter("is_first")
                    .selectExpr(*keys, "true AS seen")
                )
                ranked_df = lookup_join(
                    on_time_df.withColumn("place", row_number), seen_keys_df, keys
                )
                outputs = {
                    on_time_table: ranked_df.withColumn(
                        "is_first", F.expr("place = 1 AND seen IS NULL")
                    ),
                    metrics_table: self._tally(batch_df, event_time, max_event_time),
                }
                write_and_commit_in_order(
                    self.lake.spark, outputs, batch_id, fills_cache=metrics_table
                )

        return start_foreach_batch(
            facts_df.dropna(subset="event_time"),
            self._checkpoint,
            flag_first_occurrences,
            metrics_table.has,
        )

    @property
    def _checkpoint(self) -> str:
        return self.lake.checkpoint(f"{self.summary}_admission")

    def _newest_before(self, batch_id: int) -> Column:
        previous_metrics_df = lateness_table(self.lake, self.summary).read_batch(
            batch_id - 1
        )
        micros = (
            previous_metrics_df.select(F.unix_micros("newest")).first()[0]
            if batch_id
            else None
        )
        return F.timestamp_micros(F.lit(micros).cast("bigint"))

    def _watermark(self, max_event_time: Column) -> Column:
        return F.date_trunc("millisecond", max_event_time) - F.lit(self.lateness)

    def _tally(
        self, batch_df: DataFrame, comparison_time: Column, max_event_time: Column
    ) -> DataFrame:
        metrics_df = batch_df.agg(
            self._watermark(max_event_time).alias("watermark"),
            F.count("*").alias("incoming_rows"),
            F.count_if(comparison_time <= self._watermark(max_event_time)).alias(
                "late_rows"
            ),
            F.greatest(F.max("event_time"), max_event_time).alias("newest"),
        )
        return self.lake.stamp(metrics_df)
