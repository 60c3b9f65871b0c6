"""Deduplicate sales across batches and restarts.

Spark's built-in streaming deduplication keeps an arbitrary duplicate within a batch, and shuffles all duplicates of a
key to one task. These jobs select each batch's first arrivals with a group limit and check them against ids stored in
a table, which also saves each scheduled run from reloading them into a state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import SALES, FactFeed
from tillflow.functions.dates import HOUR
from tillflow.operators.latest import earliest_per_key
from tillflow.operators.lookup import lookup_join
from tillflow.operators.validation import filter_valid_rows
from tillflow.sources.compacting import IdRangeTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import BatchTable, SnapshotTable, write_and_commit_in_order
from tillflow.streaming.runner import start_foreach_batch

_ARRIVAL_ORDER = ("ingestion_time", "event_id")


def first_arrivals_table(lake: Lake) -> IdRangeTable:
    return lake.id_table(
        IdRangeTable, "slv.sales_first_arrivals", SALES.payload, SALES.key
    )


def start_event_deduplication(lake: Lake, events_df: DataFrame) -> StreamingQuery:
    """Append the first valid event of each sale. The target table serves as the state, so there is no lateness limit."""
    return _start_insert_if_absent(
        lake,
        first_arrivals_table(lake),
        filter_valid_rows(events_df, SALES),
        _ARRIVAL_ORDER,
    )


def deduplicated_facts_table(lake: Lake, feed: FactFeed) -> IdRangeTable:
    return lake.id_table(
        IdRangeTable, f"slv.{feed.entity}_first_facts", feed.fields, feed.key
    )


def start_fact_deduplication(
    lake: Lake, feed: FactFeed, facts_df: DataFrame
) -> StreamingQuery:
    """Append one row per fact id, for downstream streams that must not treat a redelivery as a new fact."""
    return _start_insert_if_absent(
        lake,
        deduplicated_facts_table(lake, feed),
        facts_df,
        ["processed_time", *feed.fields],
    )


def ttl_deduplicated_sales_table(lake: Lake) -> BatchTable:
    return lake.table(BatchTable, "slv.sales_without_resends", SALES.payload)


def recent_ids_table(lake: Lake) -> SnapshotTable:
    """Return the state table of ids that are unexpired after each batch, versioned by batch id."""
    return lake.table(
        SnapshotTable,
        "slv.recent_sales_ids",
        {"sales_id": "bigint", "last_seen": "timestamp"},
    )


def start_ttl_deduplication(
    lake: Lake, events_df: DataFrame, ttl: timedelta = 2 * HOUR
) -> StreamingQuery:
    """Append each batch's first valid event per sale, unless that sale was seen less than ``ttl`` earlier.

    Age is measured by ``ingestion_time``. An id is evicted as soon as its age reaches ``ttl``, so the state is bounded
    to the ids of that period, and a duplicate that arrives later is emitted again.
    """
    table = ttl_deduplicated_sales_table(lake)
    state_table = recent_ids_table(lake)
    last_seen = F.col("last_seen")
    is_new_or_expired = last_seen.isNull() | (
        F.col("ingestion_time") >= last_seen + F.lit(ttl)
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(batch_id - 1)
        seen_df = state_df.unionByName(
            batch_df.selectExpr("sales_id", "ingestion_time AS last_seen")
        )
        expiry_cutoff = seen_df.agg(F.max(last_seen) - F.lit(ttl)).scalar()
        new_state_df = (
            seen_df.filter(last_seen > expiry_cutoff)
            .groupBy("sales_id")
            .agg(F.max(last_seen).alias("last_seen"))
        )
        deduplicated_df = (
            earliest_per_key(batch_df, ["sales_id"], _ARRIVAL_ORDER)
            .join(state_df, "sales_id", "left")
            .filter(is_new_or_expired)
        )
        write_and_commit_in_order(
            lake.spark, {state_table: new_state_df, table: deduplicated_df}, batch_id
        )

    checkpoint = lake.checkpoint("sales_without_resends")
    return start_foreach_batch(
        filter_valid_rows(events_df, SALES), checkpoint, deduplicate_batch, table.has
    )


def _start_insert_if_absent(
    lake: Lake, table: IdRangeTable, df: DataFrame, order: Sequence[str]
) -> StreamingQuery:
    def insert_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        seen_keys_df = table.earlier_rows(batch_df, batch_id).select(table.key)
        table.append(
            lookup_join(
                earliest_per_key(batch_df, [table.key], order),
                seen_keys_df,
                [table.key],
                "left_anti",
            ),
            batch_id,
        )

    return start_foreach_batch(
        df, lake.checkpoint(table.name.partition(".")[2]), insert_new_rows, table.has
    )
