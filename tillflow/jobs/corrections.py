"""Merge corrections into a fact table with one row per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import LOG_ORDER, SALES
from tillflow.operators.lookup import lookup_join
from tillflow.operators.messages import parse_payloads
from tillflow.operators.validation import is_invalid, get_latest_events
from tillflow.schemas import LOG_POSITION_SCHEMA
from tillflow.session import materialize
from tillflow.sources.compacting import UpsertTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import MergeTable, empty_dataframe
from tillflow.streaming.runner import start_foreach_batch

_ACTIVE_ACTIONS = ["kept", "inserted", "updated"]


def current_sales_table(lake: Lake) -> MergeTable:
    """Return the current sales table. ``merge_action`` is 'kept' (from the initial load), 'inserted' or 'updated'."""
    schema = SALES.fields | {"merge_action": "string", "event_date": "date"}
    return lake.table(MergeTable, "slv.current_sales", schema, "event_date")


def sale_state_table(lake: Lake) -> UpsertTable:
    """Return the state table, which holds the last message applied to each sale.

    A merge uses it to find a sale's date partition without scanning the others. A deleted sale remains as a 'voided'
    or 'invalid' tombstone so that a resend of the original cannot restore it. ``replaces`` indicates whether the
    message superseded a row in the current sales table, and ``replaced_date`` is that row's partition.
    """
    schema = SALES.fields | {
        "merge_action": "string",
        "replaces": "boolean",
        "replaced_date": "date",
    }
    return lake.id_table(UpsertTable, "slv.sale_states", schema, SALES.key)


def initialize_current_sales(lake: Lake, sales_df: DataFrame) -> None:
    """Write the table's first version from facts with unique ids."""
    initial_df = sales_df.withColumns(
        {"merge_action": F.lit("kept"), "event_date": F.to_date("event_time")}
    )
    current_sales_table(lake).replace_partitions([], initial_df, 0)


def merge_corrections(lake: Lake, messages_df: DataFrame) -> None:
    """Apply the latest parsed message for each sale, unless it is older than the last one applied.

    A valid message upserts its sale, moving it to another date partition if needed, and an invalid one deletes it.
    After a void (an amount of 0), only a strictly later message applies. Only the affected partitions are read and
    rewritten. They are committed atomically, and an interrupted merge is completed by the next one.
    """
    state_table = sale_state_table(lake)
    _sync_sales_and_state(lake)
    batch_id = state_table.next_number()
    source_df = materialize(
        get_latest_events(messages_df, SALES, LOG_ORDER).select(*SALES.fields)
    )
    state_df = state_table.earlier_rows(source_df, batch_id).selectExpr(
        "sales_id", "event_time AS since", "merge_action AS state"
    )
    has_active_row = F.col("state").isin(_ACTIVE_ACTIONS).eqNullSafe(True)
    merge_action = (
        F.when(F.col("sales_amount") == 0, "voided")
        .when(is_invalid(SALES), "invalid")
        .when(has_active_row, "updated")
        .otherwise("inserted")
    )
    is_newer = "state IS NULL OR struct(event_time) > struct(since AS event_time)"
    wins_tie = "event_time <=> since AND state != 'voided'"
    changes_df = lookup_join(source_df, state_df, ["sales_id"]).filter(
        f"{is_newer} OR {wins_tie}"
    )
    merge_columns = {
        "merge_action": merge_action,
        "replaces": has_active_row,
        "replaced_date": F.to_date("since"),
    }
    state_table.append(changes_df.withColumns(merge_columns), batch_id)
    _sync_sales_and_state(lake)


def start_corrections(lake: Lake, raw_df: DataFrame) -> StreamingQuery:
    """Start a query that merges each batch of raw sales messages. A replayed batch is merged again but changes no sale."""
    messages_df = parse_payloads(raw_df, SALES.fields, LOG_POSITION_SCHEMA)
    return start_foreach_batch(
        messages_df,
        lake.checkpoint("current_sales"),
        lambda batch_df, _: merge_corrections(lake, batch_df),
    )


def _sync_sales_and_state(lake: Lake) -> None:
    """Seed the state table from the initial load, then apply each pending state batch as a new sales table version."""
    sales_table = current_sales_table(lake)
    state_table = sale_state_table(lake)
    if sales_table.has(0) and not state_table.has(0):
        initial_df = sales_table.read().select("sales_id", "event_time", "merge_action")
        state_table.append(
            initial_df.unionByName(
                empty_dataframe(lake.spark, state_table.columns),
                allowMissingColumns=True,
            ),
            0,
        )
    for version in range(sales_table.next_number(), state_table.next_number()):
        changes_df = state_table.read_batch(version)
        deletes_df = changes_df.filter("replaces").selectExpr(
            "sales_id", "replaced_date AS event_date"
        )
        upserts_df = changes_df.filter(
            F.col("merge_action").isin(_ACTIVE_ACTIONS)
        ).withColumn("event_date", F.to_date("event_time"))
        affected_dates = sales_table.partitions_of(
            deletes_df.unionByName(upserts_df.select(*deletes_df.columns))
        )
        unchanged_df = lookup_join(
            sales_table.read(affected_dates),
            deletes_df.select("sales_id"),
            ["sales_id"],
            "left_anti",
        )
        sales_table.replace_partitions(
            affected_dates,
            unchanged_df.unionByName(upserts_df.select(*sales_table.columns)),
            version,
        )
