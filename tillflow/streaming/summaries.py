"""Streaming aggregations that append each event-time window once, after the watermark finalizes it.

A window is final once the maximum event time passes the window's end by the allowed lateness. Facts that arrive
after that remain in the fact tables and are picked up by the batch reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EXPENSES, FACT_FEEDS, SALES, FactFeed
from tillflow.functions.dates import DAY, HOUR, format_duration
from tillflow.operators.summaries import (
    expense_summary,
    order_aggregates,
    aggregate_by_window,
    profit_summary,
    sales_summary,
    build_ledger,
    with_city,
)
from tillflow.schemas import PROFIT_SCHEMA, ColumnTypes
from tillflow.sources.compacting import IdRangeTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import BatchTable, StreamSinkTable
from tillflow.streaming.admission import LateDataFilter, lateness_table
from tillflow.streaming.runner import DEFAULT_TIMEOUT, await_queries
from tillflow.streaming.watermarks import in_real_time, with_watermark

_WINDOW_SCHEMA = {
    "date": "date",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
_REGION_CITY_SCHEMA = {"region_id": "bigint", "city": "string"}
_LEDGER_SCHEMA = {
    "kind": "string",
    "fact_id": "bigint",
    "region_id": "bigint",
    "event_time": "timestamp",
    "sales_amount": "bigint",
    "expense_amount": "bigint",
}


@dataclass(frozen=True, eq=False)
class WindowedSummary:
    """A summary table definition: its source ``feeds``, aggregation, output ``measures`` and allowed ``lateness``.

    ``counts_once`` enables deduplication by id across batches. ``tallies`` enables late-data metrics even when
    deduplication is disabled.
    """

    name: str
    feeds: tuple[FactFeed, ...]
    aggregate: Callable[[DataFrame, timedelta], DataFrame]
    measures: ColumnTypes
    width: timedelta = HOUR
    lateness: timedelta = 2 * HOUR
    counts_once: bool = False
    tallies: bool = False

    def table(self, lake: Lake) -> StreamSinkTable:
        return lake.table(
            StreamSinkTable,
            f"gld.{self.name}",
            _WINDOW_SCHEMA | _REGION_CITY_SCHEMA | self.measures,
        )

    def lateness_table(self, lake: Lake) -> BatchTable:
        return lateness_table(lake, self.name)

    def admitted_table(self, lake: Lake) -> IdRangeTable:
        """Return the table of on-time facts, which also serves as the deduplication state."""
        schema = self._input_columns | {"is_first": "boolean"}
        return lake.id_table(
            IdRangeTable, f"slv.{self.name}_admitted", schema, self._keys[-1]
        )

    def update(
        self,
        lake: Lake,
        *streams: DataFrame,
        cities: DataFrame | None = None,
        count_once: bool = False,
        bounded_state: bool = False,
        timeout: timedelta = DEFAULT_TIMEOUT,
    ) -> None:
        """Process the available facts from one stream per feed and append the finalized windows.

        All feeds share one watermark, so the fastest feed advances it. If ``cities`` is given, unknown regions are
        dropped; otherwise ``city`` is null. ``count_once`` enables deduplication by id for any summary. With
        ``bounded_state``, ids are kept in the state store instead of a table and evicted once they are older than
        the allowed lateness.
        """
        facts = (build_ledger(*streams) if len(self.feeds) > 1 else streams[0]).select(
            *self._input_columns
        )
        late_filter = LateDataFilter(lake, self.name, self.lateness)
        if not (count_once or self.counts_once):
            start_fns = [partial(self.start, lake, facts, cities)]
            start_fns += (
                [partial(late_filter.start_tally, facts, self.width)]
                if self.tallies
                else []
            )
            await_queries((start_fn() for start_fn in start_fns), timeout)
        elif bounded_state:
            await_queries(late_filter.start_tally(facts), timeout)
            deduplicated = with_watermark(
                facts, self.lateness
            ).dropDuplicatesWithinWatermark(self._keys)
            await_queries(self._start(lake, deduplicated, cities), timeout)
        else:
            await_queries(
                late_filter.start_marking(facts, self.admitted_table(lake), self._keys),
                timeout,
            )
            with self.admitted_table(lake).unread_by(self.name) as on_time_facts:
                # Referencing event_time prevents predicate pushdown past the watermark, which duplicates must advance.
                deduplicated = with_watermark(on_time_facts, self.lateness).filter(
                    "is_first OR event_time IS NULL"
                )
                await_queries(self._start(lake, deduplicated, cities), timeout)

    def start(
        self, lake: Lake, facts: DataFrame, cities: DataFrame | None = None
    ) -> StreamingQuery:
        """Start appending the finalized windows of ``facts``, without deduplication or late-data metrics."""
        return self._start(lake, with_watermark(facts, self.lateness), cities)

    def _start(
        self, lake: Lake, facts: DataFrame, cities: DataFrame | None
    ) -> StreamingQuery:
        windows = in_real_time(
            self.aggregate(facts, self.width), "window_start", "window_end"
        )
        windows = windows.withColumn("date", F.to_date("window_start"))
        enriched = (
            windows.selectExpr("*", "string(NULL) AS city")
            if cities is None
            else with_city(windows, cities)
        )
        return self.table(lake).start_appending(enriched, lake.checkpoint(self.name))

    @property
    def _keys(self) -> list[str]:
        return ["kind", "fact_id"] if len(self.feeds) > 1 else [self.feeds[0].key]

    @property
    def _input_columns(self) -> ColumnTypes:
        schema = _LEDGER_SCHEMA if len(self.feeds) > 1 else self.feeds[0].fields
        return {
            name: dtype
            for name, dtype in schema.items()
            if name not in ("employee_id", "expense_type")
        }


def _aggregate_sliding_orders(sales: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate orders over sliding windows, pre-aggregating by hour to avoid copying each sale into many windows."""
    hourly = sales.groupBy(
        F.window("event_time", format_duration(HOUR)), "region_id"
    ).agg(*order_aggregates())
    hourly = hourly.withColumn("event_time", F.window_time("window")).drop("window")
    sums = [F.sum(name).alias(name) for name in ("total_orders", "total_revenue")]
    return aggregate_by_window(hourly, sums, width, slide=HOUR).withColumn(
        "aov", F.expr("total_revenue / total_orders")
    )


HOURLY_SALES = WindowedSummary(
    "hourly_sales",
    (SALES,),
    sales_summary,
    {
        "total_orders": "bigint",
        "uniq_prods_sold": "bigint",
        "total_units_sold": "bigint",
        "total_revenue": "bigint",
        "aov": "double",
        "avg_uts_per_order": "double",
    },
    counts_once=True,
)
HOURLY_EXPENSES = WindowedSummary(
    "hourly_expenses",
    (EXPENSES,),
    expense_summary,
    {
        "total_expenses": "bigint",
        "total_spend": "bigint",
        "avg_expense_per_event": "double",
    },
    counts_once=True,
)
HOURLY_PROFIT = WindowedSummary(
    "hourly_profit", FACT_FEEDS, profit_summary, PROFIT_SCHEMA, tallies=True
)
DAILY_PROFIT = WindowedSummary(
    "daily_profit",
    FACT_FEEDS,
    profit_summary,
    PROFIT_SCHEMA,
    width=DAY,
    lateness=12 * HOUR,
)
SLIDING_REVENUE = WindowedSummary(
    "sliding_revenue",
    (SALES,),
    _aggregate_sliding_orders,
    {"total_orders": "bigint", "total_revenue": "bigint", "aov": "double"},
    width=DAY,
)

HOURLY_SUMMARIES = (HOURLY_SALES, HOURLY_EXPENSES, HOURLY_PROFIT)
TUMBLING_SUMMARIES = (*HOURLY_SUMMARIES, DAILY_PROFIT)
