"""Tests for windowed summaries across runs: window finalization, late data and deduplication."""

from __future__ import annotations

from datetime import date

import pytest

from tests.rows import (
    events,
    expense,
    delete_last_commit,
    make_region_event,
    sale,
    stream,
    values,
)
from tillflow.feeds import EVENT_ORDER, EXPENSES, REGIONS, SALES
from tillflow.operators.summaries import conform_regions, get_current_cities
from tillflow.streaming import sellers
from tillflow.streaming.runner import await_queries
from tillflow.streaming.summaries import (
    DAILY_PROFIT,
    HOURLY_EXPENSES,
    HOURLY_PROFIT,
    HOURLY_SALES,
    SLIDING_REVENUE,
)

# After the first run the watermark is 11:30. Sale 4 is then late for a closed window, sale 5 is late for an open
# window, and sale 3 is a duplicate.
RUNS = (
    [sale(1, "10:10"), sale(2, "11:10"), sale(3, "13:30"), sale(8, None)],
    [sale(4, "10:20"), sale(5, "11:20"), sale(3, "13:30"), sale(6, "14:00")],
    [sale(7, "20:00")],
)
OLD_TIMES = ("1969-12-30", "1970-01-01", "10:00")


@pytest.mark.parametrize("bounded_state", [False, True])
def test_hourly_sales_drops_late_and_duplicate_sales(lake, bounded_state):
    for sales in RUNS:
        HOURLY_SALES.update(
            lake, stream(lake, SALES, *sales), bounded_state=bounded_state
        )

    hourly_df = HOURLY_SALES.table(lake).read()
    assert values(hourly_df, "hour(window_start)", "total_orders") == [
        (10, 1),
        (11, 1),
        (13, 1),
        (14, 1),
    ]
    assert [
        late
        for _, late in values(
            HOURLY_SALES.lateness_table(lake).read(), "batch_id", "late_rows"
        )
    ] == [0, 2, 0]


@pytest.mark.parametrize(
    ("deduplicate", "revenue"),
    [(False, [100, 200, 200, 100]), (True, [100, 100, 100, 100])],
)
def test_hourly_profit_counts_late_and_duplicate_sales_in_open_windows_unless_deduplicated(
    lake, deduplicate, revenue
):
    for sales in RUNS:
        fact_streams = stream(lake, SALES, *sales), stream(lake, EXPENSES)
        HOURLY_PROFIT.update(lake, *fact_streams, count_once=deduplicate)
    hourly_df = HOURLY_PROFIT.table(lake).read()
    assert values(hourly_df, "hour(window_start)", "total_revenue") == list(
        zip([10, 11, 13, 14], revenue)
    )


def test_batch_replay_does_not_duplicate_windows(lake):
    def run_update(*expenses):
        HOURLY_EXPENSES.update(lake, stream(lake, EXPENSES, *expenses))

    run_update(expense(1, "09:00"), expense(2, "12:00", 30))
    delete_last_commit(lake, HOURLY_EXPENSES.name)
    delete_last_commit(lake, f"{HOURLY_EXPENSES.name}_admission")
    run_update(expense(2, "12:01", 99), expense(3, "12:30", 5), expense(4, "15:00"))
    hourly_df = HOURLY_EXPENSES.table(lake).read()
    assert values(hourly_df, "hour(window_start)", *HOURLY_EXPENSES.measures) == [
        (9, 1, 10, 10.0),
        (12, 2, 35, 17.5),
    ]


def test_daily_window_closes_when_either_feed_is_twelve_hours_past_window_end(lake):
    regions_df = events(
        lake.spark,
        REGIONS,
        make_region_event(1, "oakton"),
        make_region_event(1, "oakton"),
        make_region_event(2, "OAKTON"),
    )
    cities_df = get_current_cities(conform_regions(regions_df), EVENT_ORDER)

    def run_update(sales, expenses):
        fact_streams = stream(lake, SALES, *sales), stream(lake, EXPENSES, *expenses)
        DAILY_PROFIT.update(lake, *fact_streams, cities=cities_df)
        return values(
            DAILY_PROFIT.table(lake).read(), "region_id", "city", *DAILY_PROFIT.measures
        )

    sales = [sale(1), sale(2, region_id=99), sale(3, "2026-01-06 11:59:59.999999")]
    assert run_update(sales, [expense(1), expense(2, region_id=2)]) == []
    assert run_update([], [expense(3, "2026-01-06 12:00", region_id=99)]) == [
        (1, "Oakton", 100, 10, 90, 90.0),
        (2, "Oakton", 0, 10, -10, 0.0),
    ]


def test_sale_is_counted_in_24_sliding_windows_across_runs(lake):
    for sales in ([sale(1, "10:30"), sale(2, "13:00", 50)], [sale(3, "2026-01-09")]):
        SLIDING_REVENUE.update(lake, stream(lake, SALES, *sales))
    windows = values(SLIDING_REVENUE.table(lake).read(), "window_end", "total_revenue")
    assert [revenue for _, revenue in windows] == [100] * 3 + [150] * 21 + [50] * 3


def test_duplicate_advances_watermark_and_id_dropped_as_late_is_counted_on_resend(lake):
    for sales in (
        [sale(1, "10:00"), sale(2, "13:00")],
        [sale(3, "09:00")],
        [sale(3, "13:10"), sale(1, "16:00")],
    ):
        HOURLY_SALES.update(lake, stream(lake, SALES, *sales))
    assert values(
        HOURLY_SALES.table(lake).read(), "hour(window_start)", "total_orders"
    ) == [(10, 1), (13, 2)]


def test_state_store_holds_only_open_windows(lake):
    HOURLY_SALES.update(
        lake,
        stream(
            lake,
            SALES,
            *[sale(sale_id, f"{sale_id % 20:02}:00") for sale_id in range(200)],
        ),
    )
    checkpoint = lake.checkpoint(HOURLY_SALES.name)
    assert values(
        lake.spark.read.format("state-metadata").load(checkpoint), "operatorName"
    ) == ["stateStoreSave"]
    assert lake.spark.read.format("statestore").load(checkpoint).count() == 3


@pytest.mark.parametrize(
    "summary",
    [HOURLY_SALES, HOURLY_EXPENSES, HOURLY_PROFIT, DAILY_PROFIT, SLIDING_REVENUE],
)
def test_aggregates_facts_at_and_before_epoch(lake, summary):
    factories = {SALES: sale, EXPENSES: expense}
    summary.update(
        lake,
        *[
            stream(lake, feed, *map(factories[feed], range(3), OLD_TIMES))
            for feed in summary.feeds
        ],
    )
    midnight_windows_df = summary.table(lake).read().filter("hour(window_start) = 0")
    assert values(midnight_windows_df, "date", "unix_seconds(window_start)") == [
        (date(1969, 12, 30), -172_800),
        (date(1970, 1, 1), 0),
    ]


def test_sessionizes_sales_at_and_before_epoch(lake):
    await_queries(
        sellers.start_sessions(
            lake, stream(lake, SALES, *map(sale, range(3), OLD_TIMES))
        )
    )
    assert values(sellers.session_table(lake).read(), "unix_seconds(first_time)") == [
        -172_800,
        0,
    ]
