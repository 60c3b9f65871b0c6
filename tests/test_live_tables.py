"""Tests for state persisted across runs by streaming deduplication, sessions, commission matching and totals."""

from __future__ import annotations

import itertools
from datetime import date, timedelta

import pytest

from tests.compare import assert_tables_equal, to_sorted_rows, run_sql, select
from tests.rows import (
    append_to_stream,
    parse_utc,
    expense,
    delete_last_commit,
    create_raw_messages_df,
    sale,
    stream,
    values,
)
from tillflow.feeds import EXPENSES, SALES
from tillflow.plans import equivalent_sql
from tillflow.plans.streams import stream_dedup_bounded
from tillflow.sources.dataset import Dataset
from tillflow.sources.replay import replay_incrementally
from tillflow.streaming import dedup, sellers, totals
from tillflow.streaming.runner import await_queries


def test_deduplication_keeps_first_valid_arrival_per_sale(lake):
    first_batch = [sale(1, "10:05", 2), sale(1, "10:00", 1), sale(2, "09:00", 0)]
    await_queries(
        dedup.start_event_deduplication(lake, stream(lake, SALES, *first_batch))
    )
    delete_last_commit(lake, "sales_first_arrivals")
    await_queries(
        dedup.start_event_deduplication(
            lake,
            stream(lake, SALES, sale(1, "2027-01-01", 3), sale(2, "2027-01-01", 4)),
        )
    )
    assert values(
        dedup.first_arrivals_table(lake).read(), "sales_id", "sales_amount"
    ) == [(1, 1), (2, 4)]


def test_ttl_deduplication_expires_ids_after_two_hours(lake):
    await_queries(
        dedup.start_ttl_deduplication(
            lake,
            stream(lake, SALES, sale(1, "07:00"), sale(2, "09:00"), sale(3, "10:00")),
        )
    )
    assert values(dedup.recent_ids_table(lake).read(), "sales_id") == [2, 3]

    delete_last_commit(lake, "sales_without_resends")
    await_queries(
        dedup.start_ttl_deduplication(
            lake,
            stream(lake, SALES, sale(1, "10:30"), sale(2, "10:59"), sale(4, "12:30")),
        )
    )
    assert values(dedup.ttl_deduplicated_sales_table(lake).read(), "sales_id") == [
        1,
        1,
        2,
        3,
        4,
    ]
    assert values(dedup.recent_ids_table(lake).read(), "sales_id") == [2, 4]


@pytest.mark.parametrize("folder", ["medium", "odd"], indirect=True)
def test_ttl_deduplication_keeps_first_arrivals_and_drops_duplicates_within_ttl(
    spark, folder
):
    deduplicated_df = stream_dedup_bounded(
        spark, folder, cuts=["2025-10-01 14:30", "2025-11-01"]
    )
    rows = to_sorted_rows(deduplicated_df)
    assert set(
        to_sorted_rows(run_sql(folder, equivalent_sql("stream_dedup_sales")))
    ) <= set(rows)
    is_valid = "sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0"
    assert set(rows) <= set(select(folder, f"SELECT * FROM sale_rows WHERE {is_valid}"))
    for (first_id, first_time), (second_id, second_time) in itertools.pairwise(
        values(deduplicated_df, "sales_id", "ingestion_time")
    ):
        assert first_id != second_id or second_time - first_time >= timedelta(hours=2)


def test_session_stays_open_across_runs_until_gap_is_exceeded(lake):
    for sales in (
        [sale(1, "10:00"), sale(2, "11:00")],
        [sale(3, "10:30"), sale(4, "11:30:01"), sale(5, "14:00")],
    ):
        await_queries(sellers.start_sessions(lake, stream(lake, SALES, *sales)))
    sessions = sellers.session_table(lake).read()
    assert values(sessions, "hour(first_time)", "hour(last_time)", "total_orders") == [
        (10, 11, 3)
    ]


def test_commission_join_buffers_both_sides_while_a_match_is_possible(lake):
    def run_matching(sales, commissions):
        expenses = [
            expense(expense_id, event_time, expense_type=" COMMISSION")
            for expense_id, event_time in commissions
        ]
        await_queries(
            sellers.start_commission_matching(
                lake, stream(lake, SALES, *sales), stream(lake, EXPENSES, *expenses)
            )
        )

    run_matching(
        [sale(1, "07:59"), sale(2, "08:00"), sale(3, "12:00", employee_id=2)],
        [(11, "09:59"), (12, "10:00")],
    )
    assert values(sellers.pending_matches_table(lake).read().dropna(), "fact_id") == [
        1,
        2,
        3,
        12,
    ]

    delete_last_commit(lake, "commission_matches")
    run_matching([sale(4, "10:00")], [(13, "10:00")])
    matches = values(sellers.commission_table(lake).read(), "expense_id", "sales_id")
    assert matches == [(11, 1), (11, 2), (12, 2), (12, 4), (13, 2), (13, 4)]


def test_commission_join_evicts_sale_once_lagging_expense_feed_catches_up(lake):
    def run_matching(sales, expenses):
        await_queries(
            sellers.start_commission_matching(
                lake, stream(lake, SALES, *sales), stream(lake, EXPENSES, *expenses)
            )
        )
        return values(sellers.pending_matches_table(lake).read().dropna(), "fact_id")

    assert run_matching(
        [sale(1, "08:00"), sale(2, "20:00")], [expense(10, "07:00")]
    ) == [1, 2]
    assert run_matching(
        [], [expense(11, "09:00", expense_type="Commission"), expense(12, "12:00")]
    ) == [1, 2]
    assert run_matching([], [expense(13, "12:00:01")]) == [2]
    assert values(sellers.commission_table(lake).read(), "expense_id", "sales_id") == [
        (11, 1)
    ]


def test_commission_matches_are_independent_of_batch_boundaries_without_late_data(
    lake, odd
):
    facts = {
        feed.entity: Dataset(lake.spark, odd).facts(feed) for feed in (SALES, EXPENSES)
    }
    for sales, expenses in replay_incrementally(
        lake, "event_time", ["2025-10-01", "2025-11-01", "2025-11-15"], **facts
    ):
        await_queries(sellers.start_commission_matching(lake, sales, expenses))
    expected = run_sql(odd, equivalent_sql("stream_commission_match"))
    assert_tables_equal(
        sellers.commission_table(lake).read().drop("batch_id"), expected
    )


def test_corrections_reassign_and_retract_weekly_profit(lake):
    table = totals.weekly_profit_table(lake)

    def run_weekly_profit(sales, expenses):
        await_queries(
            totals.start_weekly_profit(
                lake, stream(lake, SALES, *sales), stream(lake, EXPENSES, *expenses)
            )
        )

    run_weekly_profit(
        [sale(1, "2025-12-01"), sale(2, "2025-12-08"), sale(3, "2025-12-15")],
        [expense(2, "2025-12-08", region_id=2)],
    )
    original_files = table.read(["2025-12-01"]).inputFiles()
    delete_last_commit(lake, "weekly_profit")
    stale_sale = sale(1, "2025-11-30", 7, ingestion_time=parse_utc("2026-01-01"))
    run_weekly_profit(
        [stale_sale, sale(2, "2025-12-22", 40, region_id=3), sale(3, "2025-12-15", 0)],
        [],
    )

    assert values(table.read(), "week_start_date", "region_id", "profit") == [
        (date(2025, 12, 1), 1, 100),
        (date(2025, 12, 8), 2, -10),
        (date(2025, 12, 22), 3, 40),
    ]
    assert table.read(["2025-12-01"]).inputFiles() == original_files


def test_quality_alert_clears_when_invalid_rate_drops_to_five_percent(lake):
    def run_quality_alerts(*messages):
        await_queries(
            totals.start_quality_alerts(
                lake,
                {
                    SALES: append_to_stream(
                        lake, create_raw_messages_df(lake.spark, *messages)
                    )
                },
            )
        )
        return values(
            totals.quality_alert_table(lake).read(),
            "messages",
            "invalid_messages",
            "is_alert",
        )

    assert run_quality_alerts("unreadable", *[sale(1)] * 18) == [(19, 1, True)]
    delete_last_commit(lake, "quality_alerts")
    assert run_quality_alerts(sale(2)) == [(20, 1, False)]
