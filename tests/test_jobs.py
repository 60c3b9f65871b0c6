"""Tests for the overwrite behavior and idempotency of batch jobs that write tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from tests.rows import (
    parse_utc,
    make_employee_change,
    create_change_log_df,
    events,
    expense,
    create_df,
    create_raw_messages_df,
    sale,
    values,
)
from tillflow.feeds import EXPENSES, SALES
from tillflow.jobs import corrections, finance, producers, quality
from tillflow.operators.messages import parse_payloads
from tillflow.operators.summaries import build_ledger
from tillflow.plans.ingestion import high_water_mark
from tillflow.schemas import LOG_POSITION_SCHEMA, PRODUCT_PRICE_SCHEMA
from tillflow.sources.tables import MergeTable
from tillflow.streaming.refine import fact_rows


def ledger(spark, *sales):
    return build_ledger(events(spark, SALES, *sales), events(spark, EXPENSES))


def test_week_snapshot_overwrites_previous_week(lake):
    sale_events = [
        sale(1, "2026-01-04 23:59"),
        sale(2, "2026-01-07 23:59"),
        sale(3, "2026-01-08"),
    ]
    expense_events = [expense(1), expense(2, "2026-01-12", region_id=2)]
    sales = fact_rows(lake, SALES, events(lake.spark, SALES, *sale_events))
    expenses = fact_rows(lake, EXPENSES, events(lake.spark, EXPENSES, *expense_events))
    cities = create_df(
        lake.spark,
        {"region_id": "bigint", "city": "string"},
        [(1, "Oakton"), (2, "Elmby")],
    )

    def refresh_snapshot(as_of):
        finance.replace_week_snapshot(
            replace(lake, as_of=parse_utc(as_of)), sales, expenses, cities
        )
        return values(
            finance.week_snapshot_table(lake).read(),
            "week_start_date",
            "city",
            "profit",
        )

    assert refresh_snapshot("2026-01-07 00:00") == [(date(2026, 1, 5), "Oakton", 90)]
    assert refresh_snapshot("2026-01-12 00:00") == [(date(2026, 1, 12), "Elmby", -10)]


def test_ledger_export_overwrites_previous_export(lake):
    finance.export_ledger(lake, ledger(lake.spark, sale(1), sale(2, "2026-01-01")))
    finance.export_ledger(lake, ledger(lake.spark, sale(1), sale(3, None)))
    assert values(finance.ledger_table(lake).read(), "fact_id", "week_of_month") == [
        (1, 2),
        (3, None),
    ]


def test_restatement_rewrites_only_changed_partitions(lake):
    table = finance.published_days_table(lake)
    cutoff = date(2026, 1, 5)
    finance.publish_days(
        lake, ledger(lake.spark, sale(1, "2026-01-01"), sale(2, "2026-01-02")), cutoff
    )
    original_files = table.read(["2026-01-01"]).inputFiles()

    corrected_ledger = ledger(
        lake.spark,
        sale(1, "2026-01-01"),
        sale(2, "2026-01-03", 70),
        sale(3, "2026-01-05"),
    )
    restated_days = finance.restate_days(lake, corrected_ledger, cutoff)
    assert values(restated_days, "day(event_date)", "profit_change") == [
        (2, -100),
        (3, 70),
    ]
    assert values(table.read(), "day(event_date)", "profit") == [(1, 100), (3, 70)]
    assert table.read(["2026-01-01"]).inputFiles() == original_files
    assert finance.restate_days(lake, corrected_ledger, cutoff).isEmpty()


def test_merge_corrections_upserts_and_deletes_sales_idempotently(lake):
    table = corrections.current_sales_table(lake)
    initial_sales = [
        sale(1, "2026-01-01"),
        sale(2, "2026-01-02"),
        sale(3, "2026-01-03"),
        sale(4, None),
    ]
    corrections.initialize_current_sales(
        lake, events(lake.spark, SALES, *initial_sales)
    )
    original_files = table.read(["2026-01-01"]).inputFiles()

    stale = sale(1, None, 9)
    date_changed = sale(2, "2026-01-04")
    voided = sale(3, "2026-01-03", 0)
    date_added = sale(4)
    raw_df = create_raw_messages_df(
        lake.spark, stale, date_changed, voided, date_added, sale(5), sale(6, amount=-1)
    )
    for _ in range(2):
        corrections.merge_corrections(
            lake, parse_payloads(raw_df, SALES.fields, LOG_POSITION_SCHEMA)
        )
        assert values(table.read(), "sales_id", "day(event_date)") == [
            (1, 1),
            (2, 4),
            (4, 5),
            (5, 5),
        ]
    assert table.read(["2026-01-01"]).inputFiles() == original_files


def merge(lake, *messages):
    raw_df = create_raw_messages_df(lake.spark, *messages)
    corrections.merge_corrections(
        lake, parse_payloads(raw_df, SALES.fields, LOG_POSITION_SCHEMA)
    )
    return values(
        corrections.current_sales_table(lake).read(), "sales_id", "sales_amount"
    )


def test_voided_sale_is_restored_by_later_correction_but_not_by_redelivery(lake):
    originals = [sale(1, "10:00"), sale(2, "10:00"), sale(3, "10:00")]
    assert merge(lake, *originals[:2]) == [(1, 100), (2, 100)]
    assert (
        merge(
            lake,
            sale(1, "10:00", 0),
            sale(2, "11:00", 0),
            sale(3, "10:00", 0),
            sale(4, region_id=None),
        )
        == []
    )
    assert merge(lake, *originals, sale(4)) == [(4, 100)]
    assert merge(lake, sale(2, "11:01", 70)) == [(2, 70), (4, 100)]


def test_interrupted_merge_is_completed_by_next_run(lake):
    merge(lake, sale(1))
    with patch.object(
        MergeTable, "publish", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        merge(lake, sale(1, "2026-01-06", 5))
    assert values(corrections.current_sales_table(lake).read(), "sales_amount") == [100]
    assert merge(lake, sale(2)) == [(1, 5), (2, 100)]


def test_repair_writes_each_quarantined_sale_once_as_recovered_or_unrecovered(lake):
    recoverable = [
        sale(1, region_id=None),
        sale(2, amount=None, quantity=3),
        sale(3, amount=None, region_id=None),
    ]
    unrecoverable = [
        sale(4, "08:00", None, region_id=None),
        sale(5, amount=-5, region_id=None),
    ]
    quarantined = events(lake.spark, SALES, *recoverable, *unrecoverable)
    changes = create_change_log_df(
        lake.spark,
        make_employee_change(1, "I", "09:00", region_id=7),
        make_employee_change(1, "U", "11:00", region_id=8),
    )
    for _ in range(2):
        quality.repair_sales(
            lake,
            quarantined,
            changes,
            create_df(lake.spark, PRODUCT_PRICE_SCHEMA, [(1, 20)]),
        )

    columns = ("sales_id", "region_id", "sales_amount")
    recovered = values(quality.recovered_sales_table(lake).read(), *columns, "repaired")
    assert recovered == [
        (1, 7, 100, "region"),
        (2, 1, 60, "amount"),
        (3, 7, 20, "both"),
    ]
    assert values(quality.unrecovered_sales_table(lake).read(), *columns) == [
        (4, None, None),
        (5, None, -5),
    ]


def test_counters_initialize_when_table_is_missing(lake, tmp_path):
    assert set(values(high_water_mark(lake.spark, str(tmp_path)), "last_id")) == {0}

    events_by_feed = {
        SALES: events(lake.spark, SALES, sale(7), sale(None)),
        EXPENSES: events(lake.spark, EXPENSES),
    }
    for _ in range(2):
        producers.update_counters(lake, events_by_feed)
    assert values(producers.counter_table(lake).read(), "topic", "last_id") == [
        ("expenses", 0),
        ("sales", 7),
    ]
