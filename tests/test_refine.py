"""Tests for refining raw messages into the fact, quarantine and data quality tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.rows import (
    append_to_stream,
    parse_utc,
    expense,
    delete_last_commit,
    create_raw_messages_df,
    sale,
    values,
)
from tillflow.feeds import EXPENSES, SALES
from tillflow.operators.validation import quality_aggregates
from tillflow.streaming.drills import inject_failure_after_facts
from tillflow.streaming.refine import (
    FeedRefiner,
    RunIdentity,
    fact_table,
    quality_table,
    quarantine_table,
)
from tillflow.streaming.runner import await_queries


def refine(lake, feed, *messages, **options):
    await_queries(
        FeedRefiner(lake, feed, **options).start(
            append_to_stream(lake, create_raw_messages_df(lake.spark, *messages))
        )
    )


def read_output_tables(lake, feed):
    return [
        get_table(lake, feed).read()
        for get_table in (fact_table, quarantine_table, quality_table)
    ]


def test_deduplicates_to_latest_message_per_id_before_validation(lake):
    out_of_order = [sale(1, "10:05", 2), sale(1, "10:00", 1), sale(1, None, 3)]
    tied = [sale(2, amount=4), sale(2, amount=5)]
    voided = [sale(3, "10:00"), sale(3, "10:01", 0)]
    refine(
        lake,
        SALES,
        *out_of_order,
        *tied,
        *voided,
        sale(4, None, 6, product_id=None, quantity=None),
    )

    facts_df, quarantine_df, _ = read_output_tables(lake, SALES)
    assert values(facts_df, "sales_id", "sales_amount", "day") == [
        (1, 2, "Monday"),
        (2, 5, "Monday"),
        (4, 6, None),
    ]
    assert values(quarantine_df, "sales_id", "string(processed_time)") == [
        (3, "2026-01-07 12:00:00")
    ]
    assert all("/event_date=" in path for path in facts_df.inputFiles())


@pytest.mark.parametrize(("keep_null_keys", "quarantined"), [(False, 1), (True, 3)])
def test_quarantines_messages_with_null_id(lake, keep_null_keys, quarantined):
    refine(
        lake, SALES, sale(None), sale(None), "unreadable", keep_null_keys=keep_null_keys
    )
    assert quarantine_table(lake, SALES).read().count() == quarantined


@pytest.mark.parametrize(
    ("options_on", "quarantined", "week"), [(False, [2], -46), (True, [2, 3], 5)]
)
def test_expense_options_control_null_amounts_and_week_numbers(
    lake, options_on, quarantined, week
):
    valid_expense = expense(
        1, "2025-12-29", employee_id=None, expense_type=" CUSTOMER support "
    )
    options = {"quarantine_unknown": options_on, "calendar_weeks": options_on}
    refine(
        lake,
        EXPENSES,
        valid_expense,
        expense(2, amount=-1),
        expense(3, amount=None),
        **options,
    )

    facts_df, quarantine_df, _ = read_output_tables(lake, EXPENSES)
    assert values(facts_df, "expense_type", "week_of_month") == [
        ("Customer Support", week)
    ]
    assert values(quarantine_df, "expense_id") == quarantined


def test_writes_one_quality_record_per_batch(lake):
    run_context = RunIdentity(
        job_id=7, task_name="refine", run_id=8, started=parse_utc("11:59:58.9")
    )
    invalid_sales = [
        sale(None),
        sale(2, employee_id=None, region_id=None),
        sale(3, amount=-5),
        sale(4, amount=0),
    ]
    refine(
        lake,
        SALES,
        sale(1),
        sale(1),
        *invalid_sales,
        sale(5, amount=None),
        run=run_context,
    )
    refine(lake, SALES)

    quality_df = quality_table(lake, SALES).read()
    assert values(quality_df, "batch_id", *quality_aggregates(SALES)) == [
        (0, 6, 1, 1, 1, 1, 1),
        (1, 0, 0, 0, 0, 0, 0),
    ]
    assert values(
        quality_df,
        "batch_id",
        "job_id",
        "task_name",
        "run_id",
        "job_start_ts",
        "run_date",
        "status",
    ) == [
        (
            0,
            7,
            "refine",
            8,
            datetime(2026, 1, 5, 11, 59, 58),
            date(2026, 1, 7),
            "success",
        ),
        (1, 0, "manual", 0, datetime(2026, 1, 7, 12), date(2026, 1, 7), "success"),
    ]


def test_batch_replay_is_idempotent(lake):
    raw_stream = append_to_stream(
        lake, create_raw_messages_df(lake.spark, sale(1), sale(2, amount=0))
    )
    await_queries(FeedRefiner(lake, SALES).start(raw_stream))
    files_before = [sorted(df.inputFiles()) for df in read_output_tables(lake, SALES)]

    delete_last_commit(lake, "refine_sales")
    await_queries(FeedRefiner(lake, SALES).start(raw_stream))
    assert [
        sorted(df.inputFiles()) for df in read_output_tables(lake, SALES)
    ] == files_before


def test_next_run_recovers_batch_that_failed_after_fact_write(lake):
    inject_failure_after_facts(
        lake,
        SALES,
        append_to_stream(
            lake, create_raw_messages_df(lake.spark, sale(1), sale(2, amount=0))
        ),
    )
    assert [df.count() for df in read_output_tables(lake, SALES)] == [1, 0, 0]

    refine(lake, SALES, sale(1), sale(3))
    facts_df, quarantine_df, quality_df = read_output_tables(lake, SALES)
    assert values(facts_df, "batch_id", "sales_id") == [(0, 1), (1, 1), (1, 3)]
    assert values(quarantine_df, "batch_id", "sales_id") == [(0, 2)]
    assert values(quality_df, "batch_id", "output_records") == [(0, 1), (1, 2)]


def test_failure_injection_raises_when_no_batch_is_interrupted(lake):
    raw_stream = append_to_stream(lake, create_raw_messages_df(lake.spark, sale(1)))
    await_queries(FeedRefiner(lake, SALES).start(raw_stream))
    with pytest.raises(RuntimeError, match="stopped nothing"):
        inject_failure_after_facts(lake, SALES, raw_stream)
