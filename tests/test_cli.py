"""Tests for the CLI, including end-to-end runs of the hourly job."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    make_employee_change,
    expense,
    make_region_event,
    sale,
    write_to_topic,
    values,
)
from tillflow import catalog
from tillflow.cli import main
from tillflow.feeds import EMPLOYEES, EXPENSES, REGIONS, SALES
from tillflow.jobs.live import LIVE_TABLES
from tillflow.jobs.nightly import NIGHTLY_TABLES
from tillflow.plans import QUERIES
from tillflow.sources.dataset import Dataset
from tillflow.sources.topics import FileTopics


@pytest.fixture
def run(lake):
    """Return a function that runs a CLI command against the test lake."""
    lake_args = [
        "--root",
        lake.root,
        "--checkpoints",
        lake.checkpoints,
        "--env",
        lake.env,
        "--as-of",
        str(lake.as_of),
    ]
    return lambda *args: main([*map(str, args), *lake_args])


@pytest.fixture
def read(lake):
    return lambda table_name, *expressions: values(
        catalog.get_tables(lake)[table_name].read(), *expressions
    )


@pytest.fixture
def topics(tmp_path):
    write_to_topic(tmp_path, REGIONS, make_region_event(1, "oakton"))
    write_to_topic(
        tmp_path,
        EMPLOYEES,
        make_employee_change(1, "I", "08:00"),
        make_employee_change(1, "U", "09:00"),
    )
    write_to_topic(
        tmp_path, SALES, sale(1, "10:00"), sale(2, "10:30", 0), sale(3, "13:00")
    )
    write_to_topic(
        tmp_path,
        EXPENSES,
        expense(1, "10:00", expense_type="commission"),
        expense(None),
        expense(2, "13:00"),
    )
    return tmp_path


def test_two_hourly_runs_populate_all_tables(run, read, topics, capsys):
    run(
        "hourly",
        "--topics",
        topics,
        "--job-id",
        7,
        "--run-id",
        1,
        "--run-start",
        1767787200999,
    )
    assert read("gld.hourly_profit", "city", "hour(window_start)", "profit") == [
        ("Oakton", 10, 90)
    ]
    assert read("gld.daily_profit", "profit") == []

    write_to_topic(topics, EMPLOYEES, make_employee_change(1, "D", "2026-01-06"))
    write_to_topic(topics, SALES, sale(4, "10:15"), sale(5, "2026-01-06 12:00"))
    run("hourly", "--topics", topics, "--job-id", 7, "--run-id", 2)

    assert read("slv.sales", "sales_id") == [1, 3, 4, 5]
    assert read("brz.sales_quarantine", "sales_id") == [2]
    assert read("brz.expenses_quarantine", "expense_id") == [None]
    assert read("slv.sales_metrics", "run_id", "unix_seconds(job_start_ts)") == [
        (1, 1767787200),
        (2, 1767787200),
    ]
    assert read("brz.employee_dimension", "employee_id", "is_curr", "is_del") == [
        (1, False, True)
    ]
    assert read("gld.hourly_sales", "hour(window_start)", "total_orders") == [
        (10, 1),
        (13, 1),
    ]
    assert read("gld.hourly_sales_late_rows", "late_rows") == [0, 1]
    assert read("gld.hourly_expenses", "hour(window_start)", "total_spend") == [
        (10, 10)
    ]
    assert read("gld.hourly_profit", "hour(window_start)", "profit") == [
        (10, 90),
        (13, 90),
    ]
    assert read("gld.daily_profit", "profit") == [280]
    assert read("gld.week_to_date_profit", "city", "profit") == [("Oakton", 380)]

    run("sql", "SELECT concat(city, ' made ', profit) FROM gld_daily_profit")
    assert "Oakton made 280" in capsys.readouterr().out
    run("compact")
    run("obsolete")
    assert "slv/sales/batch_id=0/event_date=2026-01-05" in capsys.readouterr().out


def test_catalog_tables_expose_current_rows_across_sessions(spark, run, topics):
    prefix = f"t{uuid.uuid4().hex}_"

    def run_hourly_and_read(table_name, *expressions):
        run(
            "hourly",
            "--topics",
            topics,
            "--catalog",
            "spark_catalog",
            "--schema-prefix",
            prefix,
            "--format",
            "orc",
        )
        return values(spark.table(f"spark_catalog.{prefix}{table_name}"), *expressions)

    assert run_hourly_and_read("gld.hourly_profit", "profit") == [90]
    write_to_topic(topics, EMPLOYEES, make_employee_change(1, "D", "2026-01-06"))
    write_to_topic(topics, SALES, sale(5, "2026-01-06 12:00"), sale(6, None))
    assert run_hourly_and_read("gld.hourly_profit", "profit") == [90, 90]
    assert run_hourly_and_read("gld.week_to_date_profit", "city", "profit") == [
        ("Oakton", 280)
    ]

    other_session = spark.newSession()
    assert values(
        other_session.table(f"{prefix}brz.employee_dimension"), "is_curr", "is_del"
    ) == [(False, True)]
    assert values(
        other_session.table(f"{prefix}slv.sales"), "sales_id", "day(event_date)"
    ) == [(1, 5), (3, 5), (5, 6), (6, None)]
    assert all(
        path.endswith(".orc")
        for path in other_session.table(f"{prefix}brz.sales_raw").inputFiles()
    )


def test_resent_sale_is_not_double_counted_in_live_tables(run, read, topics):
    live_table_args = (
        "--table",
        "gld.commission_matches",
        "--table",
        "gld.seller_sessions",
        "--table",
        "gld.sliding_revenue",
    )
    for next_batch in ([sale(1, "10:00"), sale(3, "13:00"), sale(9, "2026-01-09")], []):
        run("hourly", "--topics", topics, "--stage", "ingest", "--stage", "refine")
        run("live", *live_table_args)
        write_to_topic(topics, SALES, *next_batch)
    assert read("slv.sales", "sales_id") == [1, 1, 3, 3, 9]
    assert read("gld.commission_matches", "expense_id", "sales_id") == [(1, 1)]
    assert read("gld.seller_sessions", "total_orders") == [1, 1]
    assert read("gld.sliding_revenue", "max(total_revenue)") == [200]


def test_run_without_new_messages_only_rewrites_snapshot(lake, run, topics):
    def run_hourly_and_list_files():
        run("hourly", "--topics", topics)
        return {
            name: sorted(table.read().inputFiles())
            for name, table in catalog.get_tables(lake).items()
        }

    files_before = run_hourly_and_list_files()
    files_after = run_hourly_and_list_files()
    assert [
        name for name in files_before if files_before[name] != files_after[name]
    ] == ["gld.week_to_date_profit"]


def test_stages_run_independently_and_feed_live_tables(run, read, topics):
    run("hourly", "--topics", topics, "--stage", "refine", "--stage", "ingest")
    run("hourly", "--topics", topics, "--stage", "employees", "--full-history")
    assert read("slv.employee_history", "operation", "is_curr") == [
        ("I", False),
        ("U", True),
    ]
    assert read("gld.hourly_profit", "profit") == []

    run("live")
    assert [name for name in LIVE_TABLES if read(name, "count(*)") == [0]] == []


def test_late_correction_propagates_to_current_sales_and_nightly_tables(
    run, read, topics
):
    def run_pipeline():
        run("hourly", "--topics", topics, "--stage", "ingest")
        run("live", "--table", "slv.current_sales")
        run("nightly")

    run_pipeline()
    assert [name for name in NIGHTLY_TABLES if read(name, "count(*)") == [0]] == []
    assert read("gld.published_daily_profit", "profit") == [180]

    write_to_topic(topics, SALES, sale(1, "10:00", 0), sale(3, "13:00", 70))
    run_pipeline()
    assert read("slv.current_sales", "sales_id", "sales_amount") == [(3, 70)]
    assert read("gld.published_daily_profit", "profit") == [50]
    assert read("gld.ledger", "kind", "fact_id") == [
        ("expense", 1),
        ("expense", 2),
        ("sale", 3),
    ]
    assert read("brz.id_counters", "topic", "last_id") == [
        ("employees", 1),
        ("expenses", 2),
        ("sales", 3),
    ]


def test_failed_stage_stops_downstream_stages(run, read, topics):
    write_to_topic(topics, REGIONS, "lost").write_text("made up: this is not Parquet")
    with pytest.raises(StreamingQueryException):
        run("hourly", "--topics", topics)
    assert read("slv.sales_metrics", "status") == []


def test_query_command_writes_full_result(spark, small, tmp_path):
    main(
        ["query", "daily_profit", "--data", small, "--output", str(tmp_path / "result")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == QUERIES["daily_profit"](spark, small).count()
        > 20
    )


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_published_archives_can_be_ingested(spark, small, run, read, tmp_path):
    main(["publish", "--data", small, "--topics", str(tmp_path), "--env", "test"])
    run("hourly", "--topics", tmp_path, "--stage", "ingest")
    archived_count = Dataset(spark, small).events(SALES).count()
    assert (
        FileTopics(str(tmp_path)).published(spark, SALES, "test").count()
        == archived_count
    )
    assert read("brz.sales_raw", "count(*)") == [archived_count]
