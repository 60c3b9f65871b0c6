"""Tests for the physical plan properties that determine query performance on large tables."""

from __future__ import annotations

import re

import pytest

from tests.rows import events, sale
from tillflow.feeds import SALES
from tillflow.operators.lookup import lookup_join
from tillflow.plans import QUERIES
from tillflow.reports.profit import filter_current_week
from tillflow.session import configure_session
from tillflow.streaming.refine import fact_rows, fact_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "daily_headcount",
        "daily_profit",
        "department_profit",
        "hire_cohort_retention",
        "orphan_references",
        "payroll_postings",
        "refund_matching",
        "running_profit",
        "sales_with_seller_version",
        "watermark_delay_report",
    ],
)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, small, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        plan_of(QUERIES[name](spark, small)),
    )


def test_partial_deduplication_runs_before_shuffle(spark, small, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(QUERIES["valid_sales"](spark, small))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small, plan_of):
    plan = plan_of(QUERIES["week_over_week_profit"](spark, small))
    assert plan.count("GreaterThanOrEqual(event_time,") == 2
    assert not re.search("product_id|quantity|expense_type", plan)


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(
    spark, small, plan_of
):
    filtered_df = QUERIES["parse_sales"](spark, small).where(
        "sales_id > 0 AND region_id > 0 AND sales_amount > 0"
    )
    assert plan_of(filtered_df).count("from_json") == 1


def test_current_week_filter_prunes_partitions(lake, plan_of):
    table = fact_table(lake, SALES)
    table.append(
        fact_rows(
            lake, SALES, events(lake.spark, SALES, sale(1), sale(2, "2026-01-04"))
        ),
        0,
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2026-01-05",
        plan_of(filter_current_week(table.read(), lake.as_of)),
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    """The size thresholds are scaled down to suit the synthetic rows, a third of which share one key."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )

    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("max(count) AS most", "sum(id)")
    assert joined_df.collect()[0].most == 100_000
    assert "skew=true" in plan_of(joined_df)
