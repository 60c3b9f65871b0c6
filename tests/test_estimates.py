"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_tables_equal, to_sorted_rows, run_sql, select
from tests.rows import values
from tillflow.plans import equivalent_sql, feeds, sales, streams
from tillflow.plans.registry import with_shared_definitions
from tillflow.reports import estimates

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["large", "odd"], indirect=True
)


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    """Return the fraction of (estimate, exact) pairs within the larger of the relative and absolute tolerances."""
    within_tolerance = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(within_tolerance) / len(within_tolerance)


def assert_quantiles(approx_quantiles, observations):
    """Assert that the p50, p90 and p99 estimates each have a rank error of at most 0.5%."""
    sorted_values = sorted(observations)
    count = len(observations)
    for estimate, quantile in zip(approx_quantiles, (0.5, 0.9, 0.99), strict=True):
        min_rank = max(1, math.floor((quantile - 0.005) * count))
        max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@parametrize_datasets
def test_approx_distinct_products(spark, folder):
    expected = select(
        folder,
        """SELECT grain, date_trunc(grain, event_time)::DATE AS period, region_id, count(*), count(DISTINCT product_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sales WHERE event_time IS NOT NULL)
           GROUP BY ALL""",
    )
    actual = to_sorted_rows(sales.approx_distinct_products(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert (
        fraction_within_tolerance(
            [
                (actual_row[4], expected_row[4])
                for actual_row, expected_row in zip(actual, expected)
            ],
            0.05,
            0,
        )
        == 1
    )


@parametrize_datasets
def test_approx_rolling_sellers(spark, folder):
    expected = select(
        folder,
        """SELECT region_id, day, count(*) FILTER (event_time::DATE = day),
                  count(DISTINCT employee_id) FILTER (event_time::DATE > day - 7), count(DISTINCT employee_id)
           FROM (SELECT DISTINCT region_id, event_time::DATE AS day FROM sales) JOIN sales USING (region_id)
           WHERE event_time::DATE BETWEEN day - 27 AND day GROUP BY ALL""",
    )
    actual = to_sorted_rows(sales.approx_rolling_sellers(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert (
        fraction_within_tolerance(
            [
                pair
                for actual_row, expected_row in zip(actual, expected)
                for pair in zip(actual_row[3:], expected_row[3:])
            ],
            0.05,
            0,
        )
        == 1
    )


def test_merged_sketches_are_accurate_at_high_cardinality(spark):
    """Each of the 28 days has 20,000 sellers, half of whom also sell on the following day."""
    synthetic_sales = spark.range(28 * 20_000).selectExpr(
        "timestamp_seconds(id div 20000 * 86400) AS event_time",
        "id div 20000 * 10000 + id % 20000 AS employee_id",
        "1L AS region_id",
        "1L AS product_id",
    )
    actual = values(
        estimates.estimate_rolling_sellers(
            estimates.build_daily_sketches(synthetic_sales)
        ),
        "event_date",
        "sellers_28d",
    )
    assert (
        fraction_within_tolerance(
            [
                (seller_count, 10_000 * (day + 2))
                for day, (_, seller_count) in enumerate(actual)
            ],
            0.05,
            0,
        )
        == 1
    )


@parametrize_datasets
def test_approx_order_value_quantiles(spark, folder):
    expected = select(
        folder,
        """SELECT date_trunc('month', event_time)::DATE AS month, region_id, list(sales_amount)
           FROM sales WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    actual = to_sorted_rows(sales.approx_order_value_quantiles(spark, folder))
    for (*key, order_count, p50, p90, p99, max_amount), (*expected_key, amounts) in zip(
        actual, expected, strict=True
    ):
        assert (key, order_count, max_amount) == (
            expected_key,
            len(amounts),
            max(amounts),
        )
        assert_quantiles([p50, p90, p99], amounts)


@parametrize_datasets
def test_approx_lateness_quantiles(spark, folder):
    expected = select(
        folder,
        """SELECT entity, date_trunc('week', ingestion_time)::DATE AS week,
                  list(floor((epoch_us(ingestion_time) - epoch_us(event_time)) / 1000000))
           FROM (SELECT 'sales' AS entity, event_id, event_time, ingestion_time FROM sale_rows
                 UNION SELECT 'expenses', event_id, event_time, ingestion_time FROM expense_rows
                 UNION SELECT 'employees', event_id, event_time, ingestion_time FROM change_rows)
           WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    actual = to_sorted_rows(feeds.approx_lateness_quantiles(spark, folder))
    for (*key, count, very_late_count, p50, p90, p99), (*expected_key, delays) in zip(
        actual, expected, strict=True
    ):
        assert (key, count, very_late_count) == (
            expected_key,
            len(delays),
            sum(delay > 7200 for delay in delays),
        )
        assert_quantiles([p50, p90, p99], delays)


@parametrize_datasets
def test_streaming_hourly_sales_match_batch_for_finalized_windows(spark, folder):
    is_finalized = "window_end <= (SELECT max(event_time) FROM sales) - INTERVAL 2 HOUR"
    expected = run_sql(
        folder,
        with_shared_definitions(
            f"SELECT * FROM ({equivalent_sql('hourly_sales')}) WHERE {is_finalized}"
        ),
    )
    actual = streams.stream_hourly_sales(spark, folder).toArrow()
    assert_tables_equal(
        actual.drop_columns("uniq_prods_sold"), expected.drop_columns("uniq_prods_sold")
    )

    product_counts = [
        to_sorted_rows(table.select(["window_start", "region_id", "uniq_prods_sold"]))
        for table in (actual, expected)
    ]
    assert (
        fraction_within_tolerance(
            [
                (actual_row[2], expected_row[2])
                for actual_row, expected_row in zip(*product_counts)
            ],
            0.15,
            2,
        )
        >= 0.99
    )
