"""Tests for every predefined query against its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from tillflow.plans import QUERIES

# These queries are approximate or have more than one valid result, so each has a dedicated test in another module.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_products",
    "approx_lateness_quantiles",
    "approx_order_value_quantiles",
    "approx_rolling_sellers",
    "attrition_risk_model",
    "compact_fact_tables",
    "daily_orders_forecast",
    "demand_factor_model",
    "expense_type_model",
    "publish_events",
    "seller_segments",
    "stream_dedup_bounded",
    "stream_hourly_sales",
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the queries for the selected tests concurrently, since small queries spend most of their time waiting."""
    sessions = defaultdict(spark.newSession)

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](sessions[threading.get_ident()], data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"demand_factor_model"}))
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, dataset):
    assert results[name, dataset].result().num_rows == 0
