"""Tests for model fit, holdout accuracy and the absence of data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows, select
from tests.rows import (
    make_employee_change,
    create_change_log_df,
    events,
    expense,
    sale,
    values,
)
from tillflow.clock import instant
from tillflow.feeds import EXPENSES, SALES
from tillflow.models.attrition import score_attrition
from tillflow.models.demand import (
    CALENDAR_FEATURES,
    estimate_demand_factors,
    forecast_orders,
)
from tillflow.models.expense_types import predict_expense_types
from tillflow.models.poisson import fit_poisson_regression
from tillflow.models.segments import segment_sellers
from tillflow.plans import defaults, forecasts
from tillflow.sources.dataset import Dataset


def expected_calendar_features(day: date) -> list[bool]:
    month_day = (day.month, day.day)
    return [
        True,
        day.weekday() >= 5,
        day.day <= 5,
        (9, 20) <= month_day <= (10, 10),
        (10, 15) <= month_day <= (11, 15),
    ]


@pytest.mark.parametrize("folder", ["medium", "odd"], indirect=True)
def test_demand_factors_reproduce_observed_orders_per_feature(spark, folder):
    """Fitted and observed totals match for every feature at the Poisson maximum likelihood estimate."""
    daily_orders_sql = "SELECT event_time::DATE AS day, count(*) FROM sales WHERE day IS NOT NULL GROUP BY 1"
    orders = dict(select(folder, daily_orders_sql))
    days = [
        min(orders) + timedelta(days=n)
        for n in range((max(orders) - min(orders)).days + 1)
    ]
    design = np.array([expected_calendar_features(day) for day in days], int)
    observed = np.array([orders.get(day, 0) for day in days])

    fit = {
        row.term: row for row in forecasts.demand_factor_model(spark, folder).collect()
    }
    expected = np.exp(design @ np.log([fit[term].factor for term in CALENDAR_FEATURES]))
    assert design.T @ expected == pytest.approx(design.T @ observed, rel=1e-9)
    assert [fit[term].day_count for term in CALENDAR_FEATURES] == design.sum(
        axis=0
    ).tolist()


def test_unobserved_feature_has_factor_one(spark):
    friday_and_saturday = [
        sale(n, "2026-01-09" if n < 2 else "2026-01-10") for n in range(8)
    ]
    factors = dict(
        values(
            estimate_demand_factors(
                events(spark, SALES, *friday_and_saturday, sale(9, None))
            ),
            "term",
            "factor",
        )
    )
    assert factors == pytest.approx(
        dict.fromkeys(CALENDAR_FEATURES, 1.0) | {"base": 2.0, "weekend": 3.0}
    )
    assert set(
        values(estimate_demand_factors(events(spark, SALES)), "factor", "day_count")
    ) == {(1.0, 0)}


@pytest.mark.parametrize("folder", ["medium", "large"], indirect=True)
def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    forecast = forecasts.daily_orders_forecast(spark, folder).toPandas()
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders < errors.baseline_orders


@pytest.mark.parametrize("stray_date", ["2025-06-01", "2024-09-01"])
def test_forecast_is_robust_to_outlier_sale_date(spark, large, stray_date):
    sales_df = (
        Dataset(spark, large)
        .facts(SALES)
        .unionByName(events(spark, SALES, sale(1, stray_date)))
    )
    forecast = forecast_orders(sales_df, defaults.FORECAST_ORIGIN).toPandas()
    errors = (
        forecast[["forecast_orders", "baseline_orders"]]
        .sub(forecast.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders < 0.7 * errors.baseline_orders


def test_warns_when_fit_does_not_converge(spark, small):
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_poisson_regression(
            np.array([[1, 0], [1, 1]]), np.ones(2), np.array([1001, 1]), max_steps=2
        )
    with pytest.warns(RuntimeWarning, match="not converged"):
        segment_sellers(Dataset(spark, small).facts(SALES), max_steps=1)


def test_forecast_reports_actuals_without_data_leakage(spark, odd):
    origin = defaults.FORECAST_ORIGIN
    sales_df = Dataset(spark, odd).facts(SALES)
    orders = Counter(
        select(
            odd,
            "SELECT region_id, event_time::DATE AS day FROM sales WHERE day IS NOT NULL",
        )
    )
    expected = [
        (
            region,
            day,
            orders[region, day],
            orders[region, origin + timedelta(days=days_ahead % 7 - 7)],
        )
        for region in sorted({region for region, day in orders if day < origin})
        for days_ahead, day in enumerate(origin + timedelta(days=n) for n in range(14))
    ]
    actual = to_sorted_rows(forecast_orders(sales_df, origin))
    without_holdout = to_sorted_rows(
        forecast_orders(
            sales_df.where(F.col("event_time") < instant(origin)).repartition(3), origin
        )
    )
    assert [row[:4] for row in actual] == expected
    assert [row[4] for row in actual] == [row[4] for row in without_holdout]
    assert all(0 <= row[4] < float("inf") for row in actual)


@pytest.mark.parametrize("folder", ["medium", "large"], indirect=True)
def test_expense_type_accuracy_beats_majority_class_by_twenty_points(spark, folder):
    [(majority_label,)] = select(
        folder,
        "SELECT mode(expense_type) AS label FROM expenses WHERE event_time < '2025-11-24'",
    )
    holdout = (
        forecasts.expense_type_model(spark, folder)
        .where("expense_type IS NOT NULL")
        .toPandas()
    )
    labels = holdout.expense_type
    assert (labels == holdout.predicted_type).mean() >= (
        labels == majority_label
    ).mean() + 0.2


def test_predicts_only_labels_seen_in_training(spark):
    training_rows = [expense(1, "2025-01-01", expense_type=" rent")]
    scoring_rows = [
        expense(2, "2025-01-01", 2**62, expense_type=" "),
        expense(3, None),
        expense(4, employee_id=None),
    ]

    def predict(*rows):
        return to_sorted_rows(
            predict_expense_types(events(spark, EXPENSES, *rows), instant("2026-01-01"))
        )

    assert predict(*training_rows, *scoring_rows) == [
        (2, None, "Rent"),
        (3, "Logistics", "Rent"),
        (4, "Logistics", "Rent"),
    ]
    assert [predicted for *_, predicted in predict(*scoring_rows)] == [None] * 3


def test_attrition_risk_meets_minimum_auc(spark, large):
    scored = forecasts.attrition_risk_model(spark, large).toPandas()
    num_positives = scored.has_left.sum()
    num_negatives = (~scored.has_left).sum()
    concordant_pairs = (
        scored.risk.rank()[scored.has_left].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert concordant_pairs / (num_positives * num_negatives) >= 0.62


def test_attrition_rate_is_estimated_separately_per_department(spark):
    hires = [
        make_employee_change(
            employee_id, "I", "2025-01-01", department=f"team {employee_id // 2}"
        )
        for employee_id in range(400)
    ]
    risks = values(
        score_attrition(
            create_change_log_df(
                spark, *hires, make_employee_change(1, "D", "2025-02-01")
            ),
            instant("2025-03-01"),
        ),
        "risk",
    )
    assert risks[0] == risks[-2] < risks[-1]


def test_attrition_model_trains_only_on_changes_before_cutoff(spark, odd):
    cutoff = defaults.ATTRITION_CUTOFF
    changes_df = Dataset(spark, odd).changes()
    expected = select(
        odd,
        """SELECT employee_id, employee_id IN (
               SELECT employee_id FROM changes
               WHERE operation = 'D' AND event_time >= '2025-11-01' AND event_time < '2025-12-13') AS has_left
           FROM spells WHERE operation != 'D' AND event_time < '2025-11-01' AND next_time >= '2025-11-01'""",
    )
    scored_df = score_attrition(changes_df, cutoff)
    without_holdout_df = score_attrition(
        changes_df.where(F.col("event_time") < cutoff).repartition(3), cutoff
    )
    assert values(scored_df, "employee_id", "has_left") == expected
    assert values(scored_df, "employee_id", "risk") == values(
        without_holdout_df, "employee_id", "risk"
    )
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


@pytest.mark.parametrize("folder", ["small", "medium", "large", "odd"], indirect=True)
def test_segments_have_low_inertia_and_assign_sellers_to_nearest_centroid(
    spark, folder
):
    sellers = (
        forecasts.seller_segments(spark, folder).toPandas().sort_values("employee_id")
    )
    features_sql = "count(*) AS orders, avg(sales_amount) AS aov, count(*) FILTER (quantity >= 6) / count(*) AS bulk"
    expected = select(
        folder, f"SELECT employee_id, {features_sql} FROM sales GROUP BY 1"
    )
    assert sellers.drop(columns="segment").to_numpy() == pytest.approx(
        np.array(expected)
    )

    points = np.column_stack(
        [np.log(sellers.total_orders), np.log(sellers.aov), sellers.bulk_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[sellers.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), sellers.segment - 1]
    assert assigned_distances.sum() <= (points**2).sum() / 2
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


def test_segments_are_independent_of_input_partitioning(spark, odd):
    sales_df = Dataset(spark, odd).facts(SALES)
    first, second = (
        values(segment_sellers(sales_df.repartition(n)), "employee_id", "segment")
        for n in (1, 5)
    )
    assert first == second


@pytest.mark.parametrize(
    ("amounts", "expected"), [([5, 5, 5], [1, 1, 1]), ([5, 5, 900], [1, 1, 2])]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, amounts, expected):
    sales = [
        sale(n, amount=amount, employee_id=n, quantity=None)
        for n, amount in enumerate(amounts)
    ]
    assert values(segment_sellers(events(spark, SALES, *sales)), "segment") == expected
