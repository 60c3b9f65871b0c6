"""Edge-case tests for the reports, using synthetic rows with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import to_sorted_rows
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
from tillflow.jobs import quality
from tillflow.models.headcount import project_headcount
from tillflow.models.salaries import benchmark_salaries
from tillflow.operators.summaries import build_ledger
from tillflow.reports import expenses, feeds, payroll, profit, sales, workforce
from tillflow.schemas import (
    EMPLOYEE_SCHEMA,
    JOB_RUN_SCHEMA,
    LOG_POSITION_SCHEMA,
    PRODUCT_PRICE_SCHEMA,
    RAW_MESSAGE_SCHEMA,
)

PAY_DAYS = [date(2025, 9, 30), date(2025, 10, 30)]
EMPLOYEE_ROW_SCHEMA = {"employee_id": "bigint"} | EMPLOYEE_SCHEMA
SALE_MESSAGE_SCHEMA = SALES.fields | LOG_POSITION_SCHEMA | {"msg_time": "timestamp"}


def ledger(spark, sale_rows, expense_rows):
    return build_ledger(
        events(spark, SALES, *sale_rows),
        events(spark, EXPENSES, *expense_rows),
        keep=["employee_id"],
    )


def create_sale_messages_df(spark, *messages):
    rows = [
        row | {"msg_partition": 0, "msg_offset": n, "msg_time": parse_utc(time)}
        for n, (time, row) in enumerate(messages)
    ]
    return create_df(spark, SALE_MESSAGE_SCHEMA, rows)


def test_payroll_truncates_twice_and_includes_entire_pay_day(spark):
    hire = make_employee_change(
        1, "I", "2025-09-30 23:59:59.999999", salary=100_007, region_id=1
    )
    changes_df = create_change_log_df(
        spark,
        *(hire, hire, make_employee_change(1, "D", "2025-10-30 23:59")),
        make_employee_change(2, "I", "2025-10-01", salary=None, region_id=None),
        make_employee_change(2, "D", "2025-10-31"),
        make_employee_change(3, "U", "2025-10-02", salary=-25, region_id=3),
    )
    assert values(
        payroll.build_salary_postings(changes_df, PAY_DAYS),
        "month(pay_date)",
        "employee_id",
        "expense_amount",
    ) == [
        (9, 1, 7083),
        (10, 2, 6666),
        (10, 3, -2),
    ]


def test_payroll_reconciliation_flags_duplicate_missing_and_unexpected_payments(spark):
    changes_df = create_change_log_df(
        spark,
        *[
            make_employee_change(employee_id, "I", "2025-09-01")
            for employee_id in (1, 2, 3)
        ],
    )
    payments = [
        (1, "2025-09-30"),
        (2, "2025-09-30"),
        (2, "2025-09-30 23:59"),
        (3, "2025-10-01"),
        (4, "2025-09-30"),
    ]
    expense_rows = [
        expense(n, time, employee_id=payee, expense_type=" SALARY ")
        for n, (payee, time) in enumerate(payments)
    ]
    findings_df = payroll.reconcile_payroll(
        events(spark, EXPENSES, *expense_rows), changes_df, PAY_DAYS[:1]
    )
    assert values(findings_df, "employee_id", "paid_amount", "finding") == [
        (2, 20, "paid_repeatedly"),
        (3, 0, "unpaid"),
        (4, 10, "not_due"),
    ]


def test_salary_band_uses_first_matching_keyword_and_inclusive_bounds(spark):
    employees = [
        ("Senior Associate", 80_000),
        ("TEAM LEADER", 109_999),
        (None, 100_001),
        ("Manager", None),
    ]
    rows = [
        {"employee_id": n, "role": role, "salary": salary}
        for n, (role, salary) in enumerate(employees)
    ]
    assert values(
        payroll.check_salary_bands(create_df(spark, EMPLOYEE_ROW_SCHEMA, rows)),
        "employee_id",
        "band_min",
        "standing",
    ) == [
        (0, 50_000, "within"),
        (1, 110_000, "below"),
        (2, 60_000, "above"),
        (3, 140_000, None),
    ]


def test_cost_adjustment_includes_last_day_of_season(spark):
    rows = [
        expense(1, "2025-11-15 23:59:59", 7, expense_type=" LOGISTICS", region_id=3),
        expense(2, "2025-11-16", 7, region_id=3),
        expense(3, "2026-01-05", 7, region_id=9),
        expense(4, "2026-01-05", 100, region_id=2, expense_type="\tLogistics"),
        expense(5, None, 100),
    ]
    adjusted_df = expenses.adjust_costs(events(spark, EXPENSES, *rows))
    # In double precision, 100 * 1.15 is just below 115.
    assert values(adjusted_df, "expense_id", "adjusted_amount") == [
        (1, 18),
        (2, 8),
        (3, 13),
        (4, 114),
        (5, 85),
    ]


def test_sigma_clipping_finds_masked_outlier_in_second_pass_and_allows_three_sigma(
    spark,
):
    """If all but one of n amounts are equal, that one is sqrt(n - 1) standard deviations from the mean."""
    amounts_by_type = {
        "rent": [100] * 16 + [10, 10**12],
        "fuel": [100] * 9 + [900],
        None: [5] * 20,
    }
    labelled_amounts = [
        (label, amount)
        for label, amounts in amounts_by_type.items()
        for amount in amounts
    ]
    rows = [
        expense(n, amount=amount, expense_type=label)
        for n, (label, amount) in enumerate(labelled_amounts)
    ]
    outliers = values(
        expenses.find_sigma_clipped_outliers(events(spark, EXPENSES, *rows)),
        "round_no",
        "expense_amount",
        "z_score",
    )
    assert [row[:2] for row in outliers] == [(1, 10**12), (2, 10)]
    assert outliers[1][2] == pytest.approx(-4)


def test_expense_mix(spark):
    expenses_df = events(
        spark,
        EXPENSES,
        expense(1, amount=30),
        expense(2, expense_type=" "),
        expense(3, region_id=2),
    )
    mix_df = expenses.compute_expense_mix(
        expenses_df,
        events(spark, SALES, sale(1, amount=200), sale(2, "2025-12-31 23:59")),
    )
    assert values(
        mix_df, "region_id", "expense_type", "spend_share", "revenue_share"
    ) == [
        (1, "Logistics", 0.75, 0.15),
        (1, "Unlabelled", 0.25, 0.05),
        (2, "Logistics", 1.0, None),
    ]


def test_refund_matches_latest_sale_within_thirty_day_lookback(spark):
    sale_rows = [
        sale(1, "2025-01-01"),
        sale(2, "2025-01-01"),
        sale(3, "2025-03-01"),
        sale(4, "2025-03-01", product_id=None),
    ]
    refund_rows = [
        sale(11, "2025-01-31", -100),
        sale(12, "2025-01-31 00:00:00.000001", -100),
        sale(13, "2025-03-01", -100, region_id=None),
        sale(14, "2025-03-01", -100, product_id=None),
        sale(15, "2025-03-01", -99),
        sale(16, None, -100),
    ]
    matches = values(
        sales.match_refunds(events(spark, SALES, *sale_rows, *refund_rows)),
        "refund_id",
        "sales_id",
    )
    assert matches == [(11, 2), (12, None), (13, 3), (14, None), (15, None), (16, None)]


def test_pareto_core_products_end_at_eighty_percent_cumulative_share(spark):
    sales_df = events(
        spark,
        SALES,
        *[
            sale(n, amount=amount, product_id=n)
            for n, amount in enumerate([20, 60, 20])
        ],
    )
    pareto_df = sales.compute_product_pareto(
        sales_df, create_df(spark, PRODUCT_PRICE_SCHEMA, [(1, 5), (9, 5)])
    )
    assert values(
        pareto_df, "place", "product_id", "is_listed", "is_core", "cumulative_share"
    ) == [
        (1, 1, True, True, 0.6),
        (2, 0, False, True, 0.8),
        (3, 2, False, False, 1.0),
        (4, 9, True, False, 1.0),
    ]
    assert values(
        sales.rank_top_products(sales_df, limit=2), "place", "product_id"
    ) == [(1, 1), (2, 0)]


def test_top_and_bottom_tiers_get_one_of_nine_sellers_and_none_of_four(spark):
    sale_rows = [
        sale(n, day, employee_id=n)
        for day, count in (("2025-01-31", 9), ("2025-02-01", 4))
        for n in range(count)
    ]
    tiers_df = sales.assign_seller_tiers(events(spark, SALES, *sale_rows)).filter(
        "tier != 'middle'"
    )
    assert values(tiers_df, "month(month_start)", "employee_id", "tier") == [
        (1, 0, "top"),
        (1, 8, "bottom"),
    ]


def test_flash_sale_requires_minimum_orders_and_lift_over_median(spark):
    order_counts = {
        (1, 10): 2,
        (2, 10): 2,
        (3, 10): 9,
        (7, 10): 9,
        (8, 10): 5,
        (8, 11): 4,
        (8, 12): 5,
        (9, 10): 4,
    }
    sale_rows = [
        sale(0, f"2025-01-0{day} {hour}:00")
        for (day, hour), count in order_counts.items()
        for _ in range(count)
    ]
    flash_hours_df = sales.detect_flash_sale_hours(events(spark, SALES, *sale_rows))
    assert values(
        flash_hours_df, "day(window_start)", "hour(window_start)", "lift"
    ) == [(8, 10, 2.5), (8, 12, None)]


def test_sale_joins_to_seller_version_as_of_event_time(spark):
    changes_df = create_change_log_df(
        spark,
        make_employee_change(1, "I", "10:00"),
        make_employee_change(1, "U", "11:00", department="web"),
        make_employee_change(1, "D", "12:00"),
    )
    sale_rows = [sale(1, "09:59"), sale(2, "10:00"), sale(3, "11:00"), sale(4, "12:00")]
    versions_df = sales.with_seller_as_of(events(spark, SALES, *sale_rows), changes_df)
    assert values(versions_df, "sales_id", "seller_status", "department") == [
        (1, "unknown", None),
        (2, "active", "Sales"),
        (3, "active", "web"),
        (4, "left", None),
    ]
    department_profit_df = profit.profit_by_department(
        ledger(spark, sale_rows, [expense(1, "10:30")]), changes_df
    )
    assert values(department_profit_df, "department", "profit") == [
        ("Sales", 90),
        ("Unassigned", 200),
        ("Web", 100),
    ]


def test_audit_assigns_message_to_first_run_at_or_after_it_regardless_of_gap(lake):
    ten_am_ms = int(parse_utc("10:00").timestamp() * 1000)
    run_starts = [
        (2, str(ten_am_ms)),
        (1, str(ten_am_ms)),
        (3, str(ten_am_ms + 3_600_999)),
        (4, "1" + "0" * 15),
        (5, "12a"),
    ]
    runs_df = create_df(
        lake.spark,
        JOB_RUN_SCHEMA,
        [(run_id, 7, "refine", start) for run_id, start in run_starts],
    )
    messages_df = create_sale_messages_df(
        lake.spark,
        ("2020-01-01", sale(1)),
        ("10:00", sale(1, "10:01", -5)),
        ("10:00:00.000001", sale(None)),
        ("11:00:00.999", sale(None)),
        ("11:00:01", sale(2)),
        ("2031-01-01", sale(3)),
    )
    quality.audit_runs(lake, messages_df, runs_df)
    count_columns = (
        "incoming_records",
        "null_sales_id",
        "negative_sales_amount",
        "output_records",
    )
    assert values(
        quality.run_audit_table(lake).read(), "batch_id", "run_id", *count_columns
    ) == [
        (0, 1, 1, 0, 1, 0),
        (1, 2, 0, 0, 0, 0),
        (2, 3, 1, 1, 0, 0),
        (3, 4, 2, 0, 0, 2),
    ]


def test_loss_streak_ends_on_break_even_or_missing_day(spark):
    expense_rows = [
        expense(day, f"2025-01-0{day}", 10 * day) for day in (1, 2, 3, 4, 6, 7, 8)
    ]
    streaks_df = profit.find_loss_streaks(
        ledger(spark, [sale(1, "2025-01-03", 30)], expense_rows)
    )
    assert values(
        streaks_df, "day(first_date)", "loss_days", "total_loss", "worst_day_loss"
    ) == [(1, 2, 30, 20), (6, 3, 210, 80)]


def test_running_profit_resets_on_monday_and_uses_28_day_trailing_window(spark):
    running_df = profit.running(
        ledger(spark, [sale(1, "2025-06-01")], [expense(1, "2025-06-29")])
    )
    actual = values(
        running_df, "day(event_date)", "week_to_date_profit", "trailing_28_profit"
    )
    assert len(actual) == 29 and [*actual[:2], *actual[-2:]] == [
        (1, 100, 100),
        (2, 0, 100),
        (28, 0, 100),
        (29, -10, -10),
    ]


def test_week_over_week_compares_same_days_of_previous_week(spark):
    sale_rows = [
        sale(1, "2025-12-30 23:59", 40),
        sale(2, "2025-12-31"),
        sale(3, "2026-01-06 23:59", 50),
        sale(4, "2026-01-07"),
    ]
    ledger_df = ledger(spark, sale_rows, [expense(1, "2026-01-05")])
    comparison_df = profit.week_over_week(ledger_df, parse_utc("2026-01-06"))
    assert values(
        comparison_df, "revenue", "last_revenue", "profit_change", "revenue_growth"
    ) == [(50, 40, 0, 0.25)]
    company_totals_df = profit.rollup(ledger_df).filter(
        "region_id IS NULL AND grain IN ('month', 'all')"
    )
    assert values(company_totals_df, "grain", "profit") == [
        ("all", 280),
        ("month", 140),
        ("month", 140),
    ]


def test_movement_and_headcount_use_state_transitions_not_cdc_operations(spark):
    changes_df = create_change_log_df(
        spark,
        *(
            make_employee_change(1, "U", "2025-01-01"),
            make_employee_change(1, "I", "2025-01-02"),
            make_employee_change(1, "U", "2025-01-03", region_id=None),
        ),
        *(
            make_employee_change(2, "D", "2025-01-01"),
            make_employee_change(2, "I", "2025-01-02", salary=7),
            make_employee_change(2, "D", "2025-01-03 23:59"),
        ),
    )
    movements = values(
        workforce.compute_headcount_movement(changes_df),
        "region_id",
        "hires",
        "exits",
        "transfers_in",
        "transfers_out",
    )
    assert movements == [(1, 2, 1, 0, 1), (None, 0, 0, 1, 0)]
    headcount_df = workforce.daily_headcount(
        changes_df, date(2025, 1, 2), date(2025, 1, 4)
    )
    assert values(
        headcount_df, "day(as_of_date)", "region_id", "headcount", "total_salary"
    ) == [
        (2, 1, 2, 7),
        (3, None, 1, 0),
        (4, None, 1, 0),
    ]


def test_detects_each_type_of_cdc_inconsistency(spark):
    hire = make_employee_change(1, "I", "02:00")
    valid_update = make_employee_change(1, "U", "04:00", department="Web") | {
        "before": hire["after"]
    }
    rows = [
        make_employee_change(1, "D", "00:00"),
        make_employee_change(1, "D", "01:00"),
        hire,
        hire,
        make_employee_change(1, "I", "03:00"),
        valid_update,
        make_employee_change(1, "D", "05:00"),
    ]
    assert values(
        workforce.find_cdc_inconsistencies(create_change_log_df(spark, *rows)),
        "hour(event_time)",
        "problem",
    ) == [
        (0, "missing_insert"),
        (1, "after_delete"),
        (3, "repeated_insert"),
        (5, "image_mismatch"),
    ]
    field_changes_df = workforce.extract_field_changes(
        create_change_log_df(spark, valid_update, valid_update)
    )
    assert values(
        field_changes_df, "field_name", "old_value", "new_value", "is_immutable"
    ) == [("department", "Sales", "Web", True)]


def test_cohort_retention_treats_first_exit_after_hire_as_permanent(spark):
    retained_changes = [
        make_employee_change(1, "D", "2026-01-01"),
        make_employee_change(1, "I", "2026-01-11 23:59"),
    ]
    churned_changes = [
        make_employee_change(2, "I", "2026-01-05"),
        make_employee_change(2, "D", "2026-01-12"),
        make_employee_change(2, "I", "2026-01-19"),
    ]
    retention_df = workforce.compute_cohort_retention(
        create_change_log_df(spark, *retained_changes, *churned_changes)
    )
    assert values(retention_df, "day(cohort_week)", "weeks_since", "retention") == [
        (5, 0, 1.0),
        (5, 1, 0.5),
        (5, 2, 0.5),
    ]


def test_headcount_projection_repeats_observed_transitions_each_period(spark):
    """Of four employees in region 1, two stay, one moves to region 2 and one leaves, while one is hired."""
    initial_hires = [
        make_employee_change(employee_id, "I", "2025-01-01") for employee_id in range(4)
    ]
    transitions = [
        make_employee_change(0, "U", "2025-02-01", region_id=2),
        make_employee_change(1, "D", "2025-02-01"),
        make_employee_change(9, "I", "2025-02-28"),
    ]
    projection_df = project_headcount(
        create_change_log_df(spark, *initial_hires, *transitions),
        date(2025, 1, 31),
        date(2025, 2, 28),
        periods=2,
    )
    assert to_sorted_rows(projection_df) == [
        (0, 1, 3.0),
        (0, 2, 1.0),
        (1, 1, 2.5),
        (1, 2, 1.75),
        (2, 1, 2.25),
        (2, 2, 2.375),
    ]


def test_salary_benchmark_fits_common_tenure_slope_across_roles(spark):
    """Salary quadruples over the tenure range in one role and is flat in another, so the common slope doubles it."""
    employees = [
        ("a", 11, 100),
        (" A", 1, 400),
        ("b", 11, 100),
        ("b", 1, 100),
        ("c", 5, 777),
        ("c", 5, 0),
    ]
    rows = [
        {
            "employee_id": n,
            "role": role,
            "joining_date": date(2025, 1, day),
            "salary": salary,
        }
        for n, (role, day, salary) in enumerate(employees)
    ]
    ratios = values(
        benchmark_salaries(
            create_df(spark, EMPLOYEE_ROW_SCHEMA, rows), date(2025, 2, 1)
        ),
        "employee_id",
        "pay_ratio",
    )
    assert [ratio**2 for _, ratio in ratios] == pytest.approx([0.5, 2, 2, 0.5, 1])


def test_offset_gaps_are_detected_per_partition(spark):
    positions = [(0, 5), (0, 6), (0, 8), (0, 200_000), (1, 300_000)]
    raw_df = create_df(
        spark,
        RAW_MESSAGE_SCHEMA,
        [
            {"msg_partition": partition, "msg_offset": offset}
            for partition, offset in positions
        ],
    )
    assert values(
        feeds.find_offset_gaps({SALES: raw_df}), "first_missing", "missing_count"
    ) == [(7, 1), (9, 199_991)]


def test_schema_drift_counts_fields_of_well_formed_payloads(spark):
    raw_df = create_raw_messages_df(
        spark, '{"sales_id": null, "channel": "web"}', '{"sales_id": 1}', '{"cut": '
    )
    drift = values(
        feeds.detect_schema_drift({SALES: raw_df}),
        "field_name",
        "is_declared",
        "present",
        "null_values",
        "absent",
    )
    assert drift == [("channel", False, 1, 0, 1), ("sales_id", True, 2, 1, 0)]


def test_reconciliation_assigns_one_outcome_per_message(spark):
    sale_rows = [
        sale(1, amount=1),
        sale(1, amount=2),
        sale(2, amount=-4),
        sale(None, amount=8),
        sale(None, amount=None),
    ]
    outcomes_df = feeds.reconcile_messages(
        {SALES: create_sale_messages_df(spark, *[("12:00", row) for row in sale_rows])}
    )
    assert values(outcomes_df, "outcome", "messages", "total_amount") == [
        ("accepted", 1, 2),
        ("no_id", 2, 8),
        ("rejected", 1, -4),
        ("superseded", 1, 1),
    ]


def test_sale_at_watermark_is_late_and_resend_in_later_hour_is_duplicate(spark):
    later_ingestion = {"ingestion_time": parse_utc("11:00")}
    sales_df = events(
        spark,
        SALES,
        sale(1),
        sale(1, "09:00", 7, **later_ingestion),
        sale(2, "09:00:01", 20, region_id=4, **later_ingestion),
    )
    assert values(
        feeds.compute_late_data_loss(sales_df, [30, 60, 120]),
        "delay_minutes",
        "late_revenue",
    ) == [(30, 27), (60, 7), (120, 0)]
    assert values(
        feeds.reconcile_revenue(sales_df),
        "region_id",
        "appended_revenue",
        "repeat_revenue",
    ) == [(1, 107, 7), (4, 20, 0)]
    orphans_df = feeds.orphan_references(
        {SALES: sales_df}, {"region": create_df(spark, {"region_id": "bigint"}, [(1,)])}
    )
    assert values(orphans_df, "dimension", "missing_id", "total_amount") == [
        ("region", 4, 20)
    ]
