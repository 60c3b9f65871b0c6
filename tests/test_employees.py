"""Tests for the dimension, history and current-state tables built from the employee CDC stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.rows import (
    append_to_stream,
    make_employee_change,
    create_change_log_df,
    delete_last_commit,
    create_raw_messages_df,
    values,
)
from tillflow.operators.history import full_history
from tillflow.sources.dataset import Dataset
from tillflow.streaming import employees
from tillflow.streaming.runner import await_queries

VERSION_COLUMNS = (
    "employee_id",
    "day(start_date)",
    "day(end_date)",
    "is_curr",
    "is_del",
)


def make_change_on_day(day: int, operation: str, employee_id: int = 1) -> dict:
    return make_employee_change(employee_id, operation, f"2026-01-{day:02}", salary=day)


def build_dimension_rows(lake, *batches):
    for batch in batches:
        await_queries(
            employees.start_dimension(
                lake, append_to_stream(lake, create_change_log_df(lake.spark, *batch))
            )
        )
    return values(employees.read_dimension(lake), *VERSION_COLUMNS)


def test_empty_dimension_loads_only_earliest_inserts(lake):
    no_inserts = [make_change_on_day(1, "U"), make_change_on_day(1, "D", 2)]
    assert build_dimension_rows(
        lake,
        no_inserts,
        [
            make_change_on_day(3, "I"),
            make_change_on_day(2, "I"),
            make_change_on_day(4, "U"),
        ],
    ) == [(1, 2, None, True, False)]


def test_dimension_applies_only_latest_change_per_employee_in_batch(lake):
    hires = [make_change_on_day(2, "I", employee_id) for employee_id in (1, 2, 3, 4)]
    updates = [make_change_on_day(3, "U"), make_change_on_day(4, "U")]
    deletion = make_change_on_day(5, "D", 2)
    rehire = make_change_on_day(2, "I", 3)
    backdated_update = make_change_on_day(1, "U", 4)
    unmatched_changes = [
        make_change_on_day(6, "U", 5),
        make_change_on_day(6, "D", 6),
        make_change_on_day(6, "u", 7),
    ]
    assert build_dimension_rows(
        lake, hires, [*updates, deletion, rehire, backdated_update, *unmatched_changes]
    ) == [
        *[(1, 2, 4, False, False), (1, 4, None, True, False)],
        (2, 2, 5, False, True),
        *[(3, 2, None, True, False)] * 2,
        *[(4, 1, None, True, False), (4, 2, 1, False, False)],
        (5, 6, None, True, False),
    ]


def test_dimension_batch_replay_is_idempotent(lake):
    rows_before_replay = build_dimension_rows(
        lake, [make_change_on_day(1, "I")], [make_change_on_day(2, "U")]
    )
    delete_last_commit(lake, "employee_dimension")
    assert build_dimension_rows(lake, []) == rows_before_replay


def test_history_splits_version_on_late_change_and_ignores_duplicates(lake):
    employees.bootstrap_history(
        lake,
        create_change_log_df(
            lake.spark,
            make_change_on_day(1, "I"),
            make_change_on_day(9, "D"),
            make_change_on_day(1, "I", 2),
        ),
    )
    late_changes = append_to_stream(
        lake,
        create_change_log_df(
            lake.spark, make_change_on_day(5, "U"), make_change_on_day(1, "I")
        ),
    )
    await_queries(employees.start_history(lake, late_changes))
    delete_last_commit(lake, "employee_history")
    await_queries(employees.start_history(lake, late_changes))

    expected = [
        (1, 1, 5, False, False),
        (1, 5, 9, False, True),
        (2, 1, None, True, False),
    ]
    assert values(employees.read_history(lake), *VERSION_COLUMNS) == expected
    with pytest.raises(FileExistsError):
        employees.bootstrap_history(lake, create_change_log_df(lake.spark))


def test_full_history_is_independent_of_batch_boundaries(lake, odd):
    changes = Dataset(lake.spark, odd).changes()
    for bucket in range(3):
        await_queries(
            employees.start_history(
                lake,
                append_to_stream(
                    lake, changes.filter(f"pmod(hash(event_id), 3) = {bucket}")
                ),
            )
        )
    assert_tables_equal(employees.read_history(lake), full_history(changes))


def test_stale_change_does_not_overwrite_or_restore_employee(lake):
    def run_upsert(*messages):
        await_queries(
            employees.start_staff_upsert(
                lake,
                append_to_stream(lake, create_raw_messages_df(lake.spark, *messages)),
            )
        )

    run_upsert(
        make_change_on_day(5, "U"),
        make_change_on_day(5, "D", 2),
        make_change_on_day(5, "D", 3),
    )
    delete_last_commit(lake, "current_employees")
    run_upsert(
        make_change_on_day(4, "U"),
        make_change_on_day(4, "U", 2),
        make_change_on_day(6, "I", 3),
    )
    assert values(employees.read_staff(lake), "employee_id", "salary") == [
        (1, 5),
        (3, 6),
    ]


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (employees.start_dimension, employees.dimension_table),
        (employees.start_history, employees.history_table),
    ],
)
def test_batch_writes_only_changed_employees(lake, start, table):
    def replicate_change(event, id_step):
        return create_change_log_df(lake.spark, event).withColumn(
            "employee_id", F.expr(f"explode(sequence(1L, 100000L, {id_step}L))")
        )

    for changes in (
        replicate_change(make_change_on_day(1, "I"), 1),
        replicate_change(make_change_on_day(2, "U"), 500),
    ):
        await_queries(start(lake, append_to_stream(lake, changes)))
    assert table(lake).read_batch(table(lake).next_number() - 1).count() == 400
    assert table(lake).rows().count() == 100_200
