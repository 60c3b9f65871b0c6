"""Tests for shuffles and edge cases when building and reading the employee history. All rows are synthetic."""

from __future__ import annotations

from functools import partial
from unittest.mock import patch

import pytest

from tests.rows import (
    parse_utc,
    make_employee_change,
    create_change_log_df,
    create_df,
    values,
)
from tillflow.operators import history, timeline
from tillflow.sources.compacting import UpsertTable
from tillflow.streaming.employees import bootstrap_history, read_history

ID_VALUE_SCHEMA = {"id": "bigint", "value": "bigint"}


def test_skew_detection_shuffles_only_partial_counts(spark, capsys):
    changes = create_change_log_df(
        spark,
        make_employee_change(1, "I", "2026-01-01"),
        make_employee_change(1, "U", "2026-01-02"),
    )
    with patch.object(
        type(changes), "isEmpty", autospec=True, side_effect=type(changes).isEmpty
    ) as is_empty_spy:
        history.full_history(changes)

    (skewed_keys_df,) = [call.args[0] for call in is_empty_spy.call_args_list]
    skewed_keys_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Window" not in plan
    )


def test_single_batch_history_is_read_without_join(lake, capsys):
    bootstrap_history(
        lake,
        create_change_log_df(
            lake.spark,
            make_employee_change(1, "I", "2026-01-01"),
            make_employee_change(2**30, "I", "2026-01-01"),
        ),
    )
    read_history(lake).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert values(read_history(lake), "employee_id") == [1, 2**30]


@pytest.mark.parametrize(("few", "needs_ranges"), [(100, False), (5, False), (2, True)])
def test_history_handles_duplicates_ties_and_nulls_regardless_of_skew_threshold(
    spark, monkeypatch, few, needs_ranges
):
    monkeypatch.setattr(
        history, "with_adjacent_rows", partial(timeline.with_adjacent_rows, few=few)
    )
    duplicates = [make_employee_change(1, "I", "2026-01-01", salary=1)] * 6
    tied_changes = [
        make_employee_change(1, operation, "2026-01-02", salary=salary)
        for salary, operation in enumerate("UDU", 2)
    ]
    invalid_changes = [
        make_employee_change(None, "U", "2026-01-03"),
        make_employee_change(1, None, "2026-01-03"),
        make_employee_change(1, "U", None),
    ]
    deleted_employee_changes = [
        make_employee_change(2, "D", "2026-01-04")
        | {"ingestion_time": parse_utc("2026-01-09")},
        make_employee_change(2, "I", "2026-01-04"),
    ]
    with patch.object(timeline, "in_ranges", wraps=timeline.in_ranges) as in_ranges_spy:
        versions = history.full_history(
            create_change_log_df(
                spark,
                *duplicates,
                *tied_changes,
                *invalid_changes,
                *deleted_employee_changes,
            )
        )

    assert in_ranges_spy.called == needs_ranges
    assert values(
        versions,
        "employee_id",
        "salary",
        "day(start_date)",
        "day(end_date)",
        "is_curr",
        "is_del",
    ) == [
        (1, 1, 1, 2, False, True),
        (1, 4, 2, None, True, False),
        (2, None, 4, 4, False, True),
    ]


def test_updated_and_unchanged_ranges_keep_duplicates_and_exclude_null_ids(lake):
    table = lake.id_table(UpsertTable, "slv.updated", ID_VALUE_SCHEMA, "id")
    large_id = 2**30
    assert values(table.rows(), *ID_VALUE_SCHEMA) == []
    table.append(
        create_df(
            lake.spark,
            ID_VALUE_SCHEMA,
            [(1, 1), (2, 2), (large_id, 3), (large_id, 3), (None, 4)],
        ),
        0,
    )
    assert values(table.rows(), *ID_VALUE_SCHEMA) == [
        (1, 1),
        (2, 2),
        (large_id, 3),
        (large_id, 3),
    ]
    table.append(create_df(lake.spark, ID_VALUE_SCHEMA, [(1, 5), (1, 5), (None, 6)]), 1)
    assert values(table.rows(), *ID_VALUE_SCHEMA) == [
        (1, 5),
        (1, 5),
        (2, 2),
        (large_id, 3),
        (large_id, 3),
    ]
