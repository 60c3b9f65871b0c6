"""Maintain three tables from the employee CDC stream: the dimension, the full history and the current staff.

Each batch looks up and writes only the rows of the employees that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import EMPLOYEES, LOG_ORDER
from tillflow.operators import history
from tillflow.operators.latest import latest_per_key
from tillflow.operators.messages import parse_payloads
from tillflow.schemas import EMPLOYEE_SCHEMA, LOG_POSITION_SCHEMA
from tillflow.session import materialize
from tillflow.sources.compacting import UpsertTable
from tillflow.sources.lake import Lake
from tillflow.sources.tables import empty_dataframe
from tillflow.streaming.runner import start_foreach_batch

_STATE_SCHEMA = (
    {"employee_id": "bigint"}
    | EMPLOYEE_SCHEMA
    | {"operation": "string", "event_time": "timestamp"}
)
_INGESTED_STATE_SCHEMA = _STATE_SCHEMA | {
    "ingestion_time": "timestamp",
    "event_id": "string",
}
_SCD2_FLAGS_SCHEMA = {"is_curr": "boolean", "is_del": "boolean"}


def dimension_table(lake: Lake) -> UpsertTable:
    """Return the SCD Type 2 dimension table. Closed versions are immutable, so they are written only once."""
    validity_columns = {"start_date": "date", "end_date": "date"} | _SCD2_FLAGS_SCHEMA
    columns = (
        {"surrogate_key": "string", "employee_id": "bigint"}
        | EMPLOYEE_SCHEMA
        | validity_columns
    )
    return lake.id_table(
        UpsertTable,
        "brz.employee_dimension",
        columns,
        "employee_id",
        final="NOT is_curr",
    )


def read_dimension(lake: Lake) -> DataFrame:
    return dimension_table(lake).rows()


def start_dimension(
    lake: Lake, changes: DataFrame, order: Sequence[str] = history.STATE_ORDER
) -> StreamingQuery:
    """Maintain the SCD Type 2 dimension, adding at most one version per employee per batch.

    While the dimension is empty, a batch loads only each employee's first insert. Later batches apply each
    employee's latest change by ``order``. For a history that keeps every change, see ``start_history``.
    """
    table = dimension_table(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.read_partitions().isEmpty():
            versions_df = history.open_versions(
                history.get_first_hires(batch_df, order)
            )
        else:
            versions_df = history.apply_changes(
                table.earlier_rows(batch_df, batch_id).filter("is_curr"),
                batch_df,
                order,
            )
        table.append(versions_df, batch_id)

    return start_foreach_batch(
        history.filter_valid_changes(changes),
        lake.checkpoint("employee_dimension"),
        merge_batch,
        table.has,
    )


def history_table(lake: Lake) -> UpsertTable:
    """Return the history table. It also stores deletes and ingestion metadata, which are needed to order late changes."""
    columns = _INGESTED_STATE_SCHEMA | {"valid_to": "timestamp"} | _SCD2_FLAGS_SCHEMA
    return lake.id_table(UpsertTable, "slv.employee_history", columns, "employee_id")


def read_history(lake: Lake) -> DataFrame:
    return history.build_scd2_versions(history_table(lake).rows())


def bootstrap_history(lake: Lake, changes: DataFrame) -> None:
    """Backfill the history table from archived changes, written as batch 0."""
    table = history_table(lake)
    if table.has(0):
        raise FileExistsError(
            f"{table.path} is already open; stream further changes into it"
        )
    table.append(history.with_scd2_columns(history.derive_employee_states(changes)), 0)


def start_history(lake: Lake, changes: DataFrame) -> StreamingQuery:
    """Merge changes into the full history. Validity ranges are recomputed only for the employees in a batch, so a
    late change splits an existing version and a redelivered change has no effect.
    """
    table = history_table(lake)
    table.append(empty_dataframe(lake.spark, table.columns), 0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            history.derive_employee_states(batch_df).select(*_INGESTED_STATE_SCHEMA)
        )
        existing_df = table.earlier_rows(updates_df, batch_id + 1).select(
            *_INGESTED_STATE_SCHEMA
        )
        table.append(
            history.with_scd2_columns(existing_df.unionByName(updates_df)), batch_id + 1
        )

    return start_foreach_batch(
        changes,
        lake.checkpoint("employee_history"),
        merge_batch,
        lambda batch_id: table.has(batch_id + 1),
    )


def staff_table(lake: Lake) -> UpsertTable:
    """Return the current staff table. Deletes are kept as tombstones so that an older, late change cannot undo them."""
    return lake.id_table(
        UpsertTable,
        "slv.current_employees",
        _STATE_SCHEMA | LOG_POSITION_SCHEMA,
        "employee_id",
    )


def read_staff(lake: Lake) -> DataFrame:
    staff_df = staff_table(lake).rows().filter("operation != 'D'")
    return staff_df.selectExpr(
        "employee_id", *EMPLOYEE_SCHEMA, "event_time AS changed_at"
    )


def start_staff_upsert(lake: Lake, raw_df: DataFrame) -> StreamingQuery:
    """Upsert each employee's latest change by event time, tolerating out-of-order and duplicate changes."""
    table = staff_table(lake)
    changes = history.filter_valid_changes(
        parse_payloads(raw_df, EMPLOYEES.fields, LOG_POSITION_SCHEMA)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            batch_df.select("employee_id", "after.*", "operation", *LOG_ORDER)
        )
        combined_df = table.earlier_rows(updates_df, batch_id).unionByName(updates_df)
        table.append(latest_per_key(combined_df, ["employee_id"], LOG_ORDER), batch_id)

    return start_foreach_batch(
        changes, lake.checkpoint("current_employees"), upsert_batch, table.has
    )
