"""Jobs that quarantine invalid messages, recover quarantined sales and backfill quality metrics for past runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.feeds import LOG_ORDER, SALES, FactFeed
from tillflow.functions.dates import DAY, from_epoch_millis, time_bucket
from tillflow.operators.history import with_employee_as_of
from tillflow.operators.latest import latest_per_key
from tillflow.operators.validation import (
    failed_rule_names,
    compute_quality_metrics,
    quality_aggregates,
    filter_rejected_rows,
    filter_valid_rows,
    verdict,
    with_normalized_labels,
)
from tillflow.schemas import LOG_POSITION_SCHEMA, PROCESSED_TIME_SCHEMA
from tillflow.session import run_in_parallel, materialize
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SnapshotTable
from tillflow.streaming.refine import quality_table, stage_audit_columns


def invalid_message_table(lake: Lake, feed: FactFeed) -> SnapshotTable:
    schema = (
        LOG_POSITION_SCHEMA
        | feed.fields
        | {"reasons": "string", "verdict": "string"}
        | PROCESSED_TIME_SCHEMA
    )
    return lake.table(SnapshotTable, f"brz.{feed.entity}_invalid_messages", schema)


def quarantine_messages(lake: Lake, feed: FactFeed, messages_df: DataFrame) -> None:
    """Store every invalid parsed message, including duplicates, with its log position so that it can be replayed.

    ``reasons`` lists the failed rules. ``verdict`` is 'unknown_amount' if only the amount is missing, else 'rejected'.
    """
    validation_cols = {
        "reasons": failed_rule_names(feed),
        "verdict": F.when(verdict(feed).isNull(), "unknown_amount").otherwise(
            "rejected"
        ),
    }
    invalid_df = with_normalized_labels(
        filter_rejected_rows(messages_df, feed), feed
    ).withColumns(validation_cols)
    invalid_message_table(lake, feed).replace(lake.stamp(invalid_df))


def recovered_sales_table(lake: Lake) -> SnapshotTable:
    return lake.table(
        SnapshotTable,
        "slv.recovered_sales",
        SALES.fields | {"repaired": "string"} | PROCESSED_TIME_SCHEMA,
    )


def unrecovered_sales_table(lake: Lake) -> SnapshotTable:
    return lake.table(
        SnapshotTable,
        "brz.unrecovered_sales",
        SALES.fields | {"reasons": "string"} | PROCESSED_TIME_SCHEMA,
    )


def repair_sales(
    lake: Lake,
    quarantined_df: DataFrame,
    employee_changes_df: DataFrame,
    prices_df: DataFrame,
) -> None:
    """Split quarantined sales into recovered rows and unrecoverable rows, which keep their original values.

    A missing region is filled with the seller's region as of the sale, and a missing amount with catalog price times
    quantity. ``repaired`` records what was filled: 'region', 'amount' or 'both'. Every run overwrites both tables.
    """
    imputed_cols = {
        "region_id": F.coalesce("region_id", "employee.region_id"),
        "sales_amount": F.coalesce("sales_amount", F.expr("unit_price * quantity")),
    }
    repair_type = (
        F.when(F.isnotnull("region_id"), "amount")
        .when(F.isnotnull("sales_amount"), "region")
        .otherwise("both")
    )
    imputed_df = materialize(
        with_employee_as_of(
            quarantined_df.select(*SALES.fields), employee_changes_df, ["region_id"]
        )
        .join(prices_df, "product_id", "left")
        .withColumns(
            {"original": F.struct(*SALES.fields), "repaired": repair_type}
            | imputed_cols
        )
        .drop("employee", "unit_price")
    )
    recovered_df = filter_valid_rows(imputed_df, SALES)
    unrecovered_df = (
        filter_rejected_rows(imputed_df, SALES)
        .select("original.*")
        .withColumn("reasons", failed_rule_names(SALES))
    )
    run_in_parallel(
        lake.spark,
        [
            partial(recovered_sales_table(lake).replace, lake.stamp(recovered_df)),
            partial(unrecovered_sales_table(lake).replace, lake.stamp(unrecovered_df)),
        ],
    )


def run_audit_table(lake: Lake) -> SnapshotTable:
    run_schema = {
        "job_id": "bigint",
        "task_name": "string",
        "run_id": "bigint",
        "batch_id": "bigint",
    }
    return lake.table(
        SnapshotTable,
        "slv.sales_run_metrics",
        run_schema | quality_table(lake, SALES).columns,
    )


def audit_runs(lake: Lake, messages_df: DataFrame, job_runs_df: DataFrame) -> None:
    """Rebuild one row of quality metrics per scheduled run from the parsed sales in ``messages_df``.

    Each message is assigned to the first run that starts at or after its arrival. Runs without messages get zero counts.
    """
    runs_df = _number_runs(job_runs_df)
    latest_df = latest_per_key(
        _with_run_id(materialize(messages_df), runs_df),
        ["run_id", "sales_id"],
        LOG_ORDER,
    )
    metrics_df = (
        runs_df.join(
            compute_quality_metrics(latest_df, SALES, "run_id"), "run_id", "left"
        )
        .fillna(0, list(quality_aggregates(SALES)))
        .withColumns(
            {
                "job_start_ts": F.date_trunc("second", "start"),
                "run_date": F.to_date("start"),
            }
        )
        .withColumns(stage_audit_columns(lake, SALES))
    )
    run_audit_table(lake).replace(metrics_df)


def _number_runs(job_runs_df: DataFrame) -> DataFrame:
    """Number runs by start time. The run count grows with time, not sales volume, so a single-partition sort is fine."""
    start_window = Window.orderBy("start", "run_id")
    return (
        job_runs_df.withColumn("start", from_epoch_millis(F.col("run_start")))
        .filter("start IS NOT NULL")
        .withColumns(
            {
                "batch_id": F.row_number().over(start_window).cast("bigint") - 1,
                "previous_start": F.lag("start").over(start_window),
            }
        )
    )


def _with_run_id(messages_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add ``run_id`` by joining on day, comparing each message only with that day's runs and the first later run."""
    days_df = messages_df.select(time_bucket("msg_time", DAY).alias("day")).distinct()
    run_struct = F.struct("start", "run_id", "previous_start")
    daily_runs_df = runs_df.select(
        time_bucket("start", DAY).alias("day"), run_struct.alias("run")
    )
    # In descending order, a day's placeholder row precedes its runs, so it is filled with the first run after that day.
    backfill_window = Window.orderBy(
        F.desc("day"), F.desc_nulls_first("run")
    ).rowsBetween(Window.unboundedPreceding, 0)
    candidate_runs_df = daily_runs_df.unionByName(
        days_df, allowMissingColumns=True
    ).withColumn("run", F.last("run", True).over(backfill_window))
    return (
        messages_df.withColumn("day", time_bucket("msg_time", DAY))
        .join(candidate_runs_df.select("day", "run.*"), "day")
        .filter(
            "msg_time <= start AND (previous_start IS NULL OR msg_time > previous_start)"
        )
    )
