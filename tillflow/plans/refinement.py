"""Queries that refine messages and events into facts: validation, quarantine, repair, corrections and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import EXPENSES, FACT_FEEDS, SALES, FactFeed
from tillflow.jobs import compaction, corrections, quality
from tillflow.operators import validation
from tillflow.operators.combine import union_feeds
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.reports.expenses import count_label_variants
from tillflow.session import run_in_parallel
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.replay import replay_incrementally
from tillflow.streaming.drills import inject_failure_after_facts
from tillflow.streaming.refine import (
    FeedRefiner,
    RunIdentity,
    fact_table,
    quality_table,
)
from tillflow.streaming.runner import await_queries


@query
def refine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Process the sales topic into the fact, quarantine and quality tables, and return the facts."""
    return _refine(spark, folder, SALES)


@query
def refine_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Process the expense topic into the fact, quarantine and quality tables, and return the facts."""
    return _refine(spark, folder, EXPENSES)


@query
def refine_sales_restart(
    spark: SparkSession,
    folder: str,
    *,
    cutoffs: Sequence[str] = defaults.RESTART_CUTOFFS,
) -> DataFrame:
    """Refine sales over several runs, with a mid-batch failure and restart in the second, and return the facts."""
    lake = Lake.scratch(spark, "restart")
    runs = replay_incrementally(
        lake, "msg_time", cutoffs, sales=Dataset(spark, folder).raw(SALES)
    )
    for run_no, (raw,) in enumerate(runs, start=1):
        if run_no == 2:
            inject_failure_after_facts(lake, SALES, raw)
        await_queries(FeedRefiner(lake, SALES).start(raw))
    return (
        fact_table(lake, SALES)
        .read()
        .selectExpr("int(batch_id + 1) AS run_no", *SALES.fields)
    )


@query
def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate archived sales to the latest version per key, without validating it."""
    return validation.get_latest_events(Dataset(spark, folder).events(SALES), SALES)


@query
def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, valid sales from the archive."""
    return Dataset(spark, folder).facts(SALES).select(*SALES.fields)


@query
def valid_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, valid expenses from the archive, with normalized labels."""
    return validation.with_normalized_labels(
        Dataset(spark, folder).facts(EXPENSES), EXPENSES
    ).select(*EXPENSES.fields)


@query
def normalize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw expense type variant in the archive with its normalized label."""
    return count_label_variants(Dataset(spark, folder).events(EXPENSES))


@query
def run_audit_record(
    spark: SparkSession,
    folder: str,
    *,
    run_context: RunIdentity = RunIdentity(),
    as_of: datetime = defaults.HOURLY_AS_OF,
) -> DataFrame:
    """Refine the sales topic in one scheduled run and return its data quality record."""
    lake = Lake.scratch(spark, "refine", as_of=as_of)
    await_queries(
        FeedRefiner(lake, SALES, run_context).start(
            Dataset(spark, folder).raw_stream(SALES)
        )
    )
    return quality_table(lake, SALES).read()


@query
def batch_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows, null ids, negative amounts and valid rows across the sales archive."""
    return validation.compute_quality_metrics(
        Dataset(spark, folder).events(SALES), SALES
    )


@query
def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return invalid sales messages with the validation rules they failed."""
    return _read_quarantine(spark, folder, SALES).drop("verdict")


@query
def quarantine_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return expense messages that are rejected or have a null amount."""
    return _read_quarantine(spark, folder, EXPENSES).drop("reasons")


@query
def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair, write and return the invalid sales whose missing region or amount can be derived."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "repair")
    quarantined = validation.filter_rejected_rows(
        validation.get_latest_or_unkeyed_events(dataset.events(SALES), SALES), SALES
    )
    quality.repair_sales(lake, quarantined, dataset.changes(), dataset.prices())
    return quality.recovered_sales_table(lake).read().drop("processed_time")


@query
def sales_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, write and return the data quality record for each scheduled sales run."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "audit")
    quality.audit_runs(lake, dataset.messages(SALES), dataset.job_runs())
    return quality.run_audit_table(lake).read()


@query
def sales_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load archived sales into the current sales table, merge the sales topic into it and return the table."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "corrections")
    corrections.initialize_current_sales(lake, dataset.facts(SALES))
    corrections.merge_corrections(lake, dataset.messages(SALES))
    return corrections.current_sales_table(lake).read().drop("event_date")


@query
def compact_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fact tables in daily batches, compact them and report row and file counts per date."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "compaction")

    def backfill_and_compact(feed: FactFeed) -> DataFrame:
        compaction.backfill_facts(lake, feed, dataset.events(feed))
        report = compaction.compact_facts(lake, feed)
        lake.reclaim(fact_table(lake, feed))
        return report

    return union_feeds(
        dict(
            zip(
                FACT_FEEDS,
                run_in_parallel(
                    spark, [partial(backfill_and_compact, feed) for feed in FACT_FEEDS]
                ),
            )
        )
    )


def _refine(spark: SparkSession, folder: str, feed: FactFeed) -> DataFrame:
    lake = Lake.scratch(spark, "refine")
    await_queries(
        FeedRefiner(lake, feed).start(Dataset(spark, folder).raw_stream(feed))
    )
    return fact_table(lake, feed).read().drop("processed_time", "batch_id")


def _read_quarantine(spark: SparkSession, folder: str, feed: FactFeed) -> DataFrame:
    lake = Lake.scratch(spark, "quarantine")
    quality.quarantine_messages(lake, feed, Dataset(spark, folder).messages(feed))
    return quality.invalid_message_table(lake, feed).read().drop("processed_time")
