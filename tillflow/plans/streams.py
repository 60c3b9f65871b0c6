"""Queries that run the streaming summaries and the hourly job over stored topics and archives."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.clock import instant
from tillflow.feeds import (
    EMPLOYEES,
    EXPENSES,
    FACT_FEEDS,
    REGIONS,
    SALES,
    FactFeed,
    Feed,
)
from tillflow.jobs.finance import week_snapshot_table
from tillflow.jobs.hourly import HourlyJob
from tillflow.operators.combine import union_all
from tillflow.operators.validation import get_latest_events
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.session import run_in_parallel, materialize
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.replay import (
    append_incrementally,
    replay_as_streams,
    replay_incrementally,
    replay_topics,
    split_by_arrival,
)
from tillflow.streaming import dedup, sellers, totals
from tillflow.streaming.employees import read_dimension
from tillflow.streaming.refine import fact_rows, fact_table, quarantine_table
from tillflow.streaming.runner import await_queries
from tillflow.streaming.summaries import (
    DAILY_PROFIT,
    HOURLY_SUMMARIES,
    HOURLY_EXPENSES,
    HOURLY_PROFIT,
    HOURLY_SALES,
    SLIDING_REVENUE,
)


@query
def medallion_run(
    spark: SparkSession, folder: str, *, as_of: datetime = defaults.HOURLY_AS_OF
) -> DataFrame:
    """Run the full hourly job once over the four topics and return its daily profit table."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "hourly", as_of=as_of)
    HourlyJob(lake, dataset.topics).run()
    return DAILY_PROFIT.table(lake).read()


@query
def medallion_incremental_runs(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[str] = defaults.INCREMENTAL_CUTOFFS,
) -> DataFrame:
    """Process the topics incrementally, reading only new messages in each run, and return the hourly profit."""
    lake = Lake.scratch(spark, "hourly")
    for job in _run_hourly_refinement(
        lake, Dataset(spark, folder), cuts, *FACT_FEEDS, REGIONS
    ):
        job.summarize([HOURLY_PROFIT])
    return HOURLY_PROFIT.table(lake).read().drop("date", "window_end", "profit_margin")


@query
def medallion_employee_dimension(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[str] = defaults.INCREMENTAL_CUTOFFS,
) -> DataFrame:
    """Process the employee topic incrementally and return the resulting SCD Type 2 dimension."""
    lake = Lake.scratch(spark, "hourly")
    for job in _run_hourly_refinement(lake, Dataset(spark, folder), cuts, EMPLOYEES):
        job.update_employees()
    return read_dimension(lake)


@query
def medallion_quarantine(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[str] = defaults.INCREMENTAL_CUTOFFS,
) -> DataFrame:
    """Ingest and refine sales and expenses incrementally and return the records quarantined by each run."""
    lake = Lake.scratch(spark, "hourly")
    list(_run_hourly_refinement(lake, Dataset(spark, folder), cuts, *FACT_FEEDS))
    sales, expenses = (
        quarantine_table(lake, feed)
        .read()
        .withColumnsRenamed({feed.key: "record_id", feed.amount: "amount"})
        .selectExpr("*", f"'{feed.entity}' AS entity", "int(batch_id + 1) AS run_no")
        for feed in FACT_FEEDS
    )
    fields = [
        "employee_id",
        "region_id",
        "product_id",
        "quantity",
        "expense_type",
        "amount",
        "event_time",
    ]
    return sales.unionByName(expenses, allowMissingColumns=True).select(
        "entity", "run_no", "record_id", *fields
    )


@query
def medallion_catalog_tables(
    spark: SparkSession,
    folder: str,
    *,
    catalog: str = "spark_catalog",
    table_format: str = "parquet",
    cuts: Sequence[str] = defaults.INCREMENTAL_CUTOFFS,
    as_of: datetime = defaults.HOURLY_AS_OF,
) -> DataFrame:
    """Run the full hourly job incrementally on catalog tables and return the weekly snapshot after each run."""
    dataset = Dataset(spark, folder)
    scratch_lake = Lake.scratch(spark, "catalog")
    # Use a unique schema prefix per call to avoid collisions with tables from earlier calls.
    catalog_args = table_format, catalog, f"run_{uuid.uuid4().hex}_"
    raw = {feed: dataset.raw(feed) for feed in (*FACT_FEEDS, EMPLOYEES)}
    snapshots = []
    for topics, run_time in zip(
        replay_topics(scratch_lake, raw, cuts, others=dataset.topics),
        map(instant, [*cuts, as_of]),
    ):
        lake = Lake(
            spark,
            scratch_lake.root,
            scratch_lake.checkpoints,
            scratch_lake.env,
            run_time,
            *catalog_args,
        )
        HourlyJob(lake, topics).run()
        snapshot = spark.table(week_snapshot_table(lake).identifier)
        snapshots.append(
            materialize(snapshot.select(F.lit(run_time.date()).alias("run_date"), "*"))
        )
    return union_all(snapshots)


@query
def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales facts and return the finalized hourly windows of the sales summary."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "summary")
    (sales,) = _replay_facts(lake, dataset, SALES)
    HOURLY_SALES.update(lake, sales, cities=dataset.cities())
    return HOURLY_SALES.table(lake).read()


@query
def stream_hourly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the expense facts and return the finalized hourly windows of the expense summary."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "summary")
    (expenses,) = _replay_facts(lake, dataset, EXPENSES)
    HOURLY_EXPENSES.update(lake, expenses, cities=dataset.cities())
    return HOURLY_EXPENSES.table(lake).read()


@query
def stream_hourly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales and expense facts together and return the finalized hourly windows of the profit summary."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "summary")
    sales, expenses = _replay_facts(lake, dataset, SALES, EXPENSES)
    HOURLY_PROFIT.update(lake, sales, expenses, cities=dataset.cities())
    return HOURLY_PROFIT.table(lake).read()


@query
def stream_daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales and expense facts together and return the finalized daily windows of the profit summary."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "summary")
    sales, expenses = _replay_facts(lake, dataset, SALES, EXPENSES)
    DAILY_PROFIT.update(lake, sales, expenses, cities=dataset.cities())
    return DAILY_PROFIT.table(lake).read()


@query
def stream_sliding_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales facts and return orders and revenue per region over a 24-hour window that slides hourly."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "summary")
    (sales,) = _replay_facts(lake, dataset, SALES)
    SLIDING_REVENUE.update(lake, sales)
    return SLIDING_REVENUE.table(lake).read().drop("date", "city")


@query
def stream_late_data(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[str] = defaults.LATE_DATA_CUTOFFS,
) -> DataFrame:
    """Aggregate sales incrementally, dropping duplicates and late facts, and return the hourly windows."""
    lake = Lake.scratch(spark, "late")
    for streams in _replay_facts_incrementally(
        lake, Dataset(spark, folder), cuts, SALES
    ):
        HOURLY_SALES.update(lake, streams[SALES])
    return (
        HOURLY_SALES.table(lake)
        .read()
        .select("window_start", "region_id", "total_orders", "total_revenue")
    )


@query
def stream_late_rows(
    spark: SparkSession,
    folder: str,
    *,
    cuts: Sequence[str] = defaults.LATE_DATA_CUTOFFS,
) -> DataFrame:
    """Update the three hourly summaries incrementally and return the number of late facts dropped in each run."""
    lake = Lake.scratch(spark, "late")
    for streams in _replay_facts_incrementally(
        lake, Dataset(spark, folder), cuts, *FACT_FEEDS
    ):
        run_in_parallel(
            spark,
            [
                partial(summary.update, lake, *map(streams.get, summary.feeds))
                for summary in HOURLY_SUMMARIES
            ],
        )
    metrics = [
        summary.lateness_table(lake).read().withColumn("summary", F.lit(summary.name))
        for summary in HOURLY_SUMMARIES
    ]
    metric_columns = ["watermark", "incoming_rows", "late_rows"]
    return union_all(metrics).selectExpr(
        "int(batch_id + 1) AS run_no", "summary", *metric_columns
    )


@query
def stream_dedup_sales(
    spark: SparkSession, folder: str, *, cuts: Sequence[str] = defaults.ARCHIVE_CUTOFFS
) -> DataFrame:
    """Deduplicate the sale event stream over several runs and return the first valid arrival of each sale."""
    lake = Lake.scratch(spark, "dedup")
    for (events,) in replay_incrementally(
        lake, "ingestion_time", cuts, sales=Dataset(spark, folder).events(SALES)
    ):
        await_queries(dedup.start_event_deduplication(lake, events))
    return dedup.first_arrivals_table(lake).rows()


@query
def stream_dedup_bounded(
    spark: SparkSession, folder: str, *, cuts: Sequence[str] = defaults.ARCHIVE_CUTOFFS
) -> DataFrame:
    """Deduplicate the sale event stream over several runs with TTL-bounded state and return the remaining events."""
    lake = Lake.scratch(spark, "dedup")
    for (events,) in replay_incrementally(
        lake, "ingestion_time", cuts, sales=Dataset(spark, folder).events(SALES)
    ):
        await_queries(dedup.start_ttl_deduplication(lake, events))
    return dedup.ttl_deduplicated_sales_table(lake).read().drop("batch_id")


@query
def stream_weekly_profit_upsert(
    spark: SparkSession, folder: str, *, cuts: Sequence[str] = defaults.ARCHIVE_CUTOFFS
) -> DataFrame:
    """Stream sales, expenses and their corrections over several runs and return the upserted weekly profit table."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "weekly")
    archives = {feed.entity: dataset.events(feed) for feed in FACT_FEEDS}
    for sales, expenses in replay_incrementally(
        lake, "ingestion_time", cuts, **archives
    ):
        await_queries(totals.start_weekly_profit(lake, sales, expenses))
    return totals.weekly_profit_table(lake).read().drop("facts")


@query
def stream_quality_alerts(
    spark: SparkSession, folder: str, *, cuts: Sequence[str] = defaults.TOPIC_CUTOFFS
) -> DataFrame:
    """Monitor the sales and expense topics over several runs and return the hourly rate of invalid messages."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "alerts")
    for sales, expenses in replay_incrementally(
        lake, "msg_time", cuts, sales=dataset.raw(SALES), expenses=dataset.raw(EXPENSES)
    ):
        await_queries(
            totals.start_quality_alerts(lake, {SALES: sales, EXPENSES: expenses})
        )
    return totals.quality_alert_table(lake).read().drop("msg_date")


@query
def stream_seller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales facts and return the closed session windows for each seller."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "sessions")
    (sales,) = _replay_facts(lake, dataset, SALES)
    await_queries(sellers.start_sessions(lake, sales))
    return sellers.session_table(lake).read()


@query
def stream_commission_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join the commission and sales streams and return each commission with its employee's recent sales."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "commissions")
    sales, expenses = _replay_facts(lake, dataset, SALES, EXPENSES)
    await_queries(sellers.start_commission_matching(lake, sales, expenses))
    return sellers.commission_table(lake).read().drop("batch_id")


def _replay_facts(lake: Lake, dataset: Dataset, *feeds: FactFeed) -> list[DataFrame]:
    """Replay the archived facts as one stream per feed, with all rows available up front."""
    return replay_as_streams(
        lake,
        **{feed.entity: dataset.facts(feed).select(*feed.fields) for feed in feeds},
    )


def _replay_facts_incrementally(
    lake: Lake, dataset: Dataset, cuts: Sequence[str], *feeds: FactFeed
) -> Iterator[dict[FactFeed, DataFrame]]:
    """Yield the fact tables as streams, appending the next batch of archived facts on each iteration."""
    batches = {
        fact_table(lake, feed): [
            fact_rows(lake, feed, get_latest_events(event_batch, feed))
            for event_batch in split_by_arrival(
                dataset.events(feed), "ingestion_time", cuts
            )
        ]
        for feed in feeds
    }
    return (
        dict(zip(feeds, streams))
        for streams in append_incrementally(lake.spark, batches)
    )


def _run_hourly_refinement(
    lake: Lake, dataset: Dataset, cuts: Sequence[str], *feeds: Feed
) -> Iterator[HourlyJob]:
    """Yield the hourly job after it ingests and refines each batch of messages. All regions load in the first batch."""
    raw = {feed: dataset.raw(feed) for feed in feeds if feed is not REGIONS}
    for topics in replay_topics(lake, raw, cuts, others=dataset.topics):
        job = HourlyJob(lake, topics)
        job.ingest(feeds)
        job.refine(feeds)
        yield job
