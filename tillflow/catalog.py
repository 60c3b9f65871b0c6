"""Registry of all tables that the jobs can write to a lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.feeds import FACT_FEEDS
from tillflow.jobs import corrections, finance, hourly, producers, quality, sketches
from tillflow.session import get_scratch_root
from tillflow.sources.files import HadoopDirectory
from tillflow.sources.lake import Lake
from tillflow.sources.tables import VersionedTable, Table
from tillflow.streaming import dedup, employees, sellers, summaries, totals


def get_tables(lake: Lake) -> dict[str, Table]:
    """The lake's tables under their names, such as ``gld.daily_profit``, whether or not they have been written."""
    tables = [
        *hourly.hourly_tables(lake),
        summaries.SLIDING_REVENUE.table(lake),
        *(summary.lateness_table(lake) for summary in summaries.TUMBLING_SUMMARIES),
        *(summary.admitted_table(lake) for summary in summaries.TUMBLING_SUMMARIES),
        *(dedup.deduplicated_facts_table(lake, feed) for feed in FACT_FEEDS),
        employees.history_table(lake),
        employees.staff_table(lake),
        dedup.first_arrivals_table(lake),
        dedup.ttl_deduplicated_sales_table(lake),
        dedup.recent_ids_table(lake),
        sellers.session_table(lake),
        sellers.commission_table(lake),
        sellers.pending_matches_table(lake),
        totals.weekly_profit_table(lake),
        totals.fact_version_table(lake),
        totals.quality_alert_table(lake),
        finance.week_snapshot_table(lake),
        finance.ledger_table(lake),
        finance.published_days_table(lake),
        *(quality.invalid_message_table(lake, feed) for feed in FACT_FEEDS),
        quality.recovered_sales_table(lake),
        quality.unrecovered_sales_table(lake),
        quality.run_audit_table(lake),
        corrections.current_sales_table(lake),
        corrections.sale_state_table(lake),
        producers.counter_table(lake),
        sketches.sketch_table(lake),
    ]
    return {table.name: table for table in tables}


def register_views(lake: Lake) -> None:
    """Make the tables, as they are now, available to Spark SQL: ``gld.daily_profit`` as ``gld_daily_profit``."""
    for name, table in get_tables(lake).items():
        table.read().createOrReplaceTempView(name.replace(".", "_"))


def obsolete_folders(lake: Lake) -> list[str]:
    """Return the folders and files that are safe to delete while no job is running."""
    versioned_tables = [
        table
        for table in get_tables(lake).values()
        if isinstance(table, VersionedTable)
    ]
    return [folder for table in versioned_tables for folder in table.obsolete_folders()]


def list_scratch_folders(spark: SparkSession) -> list[str]:
    """List the folders that jobs and queries have left under the shared scratch root.

    They are safe to delete once those jobs and queries have finished and their results are no longer needed.
    """
    return [
        f"{get_scratch_root(spark)}/{name}"
        for name in HadoopDirectory(spark, get_scratch_root(spark)).names("")
    ]
