"""Persisted daily sketches for estimating distinct counts over any date range without rescanning sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.reports.estimates import build_daily_sketches
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SnapshotTable


def sketch_table(lake: Lake) -> SnapshotTable:
    schema = {
        "event_date": "date",
        "region_id": "bigint",
        "total_orders": "bigint",
        "products": "binary",
        "sellers": "binary",
    }
    return lake.table(SnapshotTable, "gld.daily_sales_sketches", schema)


def store_sketches(lake: Lake, sales_df: DataFrame) -> None:
    sketch_table(lake).replace(build_daily_sketches(sales_df))
