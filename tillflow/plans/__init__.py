"""Predefined queries. Each takes a SparkSession and a dataset folder, runs one job or report and returns its result.

Queries that write data use a new lake under ``spark.checkpoint.dir`` and return the table read back from it. As-of
timestamps and reporting periods are keyword arguments, with default values defined in ``defaults``.
"""

from tillflow.plans import (
    employees,
    feeds,
    forecasts,
    ingestion,
    profit,
    refinement,
    sales,
    streams,
)
from tillflow.plans.registry import QUERIES, equivalent_sql

__all__ = [
    "QUERIES",
    "employees",
    "equivalent_sql",
    "feeds",
    "forecasts",
    "ingestion",
    "profit",
    "refinement",
    "sales",
    "streams",
]
