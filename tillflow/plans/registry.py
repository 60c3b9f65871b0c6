"""Registry of named queries and the reference SQL that defines their results independently of Spark."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {}

_SQL_DIR = files("tillflow.plans") / "sql"


def query(func: Query) -> Query:
    """Register a function in ``QUERIES`` under its name."""
    QUERIES[func.__name__] = func
    return func


def equivalent_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL over the dataset tables, or None if it has no SQL equivalent."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        with_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the views in ``shared_definitions.sql`` to make a statement self-contained."""
    return f"{(_SQL_DIR / 'shared_definitions.sql').read_text('utf-8')}SELECT * FROM (\n{statement})"
