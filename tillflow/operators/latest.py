"""Select the top N, latest or earliest rows per key.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each map task therefore
emits only its local top rows, so a hot key costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns. Nulls sort earliest, and null keys form one group."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order], 1).drop("place")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by the ``order`` columns. Nulls sort earliest, and null keys form one group."""
    return top_n_per_key(df, keys, [F.asc(name) for name in order], 1).drop("place")
