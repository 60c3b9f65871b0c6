"""Many-to-one joins that tolerate key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

BROADCAST_ID_LIMIT = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a derived ``lookup_df`` that has at most one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small enough at runtime, and otherwise splits
    skewed partitions. It can do neither when the table comes directly from an aggregation or window on the join key,
    so the rebalance hint inserts a separate shuffle first.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def filter_by_batch_ids(
    df: DataFrame, batch: DataFrame, key: str, broadcast_limit: int = BROADCAST_ID_LIMIT
) -> DataFrame:
    """Filter a large ``df`` to the rows whose integer ``key`` appears in ``batch``. Triggers a count of the batch."""
    ids = batch.select(key).dropna()
    return semi_join(df, ids, ids.count(), broadcast_limit)


def semi_join(
    df: DataFrame,
    ids: DataFrame,
    id_count: int,
    broadcast_limit: int = BROADCAST_ID_LIMIT,
) -> DataFrame:
    """Keep the rows that match ``ids``. Up to ``broadcast_limit`` ids are broadcast to avoid shuffling ``df``."""
    hinted_ids = (
        F.broadcast(ids)
        if id_count <= broadcast_limit
        else ids.distinct().hint("rebalance")
    )
    return df.join(hinted_ids, ids.columns, "left_semi").select(*df.columns)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task. Keys must not be null."""
    df = materialize(df)
    per_group = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, per_group, keys)
