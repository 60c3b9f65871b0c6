"""Union and upsert helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.feeds import Feed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union one DataFrame per feed, with the feed's name in a leading ``entity`` column."""
    return union_all(
        df.select(F.lit(feed.entity).alias("entity"), "*")
        for feed, df in dfs_by_feed.items()
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` (SCD type 1). ``source`` must have the same columns and one row per key.

    Every matching target row is overwritten with the source values, including nulls, so duplicate keys in the target
    are preserved. Unmatched source rows are inserted.
    """
    keys = list(keys)
    unchanged = target.join(source, keys, "left_anti")
    upserted = source.join(target.select(*keys), keys, "left")
    return unchanged.unionByName(upserted).select(*target.columns)
