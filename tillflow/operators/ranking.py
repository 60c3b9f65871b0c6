"""Exact ranks and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.lookup import lookup_join
from tillflow.session import materialize


def in_ranges(
    rows: DataFrame, order: Sequence[Column | str], ranges: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``_range``, which increases with ``order``.

    Partitions are evenly sized however skewed the value distribution is. There are at most ``ranges`` of them, which
    defaults to the session's number of shuffle partitions. The result is materialized because the range boundaries
    are sampled and could change on recomputation.
    """
    partitioned = (
        rows.repartitionByRange(ranges, *order)
        if ranges
        else rows.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def with_rank_and_running_weight(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], weight_col: str
) -> DataFrame:
    """Add each row's 1-based rank in its group (``place``) and its inclusive ``running_weight``, along with
    ``group_size`` and ``group_weight``. Group columns and weights must not be null.

    Each range partition ranks its rows locally, then adds the totals of the preceding partitions as offsets. The
    offsets table has only one row per partition and group.
    """
    partitioned = in_ranges(rows, [*group_cols, *order])

    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_range")
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("size"), F.sum(weight_col).alias("weight"))
        .select(
            *group_cols,
            "_range",
            (F.sum("size").over(cumulative_window) - F.col("size")).alias(
                "_rows_before"
            ),
            (F.sum("weight").over(cumulative_window) - F.col("weight")).alias(
                "_weight_before"
            ),
            F.sum("size").over(group_window).alias("group_size"),
            F.sum("weight").over(group_window).alias("group_weight"),
        )
    )

    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned, offsets, [*group_cols, "_range"])
        .withColumns(
            {
                "place": F.col("_rows_before") + F.row_number().over(local_window),
                "running_weight": F.col("_weight_before")
                + F.sum(weight_col).over(local_window),
            }
        )
        .drop("_range", "_rows_before", "_weight_before")
    )
