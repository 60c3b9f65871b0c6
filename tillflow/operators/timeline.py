"""Skew-tolerant lag/lead and as-of joins over each key's ordered rows.

A window partitioned by key alone would sort all rows of a hot key on one core. These operators split the rows into
slices and process each slice first, so only boundary rows have to be combined across slices. Timelines are split by
row count rather than by time interval, so bursts and tied timestamps are distributed like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.latest import latest_per_key
from tillflow.operators.lookup import lookup_join
from tillflow.operators.ranking import in_ranges
from tillflow.session import materialize


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of ``columns`` per key as structs, null if there is no such row.

    ``slices`` assigns each row a slice number, which must be non-null and non-decreasing in ``order``. ``keep`` is a
    filter on the result; it is also applied early, so most rejected rows skip the second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    values = F.struct(*columns)
    is_boundary = F.expr("previous IS NULL OR next IS NULL")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order)
    return (
        rows.withColumns({"_slice": slices, "_seen": values})
        .withColumns(
            {
                "previous": F.lag("_seen").over(slice_window),
                "next": F.lead("_seen").over(slice_window),
            }
        )
        .filter(is_boundary | keep)
        .withColumn("_inner_slice", F.when(~is_boundary, F.col("_slice")))
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag("_seen").over(boundary_window)
                ),
                "next": F.coalesce("next", F.lead("_seen").over(boundary_window)),
            }
        )
        .filter(keep)
        .drop("_slice", "_inner_slice", "_seen")
    )


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    few: int = 100_000,
    ranges: int | None = None,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous`` and ``next`` as in ``with_neighbours``, for rows that have no natural slices of bounded size.

    Triggers a count to detect hot keys, meaning those with more than ``few`` rows. If there are none, a single window
    is used. Otherwise the rows are split into ``ranges`` even range partitions, which can separate any two rows that
    differ in ``order``. ``once_per`` is an optional deduplication key and must include ``keys``. The latest duplicate
    is kept.
    """
    is_skewed = _has_hot_key(rows, keys, few)
    if once_per:
        # Counting the output of ``latest_per_key`` would shuffle whole rows, and duplicates only matter for a hot key.
        is_skewed = is_skewed and _has_hot_key(
            rows.select(*once_per).distinct(), keys, few
        )
        rows = latest_per_key(rows, once_per, order)
    if not is_skewed:
        values = F.struct(*columns)
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                "previous": F.lag(values).over(window),
                "next": F.lead(values).over(window),
            }
        )
    partitioned = in_ranges(rows, [*keys, *order], ranges)
    return with_neighbours(partitioned, keys, order, F.col("_range"), columns).drop(
        "_range"
    )


def as_of_join(
    rows: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add the struct ``name`` to every row, with the ``columns`` of its key's latest state at or before the row's time.

    ``order`` sorts the states; its first column is the timestamp, which both sides must have. The struct is null if
    there is no such state, and null keys and timestamps never match. Both sides are unioned into one timeline and split
    into ``ranges`` even range partitions, so the cost is that of a sort however skewed the keys or timestamps are.
    States are first deduplicated to the latest one per key and timestamp.
    """
    time_col = order[0]
    deduped_states = latest_per_key(
        states.dropna(subset=[*keys, time_col]), [*keys, time_col], order
    )
    # States have a null ``_row``, so they sort before rows with the same timestamp.
    timeline = rows.withColumn("_row", F.hash(*rows.columns)).unionByName(
        deduped_states.select(*keys, time_col, F.struct(*columns).alias(name)),
        allowMissingColumns=True,
    )
    partitioned = in_ranges(timeline, [*keys, time_col, "_row"], ranges)

    # For each partition, find the last state in the preceding partitions, and its key, to forward-fill from.
    key_struct = F.struct(*keys)
    last_state = F.max_by(
        F.struct(key_struct.alias("key"), name),
        F.when(F.isnull("_row"), F.struct(*keys, time_col)),
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_states = partitioned.groupBy("_range").agg(last_state.alias("closing"))
    start_states = end_states.select(
        "_range",
        F.last("closing", ignorenulls=True).over(preceding_window).alias("_opening"),
    )

    fill_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(time_col, "_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial_state = F.when(F.col("_opening.key") == key_struct, F.col("_opening")[name])
    return (
        lookup_join(partitioned, start_states, ["_range"])
        .withColumn(
            name,
            F.coalesce(F.last(name, ignorenulls=True).over(fill_window), initial_state),
        )
        .filter("_row IS NOT NULL")
        .select(*rows.columns, name)
    )


def as_of_lookup(
    rows: DataFrame,
    states: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    name: str,
    few: int = 128,
) -> DataFrame:
    """Return the same result as ``as_of_join``, but more cheaply when most keys have few states, as in a dimension.

    Keys with at most ``few`` states are matched to their validity interval with one join on the key, which adaptive
    query execution can broadcast or split. The states are counted first, and only hot keys use ``as_of_join``.
    """
    states = states.dropna(subset=[key, order[0]])
    hot_keys = materialize(
        states.groupBy(key).count().filter(F.col("count") > few).select(key)
    )
    if hot_keys.isEmpty():
        return _join_validity_intervals(rows, states, key, order, columns, name)
    cold_dfs = [lookup_join(df, hot_keys, [key], "left_anti") for df in (rows, states)]
    hot_dfs = [lookup_join(df, hot_keys, [key], "left_semi") for df in (rows, states)]
    joined = _join_validity_intervals(*cold_dfs, key, order, columns, name).unionByName(
        as_of_join(*hot_dfs, [key], order, columns, name)
    )
    return joined.select(*rows.columns, name)


def _has_hot_key(rows: DataFrame, keys: Sequence[str], few: int) -> bool:
    return not rows.groupBy(*keys).count().filter(F.col("count") > few).isEmpty()


def _join_validity_intervals(
    rows: DataFrame,
    states: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    time_col = F.col(order[0])
    valid_to = F.lead(time_col).over(Window.partitionBy(key).orderBy(*order))
    intervals = states.select(key, time_col, valid_to, F.struct(*columns)).toDF(
        "_key", "_since", "_until", name
    )
    in_interval = (time_col >= F.col("_since")) & (
        F.isnull("_until") | (time_col < F.col("_until"))
    )
    joined = rows.join(
        intervals.hint("rebalance"), (F.col(key) == F.col("_key")) & in_interval, "left"
    )
    return joined.select(*rows.columns, name)
