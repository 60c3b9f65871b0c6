"""Tests for the generic operators against brute-force results on small random data with nulls, ties and a hot key."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import parse_utc, create_df, values
from tillflow.operators import timeline
from tillflow.operators.combine import upsert_by_key
from tillflow.operators.components import connected_components
from tillflow.operators.latest import earliest_per_key, latest_per_key
from tillflow.operators.lookup import filter_by_batch_ids
from tillflow.operators.ranking import in_ranges, with_rank_and_running_weight
from tillflow.operators.timeline import (
    as_of_join,
    as_of_lookup,
    with_adjacent_rows,
    with_neighbours,
)

TIMED_SCHEMA = {"id": "bigint", "key": "bigint", "time": "timestamp"}
KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def generate_timed_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = [None, *[0] * 10, *range(1, 20)]
    times = [
        None,
        *[parse_utc("00:00") + timedelta(seconds=20 * step) for step in range(60)],
    ]
    return [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(count)]


def test_nulls_sort_first_and_null_keys_form_one_group(spark):
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, None), (1, 5), (1, 7), (None, 2), (None, 3), (2, None)],
    )
    assert values(latest_per_key(df, ["key"], ["value"]), *KEY_VALUE_SCHEMA) == [
        (1, 7),
        (2, None),
        (None, 3),
    ]
    assert values(earliest_per_key(df, ["key"], ["value"]), *KEY_VALUE_SCHEMA) == [
        (1, None),
        (2, None),
        (None, 2),
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda *dfs: as_of_join(
            *dfs, ["key"], ["time", "id"], ["id"], "state", ranges=90
        ),
        lambda *dfs: as_of_join(
            *dfs, ["key"], ["time", "id"], ["id"], "state", ranges=5
        ),
        lambda *dfs: as_of_lookup(
            *dfs, "key", ["time", "id"], ["id"], "state", few=1000
        ),
        lambda *dfs: as_of_lookup(*dfs, "key", ["time", "id"], ["id"], "state", few=4),
    ],
    ids=["narrow slices", "wide slices", "no busy key", "some busy keys"],
)
def test_as_of_join_matches_latest_state_at_or_before_row_time(spark, join):
    rows = generate_timed_rows(1, 400)
    states = generate_timed_rows(2, 120)

    def get_latest_state_id(key, time):
        candidates = [
            (t, state_id)
            for state_id, k, t in states
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = join(
        create_df(spark, TIMED_SCHEMA, rows), create_df(spark, TIMED_SCHEMA, states)
    )
    assert joined_df.columns == [*TIMED_SCHEMA, "state"]
    assert values(joined_df, "id", "state.id") == [
        (row_id, get_latest_state_id(key, time)) for row_id, key, time in rows
    ]


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_neighbours_are_found_across_bucket_boundaries(spark, slice_size):
    rows = generate_timed_rows(3, 200)
    expected = []
    for key in {key for _, key, _ in rows}:
        ids = [row_id for row_id, row_key, _ in rows if row_key == key]
        expected += zip(ids, [None, *ids], [*ids[1:], None])

    def collect_neighbours(condition):
        bucket = F.expr(f"id div {slice_size}")
        neighbours_df = with_neighbours(
            create_df(spark, TIMED_SCHEMA, rows),
            ["key"],
            ["id"],
            bucket,
            ["id"],
            condition,
        )
        return values(neighbours_df, "id", "previous.id", "next.id")

    assert collect_neighbours(None) == sorted(expected)
    assert collect_neighbours(F.expr("next.id > id + 3")) == sorted(
        row for row in expected if row[2] and row[2] > row[0] + 3
    )


@pytest.mark.parametrize("few", [4, 1000])
def test_adjacent_rows_match_with_and_without_hot_keys(spark, few):
    rows = generate_timed_rows(6, 200)
    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0]))
    expected = []
    for key in {key for _, key, _ in rows}:
        ids = [row_id for row_id, row_key, _ in sorted_rows if row_key == key]
        expected += zip(ids, [None, *ids], [*ids[1:], None])

    adjacent_df = with_adjacent_rows(
        create_df(spark, TIMED_SCHEMA, rows),
        ["key"],
        ["time", "id"],
        ["id"],
        few,
        ranges=20,
    )
    assert adjacent_df.columns == [*TIMED_SCHEMA, "previous", "next"]
    assert values(adjacent_df, "id", "previous.id", "next.id") == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_ranges(spark, monkeypatch):
    max_range_sizes = []

    def spy_in_ranges(*args):
        partitioned_df = in_ranges(*args)
        max_range_sizes.append(
            max(values(partitioned_df.groupBy("_range").count(), "count"))
        )
        return partitioned_df

    monkeypatch.setattr(timeline, "in_ranges", spy_in_ranges)
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "timestamp'2026-01-01' AS time"
    )
    adjacent_df = with_adjacent_rows(
        df, ["key"], ["time", "id"], ["id"], few=1000, ranges=30
    )
    assert (
        adjacent_df.filter("previous.id = id - 3").count()
        == adjacent_df.filter("next IS NOT NULL").count()
        == 9_999
    )
    joined_df = as_of_join(
        df,
        df.filter("id IN (3, 6)"),
        ["key"],
        ["time", "id"],
        ["id"],
        "state",
        ranges=30,
    )
    assert (
        joined_df.filter("state.id = 6").count()
        == joined_df.filter("state IS NOT NULL").count()
        == 10_000
    )
    assert len(max_range_sizes) == 2 and max(max_range_sizes) < 2_000


def test_ranks_and_running_totals_continue_across_ranges(spark):
    rng = random.Random(4)
    rows = [
        (row_id, rng.choice([0, 0, 0, 1, 2]), rng.choice([0, 5, 5, 5, 2**40]))
        for row_id in range(30_000)
    ]
    expected = []
    for group in range(3):
        group_rows = sorted(
            (row for row in rows if row[1] == group), key=lambda row: (-row[2], row[0])
        )
        running_totals = list(
            itertools.accumulate(weight for _, _, weight in group_rows)
        )
        expected += [
            (row[0], n + 1, running_totals[n], len(group_rows), running_totals[-1])
            for n, row in enumerate(group_rows)
        ]

    df = create_df(spark, {"id": "bigint"} | KEY_VALUE_SCHEMA, rows)
    ranked_df = with_rank_and_running_weight(
        df, ["key"], [F.desc("value"), F.asc("id")], "value"
    )
    assert values(
        ranked_df, "id", "place", "running_weight", "group_size", "group_weight"
    ) == sorted(expected)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(chain),
        *[(2999, leaf) for leaf in range(2000, 2100)],
        (5000, 5000),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        create_df(spark, KEY_VALUE_SCHEMA, edges), "key", "value"
    )
    expected = [
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    ]
    assert values(components_df, "node", "component") == sorted(expected)


def test_upsert_updates_all_matches_and_inserts_new_keys(spark):
    target_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 10), (1, 11), (2, 20), (3, 30)])
    source_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 5), (3, None), (4, 40)])
    merged_df = upsert_by_key(target_df, source_df, ["key"])
    assert values(merged_df, *KEY_VALUE_SCHEMA) == [
        (1, 5),
        (1, 5),
        (2, 20),
        (3, None),
        (4, 40),
    ]
    assert values(
        upsert_by_key(merged_df, source_df, ["key"]), *KEY_VALUE_SCHEMA
    ) == values(merged_df, *KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_filter_by_batch_ids_with_and_without_broadcast(spark, broadcast_limit):
    stored_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 2), (2, 3), (3, 4), (4, 5), (None, 6)]
    )
    batch_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(2, 0), (2, 0), (4, 0), (9, 0), (None, 0)]
    )
    assert values(
        filter_by_batch_ids(stored_df, batch_df, "key", broadcast_limit), "value"
    ) == [2, 3, 5]
    assert filter_by_batch_ids(
        stored_df, batch_df.limit(0), "key", broadcast_limit
    ).isEmpty()
