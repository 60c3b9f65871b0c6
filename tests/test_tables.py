"""Tests for table read consistency after successful, replayed and failed writes."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import create_df, values
from tillflow.sources.tables import (
    BatchTable,
    MergeTable,
    SnapshotTable,
    StreamSinkTable,
)

COLUMNS = {"id": "bigint", "day": "date"}
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, COLUMNS, records)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises an error in one task while the other tasks succeed."""
    id_or_error = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    return spark.range(8, numPartitions=4).select(
        id_or_error.alias("id"), F.lit(FIRST).alias("day")
    )


@pytest.mark.parametrize(
    "kind", [StreamSinkTable, BatchTable, SnapshotTable, MergeTable]
)
def test_missing_table_reads_as_empty(lake, kind):
    df = lake.table(kind, "slv.missing", COLUMNS, "day").read()
    assert df.dtypes[:2] == list(COLUMNS.items())
    assert df.isEmpty()


def test_append_is_idempotent_per_batch_id(lake, rows):
    table = lake.table(BatchTable, "slv.facts", COLUMNS, "day")
    table.append(rows((1, FIRST), (2, None)), 0)
    table.append(rows((3, SECOND)), 1)
    table.append(rows((4, SECOND)), 1)
    assert values(table.read(), "id", "day", "batch_id") == [
        (1, FIRST, 0),
        (2, None, 0),
        (3, SECOND, 1),
    ]
    assert values(table.read_batch(0), "id") == [1, 2]
    assert values(table.read_batch(1), "id") == [3]


def test_failed_batch_is_not_visible_and_can_be_retried(lake, rows, failing_rows):
    table = lake.table(BatchTable, "slv.facts", COLUMNS)
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_rows, 0)
    table.draft(rows((8, FIRST)))
    assert table.read().isEmpty()

    table.append(rows((1, FIRST)), 0)
    assert values(table.read(), "id") == [1]
    assert len(table.obsolete_folders()) == 2


def test_snapshot_replace_is_atomic(lake, rows, failing_rows):
    table = lake.table(SnapshotTable, "gld.snapshot", COLUMNS, "day")
    table.replace(rows((1, FIRST)))
    table.replace(rows((2, SECOND)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_rows)
    assert values(table.read(), *COLUMNS) == [(2, SECOND)]

    table.replace(rows())
    assert table.read().isEmpty()


def test_merge_does_not_rewrite_other_partitions(lake, rows):
    table = lake.table(MergeTable, "slv.merged", COLUMNS, "day")
    table.replace_partitions([], rows((1, FIRST), (2, SECOND), (3, None)), 0)
    files_before = table.read([str(FIRST)]).inputFiles()

    table.replace_partitions(
        table.partitions_of(rows((0, SECOND), (0, None))), rows((4, SECOND)), 1
    )
    assert values(table.read(), *COLUMNS) == [(1, FIRST), (4, SECOND)]
    assert table.read([str(FIRST)]).inputFiles() == files_before


def test_merge_is_atomic_and_isolated_from_readers(lake, rows, failing_rows):
    table = lake.table(MergeTable, "slv.merged", COLUMNS, "day")
    table.replace_partitions([], rows((1, FIRST)), 0)
    pre_merge_df = table.read()
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(table.partitions(), failing_rows, 1)
    assert values(table.read(), "id") == [1]

    table.replace_partitions(table.partitions(), rows((2, FIRST)), 1)
    assert (values(pre_merge_df, "id"), values(table.read(), "id")) == ([1], [2])
    with pytest.raises(FileExistsError):
        table.replace_partitions([], rows((3, FIRST)), 1)


def test_deleting_obsolete_paths_does_not_change_table_contents(lake, rows):
    merge_table = lake.table(MergeTable, "slv.merged", COLUMNS, "day")
    merge_table.replace_partitions([], rows((1, FIRST), (2, SECOND)), 0)
    merge_table.replace_partitions([], rows((3, SECOND)), 1)
    snapshot_table = lake.table(SnapshotTable, "gld.snapshot", COLUMNS)
    for row_id in range(3):
        snapshot_table.replace(rows((row_id, FIRST)))

    obsolete_paths = merge_table.obsolete_folders() + snapshot_table.obsolete_folders()
    replaced_partition, *old_files = obsolete_paths
    assert replaced_partition == f"{merge_table.path}/version=0/day={SECOND}"
    assert (
        old_files
        == sorted(map(str, Path(snapshot_table.path).glob("version=0/part-*")))
        != []
    )
    shutil.rmtree(replaced_partition)
    for path in old_files:
        Path(path).unlink()
    assert (values(merge_table.read(), "id"), values(snapshot_table.read(), "id")) == (
        [1, 3],
        [2],
    )
