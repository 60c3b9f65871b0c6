"""Tests for compaction, ID lookups and catalog registration, including which files each run reads, writes and lists."""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import select
from tests.rows import parse_utc, events, create_df, sale, values
from tillflow.feeds import SALES
from tillflow.jobs.compaction import backfill_facts, compact_facts
from tillflow.plans.refinement import compact_fact_tables
from tillflow.sources import compacting
from tillflow.sources.compacting import CompactingTable, IdRangeTable, UpsertTable
from tillflow.sources.files import HadoopDirectory
from tillflow.sources.lake import Lake
from tillflow.sources.tables import SnapshotTable, StreamSinkTable
from tillflow.streaming.runner import await_queries

DATED_SCHEMA = {"id": "bigint", "day": "date"}
ID_VALUE_SCHEMA = {"id": "bigint", "value": "bigint"}
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


@pytest.fixture(params=["by path", "by name"])
def own_lake(spark, request) -> Lake:
    catalog_options = {
        "catalog": "spark_catalog",
        "schema_prefix": f"t{uuid.uuid4().hex}_",
        "table_format": "orc",
    }
    return Lake.scratch(
        spark, "test", **(catalog_options if request.param == "by name" else {})
    )


def add(table: CompactingTable, *rows: tuple) -> None:
    schema = DATED_SCHEMA if "day" in table.columns else ID_VALUE_SCHEMA
    table.append(create_df(table.spark, schema, rows), table.next_number())


def copy_new_rows(lake: Lake, table: CompactingTable, job: str = "copy") -> list[int]:
    sink_table = lake.table(StreamSinkTable, f"gld.{job}", DATED_SCHEMA)
    with table.unread_by(job) as unread_df:
        await_queries(sink_table.start_appending(unread_df, lake.checkpoint(job)))
    return values(sink_table.read(), "id")


def test_compaction_preserves_rows_and_skips_already_compact_partitions(own_lake):
    table = own_lake.table(CompactingTable, "slv.facts", DATED_SCHEMA, "day")
    add(table, (1, FIRST), (2, None), (3, SECOND))
    add(table, (1, FIRST), (4, None))
    expected_rows = values(table.read_partitions(), *DATED_SCHEMA, "batch_id")
    untouched_files = table.read_partitions([str(SECOND)]).inputFiles()

    with patch.object(
        HadoopDirectory, "rename", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        table.compact()
    assert values(table.read_partitions(), *DATED_SCHEMA, "batch_id") == expected_rows
    for _ in range(2):
        table.compact()
    own_lake.reclaim(table)

    assert values(table.read_partitions(), *DATED_SCHEMA, "batch_id") == expected_rows
    assert values(table.read(), *DATED_SCHEMA) == [row[:2] for row in expected_rows]
    assert table.read_partitions([str(SECOND)]).inputFiles() == untouched_files
    assert len(list(Path(table.path.removeprefix("file:")).rglob("part-*"))) == 3


def test_stream_reads_each_row_exactly_once_across_compactions(own_lake):
    table = own_lake.table(
        CompactingTable, "slv.facts", DATED_SCHEMA, "day", compact_after=2
    )
    assert copy_new_rows(own_lake, table) == []
    for row_id in range(6):
        add(table, (row_id, FIRST))
        own_lake.reclaim(table)
        if row_id in (0, 4, 5):
            assert copy_new_rows(own_lake, table) == list(range(row_id + 1))
    with pytest.raises(FileNotFoundError, match="before this stream read it"):
        copy_new_rows(own_lake, table, "latecomer")


def test_run_does_not_list_batches_already_consumed_and_compacted(lake):
    table = lake.table(CompactingTable, "slv.facts", DATED_SCHEMA, "day")
    table.backfill(
        create_df(
            lake.spark,
            DATED_SCHEMA | {"batch_id": "bigint"},
            [(n, FIRST, n) for n in range(40)],
        ),
        40,
    )
    copy_new_rows(lake, table)
    add(table, (40, SECOND))
    # Write non-Parquet files into the old batches so that any reader that scans them fails.
    for batch_id in range(39):
        Path(
            table.path, f"batch_id={batch_id}", f"day={FIRST}", "part-stray"
        ).write_text("made up")

    with patch.object(
        HadoopDirectory, "names", autospec=True, side_effect=HadoopDirectory.names
    ) as listing_spy:
        assert (
            copy_new_rows(lake, table) == values(table.read(), "id") == list(range(41))
        )
    assert listing_spy.call_count == 1


def test_large_partition_is_compacted_into_multiple_files(lake, monkeypatch):
    monkeypatch.setattr(compacting, "_ROWS_PER_FILE", 100)
    table = lake.table(CompactingTable, "slv.facts", DATED_SCHEMA, "day")
    for _ in range(5):
        add(table, *[(row_id, None) for row_id in range(60)], (0, FIRST))
    table.compact()
    files_per_partition = Counter(
        path.split("/")[-2] for path in table.read().inputFiles()
    )
    assert (
        files_per_partition.pop(f"day={FIRST}") == 1
        and files_per_partition.total() <= 3
        and table.read().count() == 305
    )


def test_lookup_of_new_ids_and_one_old_id_prunes_to_one_partition(lake):
    table = lake.id_table(IdRangeTable, "slv.ids", ID_VALUE_SCHEMA, "id")
    add(table, *[(i * 2**20, i) for i in range(-2, 50)])
    batch_df = create_df(
        lake.spark,
        ID_VALUE_SCHEMA,
        [(3 * 2**20, 0), *[(60 * 2**20 + i, 0) for i in range(100)], (None, 0)],
    )
    matched_df = table.earlier_rows(batch_df, 1)
    assert values(matched_df, "value") == [3]
    assert [path.split("/")[-2] for path in matched_df.inputFiles()] == ["id_range=3"]


def test_lookup_finds_extreme_and_sparse_ids(lake):
    table = lake.id_table(IdRangeTable, "slv.ids", ID_VALUE_SCHEMA, "id")
    ids = [
        -(2**63),
        2**63 - 1,
        *(3**power for power in range(39)),
        *(i << 21 for i in range(40)),
    ]
    add(table, *[(row_id, 0) for row_id in ids])
    assert values(
        table.earlier_rows(
            create_df(
                lake.spark, ID_VALUE_SCHEMA, [(row_id, 1) for row_id in ids[:-5]]
            ),
            1,
        ),
        "id",
    ) == sorted(ids[:-5])


def test_upsert_replaces_non_final_rows_before_and_after_compaction(own_lake):
    table = own_lake.id_table(
        UpsertTable,
        "slv.updated",
        ID_VALUE_SCHEMA,
        "id",
        final="value < 0",
        compact_after=2,
    )
    add(table, (1, 1), (1, -1), (2, 2), (2, 2), (2**30, 3))
    add(table, (1, 4))
    assert values(table.rows(), *ID_VALUE_SCHEMA) == [
        (1, -1),
        (1, 4),
        (2, 2),
        (2, 2),
        (2**30, 3),
    ]
    add(table, (2, 5), (2**30, 6))
    own_lake.reclaim(table)
    assert values(table.rows(), *ID_VALUE_SCHEMA) == [
        (1, -1),
        (1, 4),
        (2, 5),
        (2**30, 6),
    ]
    assert 1 not in values(table.read_partitions(), "value")


def test_rejects_catalog_name_registered_to_another_location(lake):
    catalog_lake = replace(
        lake, catalog="spark_catalog", schema_prefix=f"t{uuid.uuid4().hex}_"
    )
    catalog_lake.table(SnapshotTable, "gld.snapshot", ID_VALUE_SCHEMA).announce()
    with pytest.raises(ValueError, match="is not the table in"):
        replace(catalog_lake, env="dev").table(
            SnapshotTable, "gld.snapshot", ID_VALUE_SCHEMA
        ).announce()


def test_scratch_lake_refuses_to_delete_files_of_another_lake(spark, lake):
    with pytest.raises(ValueError, match="not in this lake"):
        Lake.scratch(spark, "test").reclaim(
            lake.table(SnapshotTable, "gld.snapshot", ID_VALUE_SCHEMA)
        )


def test_backfill_deduplicates_by_id_and_ingestion_date(lake):
    backfill_facts(
        lake,
        SALES,
        events(
            lake.spark,
            SALES,
            sale(1),
            sale(1, "11:00", 5),
            sale(1) | {"ingestion_time": parse_utc("2026-02-01")},
        ),
    )
    assert values(
        compact_facts(lake, SALES),
        "fact_rows",
        "total_amount",
        "files_before",
        "files_after",
    ) == [(2, 105, 2, 1)]


@pytest.mark.parametrize("folder", ["odd"], indirect=True)
def test_compaction_report_accounts_for_all_facts(spark, folder):
    expected = select(
        folder,
        """SELECT entity, event_time::DATE AS day, count(*), sum(amount)::BIGINT, count(DISTINCT arrived), 1::BIGINT
           FROM (SELECT *, ingestion_time::DATE AS arrived
                 FROM (SELECT 'sales' AS entity, sales_id AS id, sales_amount AS amount, * FROM sale_rows
                       UNION ALL BY NAME
                       SELECT 'expenses' AS entity, expense_id AS id, expense_amount AS amount, * FROM expense_rows)
                 QUALIFY row_number() OVER (PARTITION BY entity, arrived, id
                     ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
           WHERE id IS NOT NULL AND region_id IS NOT NULL AND amount > 0
             AND (employee_id IS NOT NULL OR entity = 'expenses')
           GROUP BY 1, 2""",
    )
    report_df = compact_fact_tables(spark, folder)
    assert values(report_df, *report_df.columns) == expected
