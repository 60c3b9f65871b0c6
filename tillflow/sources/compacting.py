"""Self-compacting batch tables whose cost per run does not grow with the table's history.

Each batch writes only its own rows. Once a day's worth of batches has accumulated, the affected partitions are
compacted into a few files. Readers then need only the latest compaction manifest and the batches written since.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import semi_join
from tillflow.sources.files import HadoopDirectory
from tillflow.sources.names import NULL_PARTITION, CatalogEntry
from tillflow.sources.tables import BatchTable, SnapshotTable, empty_dataframe

ID_RANGE_COLUMN = "id_range"

_COMPACTION_MANIFEST = "_compaction.json"
_ROWS_PER_FILE = 4_000_000
# Part of the on-disk layout. Ranges wrap around, which bounds the number of partitions even if ids are random.
_RANGE_BITS, _RANGES = 20, 4096
_MAX_PUSHDOWN_RANGES = 32


@dataclass(frozen=True)
class CompactionManifest:
    """The result of compacting batches before ``next_batch``: one live directory per partition, and those replaced."""

    next_batch: int = 0
    folders: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)


@dataclass(frozen=True, eq=False)
class CompactingTable(BatchTable):
    """A partitioned batch table that compacts itself every ``compact_after`` batches.

    Streams read only batch files, never compacted ones, so they see each row once. ``checkpoints`` is the checkpoint
    root of the jobs that consume the table.
    """

    checkpoints: str = ""
    compact_after: int = 24

    def read(self) -> DataFrame:
        return self._by_name() if self.identifier else self.read_partitions()

    def read_partitions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, including the ``batch_id`` column."""
        live_dirs = self._live_folders(self._compaction())
        return self._read_live(
            [
                name
                for name in live_dirs
                if partitions is None or _parse_partition_value(name) in partitions
            ]
        )

    @contextmanager
    def unread_by(self, job: str) -> Iterator[DataFrame]:
        """Like ``stream``, but skip listing batches that ``job`` has processed. Consume it fully inside the block."""
        marker_dir = self._marks(job)
        marker_dir.create()
        pending_batch_ids = range(marker_dir.count_numbered(""), self.next_number())
        self._require_batches_from(pending_batch_ids.start)
        # Include the last processed batch, because a file stream needs at least one file to infer the partitioning.
        batch_id_list = ",".join(
            map(str, range(pending_batch_ids.start - 1, pending_batch_ids.stop))
        )
        yield self._stream_new_files(f"{self.COUNTER}={{{batch_id_list}}}")
        for batch_id in pending_batch_ids:
            marker_dir.write_text(str(batch_id), "")

    def draft(self, rows: DataFrame) -> str:
        """Stage a batch. An empty batch is written as an empty file so that streams still detect it."""
        staging_dir = super().draft(rows)
        if not self._folder.names(self.partition, staging_dir):
            empty_df = empty_dataframe(self.spark, self.columns).drop(self.partition)
            self._write(empty_df, f"{staging_dir}/{self.partition}={NULL_PARTITION}")
        return staging_dir

    def publish(self, staging_dir: str, batch_id: int) -> None:
        if batch_id >= self.compact_after + self._compaction().next_batch:
            self.compact()
        super().publish(staging_dir, batch_id)

    def backfill(self, rows: DataFrame, batch_count: int) -> None:
        """Write an empty table's first batches in one job, from rows with a ``batch_id`` below ``batch_count``."""
        if self.has(0):
            raise FileExistsError(f"{self.path} already has batches")
        staging_dir = self._new_draft()
        partition_columns = [self.COUNTER, self.partition]
        self._write(
            rows.selectExpr(*self._stored).hint("rebalance", *partition_columns),
            staging_dir,
            partition_columns,
        )
        for batch_dir in map(self._name, range(batch_count)):
            self._folder.create(f"{staging_dir}/{batch_dir}")
            self._folder.rename(f"{staging_dir}/{batch_dir}", batch_dir)
        self.announce()

    def compact(self) -> None:
        """Rewrite each partition with new batches into as few files as its size allows, leaving the others untouched.

        The result is committed by a single rename, so an interrupted compaction has no effect and is safe to retry.
        """
        last_manifest = self._compaction()
        next_batch = self.next_number()
        version = self._compacted.next_number()
        if next_batch == last_manifest.next_batch:
            return
        dirs_by_partition = defaultdict(list)
        for name in self._live_folders(last_manifest):
            dirs_by_partition[_parse_partition_value(name)].append(name)
        compacted_dirs = set(last_manifest.folders)
        singleton_dirs = [
            name for name, *others in dirs_by_partition.values() if not others
        ]
        retained_dirs = [
            name
            for name in singleton_dirs
            if name in compacted_dirs or self._is_one_file(name)
        ]
        replaced_dirs = sorted(
            set(chain(*dirs_by_partition.values())) - set(retained_dirs)
        )

        staging_dir = self._compacted.draft_as_it_is(
            self._in_few_files(self._read_live(replaced_dirs))
        )
        written_dirs = self._folder.names(self.partition, f"_compacted/{staging_dir}")
        live_dirs = [
            *retained_dirs,
            *(f"_compacted/version={version}/{name}" for name in written_dirs),
        ]
        manifest = CompactionManifest(next_batch, live_dirs, replaced_dirs)
        self._folder.write_text(
            f"_compacted/{staging_dir}/{_COMPACTION_MANIFEST}",
            json.dumps(asdict(manifest)),
        )
        self._compacted.publish(staging_dir, version)
        self.announce()

    @cached_property
    def _compacted(self) -> SnapshotTable:
        path = f"{self.path}/_compacted"
        return SnapshotTable(
            self.spark,
            self.name,
            path,
            self._stored,
            self.partition,
            self.options,
            self.file_format,
        )

    def _compaction(self, version: int | None = None) -> CompactionManifest:
        version = self._compacted.next_number() - 1 if version is None else version
        manifest_path = f"_compacted/version={version}/{_COMPACTION_MANIFEST}"
        return (
            CompactionManifest(**json.loads(self._folder.read_text(manifest_path)))
            if version >= 0
            else CompactionManifest()
        )

    def _live_folders(self, manifest: CompactionManifest) -> list[str]:
        return [
            *manifest.folders,
            *self._partition_folders(range(manifest.next_batch, self.next_number())),
        ]

    def _read_live(self, partition_dirs: list[str]) -> DataFrame:
        batches_df = self._read_folders(
            [name for name in partition_dirs if _parse_batch_id(name) >= 0]
        )
        compacted_dirs = [
            name.partition("/")[2]
            for name in partition_dirs
            if _parse_batch_id(name) < 0
        ]
        return (
            batches_df.unionByName(self._compacted.read_folders(compacted_dirs))
            if compacted_dirs
            else batches_df
        )

    def _is_one_file(self, folder: str) -> bool:
        return len(self._folder.names("part-", folder)) == 1

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each table partition is spread over as many tasks as its target file count."""
        large_partitions = (
            rows.groupBy(self.partition)
            .count()
            .filter(F.col("count") > _ROWS_PER_FILE)
            .collect()
        )
        file_count = F.lit(1)
        if large_partitions:
            map_args = [
                F.lit(item)
                for value, count in large_partitions
                for item in (str(value), math.ceil(count / _ROWS_PER_FILE))
            ]
            partition_value = F.coalesce(
                F.col(self.partition).cast("string"), F.lit(str(None))
            )
            file_count = F.coalesce(
                F.create_map(*map_args)[partition_value], file_count
            )
        return rows.repartition(
            self.partition, F.pmod(F.xxhash64(*rows.columns), file_count)
        )

    def _replaced(self) -> list[str]:
        """Return the directories made obsolete by compaction, excluding batches that a consumer has yet to read."""
        marker_dirs = map(
            self._marks, HadoopDirectory(self.spark, self.checkpoints).names("")
        )
        min_pending_batch_id = min(
            (
                marker_dir.count_numbered("")
                for marker_dir in marker_dirs
                if marker_dir.has()
            ),
            default=math.inf,
        )
        replaced_dirs = [
            name
            for name in self._replaced_since(0)
            if _parse_batch_id(name) < min_pending_batch_id and self._folder.has(name)
        ]
        return [
            *replaced_dirs,
            *(f"_compacted/{name}" for name in self._compacted.drafts()),
        ]

    def _replaced_since(self, batch_id: int) -> Iterator[str]:
        for version in reversed(range(self._compacted.next_number())):
            if (manifest := self._compaction(version)).next_batch <= batch_id:
                return
            yield from manifest.replaced

    def _require_batches_from(self, batch_id: int) -> None:
        for name in self._replaced_since(batch_id):
            if _parse_batch_id(name) >= batch_id and not self._folder.has(name):
                raise FileNotFoundError(
                    f"{self.path}/{name} was compacted and removed before this stream read it"
                )

    def _marks(self, job: str) -> HadoopDirectory:
        """Return the directory of the job's marker files, one per processed batch. Resetting its checkpoint clears them."""
        return HadoopDirectory(
            self.spark, f"{self.checkpoints}/{job}/finished/{self.name}"
        )

    def _catalog_partitions(self) -> dict[str, str]:
        """Map catalog partitions to live directories. Compacted directories are registered under a negative batch id."""
        live_dirs = self._live_folders(self._compaction())
        return {
            f"{self._name(_parse_batch_id(name))}/{self.partition}={_parse_partition_value(name)}": name
            for name in live_dirs
        }


@dataclass(frozen=True, eq=False)
class IdRangeTable(CompactingTable):
    """A table that is range-partitioned and sorted by an integer ``key`` for efficient lookups."""

    key: str = ""

    def rows(self) -> DataFrame:
        """Return all rows without the internal partition columns."""
        return self.read().drop(ID_RANGE_COLUMN, self.COUNTER)

    def draft(self, rows: DataFrame) -> str:
        return super().draft(rows.withColumn(ID_RANGE_COLUMN, self._range()))

    def earlier_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that batches before ``batch_id`` stored for the ids in ``batch_df``, which is read twice.

        Partition pruning and predicate pushdown limit the scan to row groups that can contain those ids. Ids are issued
        in ascending order, so new ids cost almost nothing and an old id scans only its own range partition.
        """
        ids_df = batch_df.select(self.key).dropna()
        range_stats_df = ids_df.groupBy(self._range()).agg(
            F.min(self.key), F.max(self.key), F.count("*")
        )
        if batch_id == 0 or not (range_stats := range_stats_df.collect()):
            return empty_dataframe(self.spark, self._stored)
        partition_values, min_ids, max_ids, counts = zip(*range_stats)
        predicates = [
            f"{self.key} >= {low} AND {self.key} <= {high}"
            for low, high in _coalesce_ranges(zip(min_ids, max_ids))
        ]
        stored_df = (
            self.read_partitions(set(map(str, partition_values)))
            .filter(" OR ".join(predicates))
            .filter(f"batch_id < {batch_id}")
        )
        return semi_join(stored_df, ids_df, sum(counts))

    def _range(self) -> Column:
        return F.pmod(F.shiftright(self.key, _RANGE_BITS), F.lit(_RANGES)).cast("int")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return super()._arranged(rows).sortWithinPartitions(ID_RANGE_COLUMN, self.key)

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        return (
            super()._in_few_files(rows).sortWithinPartitions(ID_RANGE_COLUMN, self.key)
        )


@dataclass(frozen=True, eq=False)
class UpsertTable(IdRangeTable):
    """A merge-on-read table in which a batch's rows for an id supersede earlier ones, except those matching ``final``.

    An upsert therefore writes rows only for the ids it changes. Readers filter out superseded rows and compaction
    drops them. In a catalog the table is a view over its batches, which are registered as ``<table>_batches``.
    """

    final: str = "false"

    def read(self) -> DataFrame:
        """Read the current rows. Rows in one directory never supersede each other, so only multi-directory ranges are joined."""
        if self.identifier:
            return self._by_name()
        df = self.read_partitions().dropna(subset=self.key)
        input_dirs = {path.rpartition("/")[0] for path in df.inputFiles()}
        updated_partitions = [
            value
            for value, count in Counter(map(_parse_partition_value, input_dirs)).items()
            if count > 1
        ]
        is_updated = F.col(ID_RANGE_COLUMN).cast("string").isin(updated_partitions)
        return df.filter(~is_updated).unionByName(self._standing(df.filter(is_updated)))

    def earlier_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._standing(super().earlier_rows(batch_df, batch_id)).drop(
            ID_RANGE_COLUMN, self.COUNTER
        )

    def announce(self) -> None:
        super().announce()
        if self.identifier:
            view_sql = self._standing_sql(self._entry.identifier)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.identifier} AS {view_sql}")

    def _new_entry(self) -> CatalogEntry:
        return CatalogEntry(self.spark, f"{self.identifier}_batches", self.path)

    def _standing(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self._standing_sql("{rows}"), rows=rows)

    def _standing_sql(self, rows: str) -> str:
        latest_batch_sql = f"SELECT /*+ REBALANCE */ {self.key}, max(batch_id) AS batch_id FROM {rows} GROUP BY {self.key}"
        return (
            f"SELECT stored.* FROM {rows} AS stored JOIN ({latest_batch_sql}) AS newest ON stored.{self.key} = newest.{self.key}"
            f" WHERE stored.batch_id = newest.batch_id OR {self.final}"
        )

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        return super()._in_few_files(self._standing(rows))


def _parse_batch_id(folder: str) -> int:
    """Return the id of the batch that wrote a partition directory, or a negative id encoding its compaction version."""
    column_name, _, value = folder.split("/")[-2].partition("=")
    return int(value) if column_name == BatchTable.COUNTER else -1 - int(value)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges into few enough covering ranges for predicate pushdown, preserving the widest gaps between them."""
    lows, highs = map(sorted, zip(*ranges))
    gaps = sorted(
        ((high, low) for high, low in zip(highs, lows[1:]) if high < low),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [lows[0], *chain(*sorted(gaps[: _MAX_PUSHDOWN_RANGES - 1])), highs[-1]]
    return list(zip(bounds[0::2], bounds[1::2]))
