"""File-based tables, with one class per write pattern. A table that has never been written reads as empty.

Every table has a single writer, the job that owns it. Batch writes go to a hidden staging directory that is renamed
on completion, so readers never see a partial write and a failed write leaves the table unchanged. This module never
deletes data: ``obsolete_folders`` lists the directories that housekeeping can safely remove.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import ColumnTypes, to_ddl, to_sql_type
from tillflow.session import run_in_parallel
from tillflow.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopDirectory
from tillflow.sources.names import NULL_PARTITION, CatalogEntry

# For data that costs far more to process than to read, such as JSON: small row groups let a small batch use every core.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

_STAGING_PREFIX = "_draft-"


def empty_dataframe(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {to_sql_type(data_type)}) AS {name}"
        for name, data_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True, eq=False)
class Table(ABC):
    """A directory of data files with the schema ``columns``. ``options`` are passed to the ``file_format`` writer.

    If ``identifier`` is set, the table is also registered in the Spark catalog and read through it.
    """

    spark: SparkSession
    name: str
    path: str
    columns: ColumnTypes
    partition: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    identifier: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def announce(self) -> None:
        """Sync the catalog entry with the table's directories, if the table has an ``identifier``."""
        if self.identifier:
            self._entry.refresh()

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    @cached_property
    def _entry(self) -> CatalogEntry:
        self._folder.create()
        entry = self._new_entry()
        partition_columns = self._catalog_layout
        entry.create(
            self._stored if partition_columns else self.columns,
            self.file_format,
            partition_columns,
            self._catalog_location(),
        )
        return entry

    def _catalog_location(self) -> str:
        return self.path

    def _new_entry(self) -> CatalogEntry:
        return CatalogEntry(self.spark, self.identifier, self.path)

    @property
    def _catalog_layout(self) -> list[str]:
        return []

    @property
    def _stored(self) -> ColumnTypes:
        return self.columns

    def _by_name(self) -> DataFrame:
        self.announce()
        return self.spark.table(self.identifier).selectExpr(
            *(self._stored if self._catalog_layout else self.columns)
        )

    def _read_folders(self, directories: list[str]) -> DataFrame:
        if not directories:
            return empty_dataframe(self.spark, self._stored)
        paths = [f"{self.path}/{name}" for name in directories]
        df = self.spark.read.load(
            paths, self.file_format, to_ddl(self._stored), basePath=self.path
        )
        return df.selectExpr(*self._stored)

    def _stream_new_files(self, pattern: str = "") -> DataFrame:
        """Stream the table's files, or only those in directories matching the glob ``pattern``."""
        self._folder.create()
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if self.identifier:
            return reader.table(self._entry.identifier).selectExpr(*self.columns)
        df = reader.load(
            f"{self.path}/{pattern}",
            self.file_format,
            to_ddl(self._stored),
            basePath=self.path,
        )
        return df.selectExpr(*self.columns)


class StreamSinkTable(Table):
    """An append-only table written by Spark's streaming file sink, which commits each batch exactly once."""

    def start_appending(self, df: DataFrame, checkpoint: str) -> StreamingQuery:
        self.announce()
        writer = df.selectExpr(*self.columns).writeStream.options(
            checkpointLocation=checkpoint, **self.options
        )
        return writer.trigger(availableNow=True).start(
            self.path, self.file_format, "append", self.partition
        )

    def read(self) -> DataFrame:
        return (
            self._by_name()
            if self.identifier
            else self._read_folders([""] if self._folder.has() else [])
        )

    def stream(self) -> DataFrame:
        """Stream the rows appended since the consuming query last ran."""
        return self._stream_new_files()


class VersionedTable(Table):
    """A table whose versions are numbered consecutively from 0, each in its own permanent directory."""

    COUNTER: ClassVar[str] = "version"

    def has(self, version: int) -> bool:
        return self._folder.has(self._name(version))

    def next_number(self) -> int:
        return self._folder.count_numbered(f"{self.COUNTER}=")

    def draft(self, df: DataFrame) -> str:
        """Write ``df`` to a hidden staging directory, and return the directory name to pass to ``publish``."""
        return self.draft_as_it_is(self._arranged(df.selectExpr(*self.columns)))

    def draft_as_it_is(self, df: DataFrame) -> str:
        """Like ``draft``, for a DataFrame that is already partitioned for writing."""
        self._write(
            df,
            staging_dir := self._new_draft(),
            [self.partition] if self.partition else [],
        )
        return staging_dir

    def drafts(self) -> list[str]:
        return self._folder.names(_STAGING_PREFIX)

    def publish(self, staging_dir: str, version: int) -> None:
        if version and not self.has(version - 1):
            raise FileNotFoundError(
                f"{self.path} lacks {self._name(version - 1)}, which has to come first"
            )
        self._folder.rename(staging_dir, self._name(version))
        self.announce()

    def read_folders(self, directories: list[str]) -> DataFrame:
        """Read the given subdirectories of the table."""
        return self._read_folders(directories).drop(self.COUNTER)

    def announce(self) -> None:
        if self.identifier:
            self._entry.set_partitions(
                {
                    spec: f"{self.path}/{directory}"
                    for spec, directory in self._catalog_partitions().items()
                }
            )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of orphaned staging directories and superseded data. Call only while no job is writing."""
        return [f"{self.path}/{name}" for name in (*self.drafts(), *self._replaced())]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one file, not one per task, and a large one is split across tasks."""
        return df.hint("rebalance", self.partition) if self.partition else df

    def _write(
        self, df: DataFrame, directory: str, partition_columns: Sequence[str] = ()
    ) -> None:
        df.write.save(
            f"{self.path}/{directory}",
            self.file_format,
            partitionBy=list(partition_columns) or None,
            **self.options,
        )

    def _new_draft(self) -> str:
        return f"{_STAGING_PREFIX}{uuid.uuid4().hex}"

    def _replaced(self) -> list[str]:
        return []

    def _read_one(self, version: int) -> DataFrame:
        return self.read_folders([self._name(version)] if self.has(version) else [])

    def _partition_folders(self, versions: Iterable[int]) -> list[str]:
        """Return the directories that contain the data files of the given versions."""
        version_dirs = map(self._name, versions)
        if not self.partition:
            return list(version_dirs)
        return [
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in self._folder.names(self.partition, version_dir)
        ]

    def _catalog_partitions(self) -> dict[str, str]:
        """Return the partition specs to register in the catalog, mapped to their directories."""
        return {
            name: name for name in self._partition_folders(range(self.next_number()))
        }

    def _name(self, version: int) -> str:
        return f"{self.COUNTER}={version}"

    @property
    def _catalog_layout(self) -> list[str]:
        return [self.COUNTER, self.partition] if self.partition else [self.COUNTER]

    @property
    def _stored(self) -> ColumnTypes:
        return self.columns | {self.COUNTER: "bigint"}


class BatchTable(VersionedTable):
    """An append-only table with one directory per batch, which makes appends idempotent."""

    COUNTER = "batch_id"

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            self.publish(self.draft(df), batch_id)

    def read(self) -> DataFrame:
        """Return all rows, with ``batch_id`` as the last column."""
        return (
            self._by_name()
            if self.identifier
            else self._read_folders([""] if self._folder.has() else [])
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read_one(batch_id)

    def stream(self) -> DataFrame:
        """Stream the rows appended since the consuming query last ran."""
        return self._stream_new_files()


class SnapshotTable(VersionedTable):
    """A table that is fully rewritten on every run. Readers see only the latest committed version."""

    def replace(self, df: DataFrame) -> None:
        self.publish(self.draft(df), self.next_number())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or a specific one, such as the state saved by an earlier batch."""
        return self._read_one(self.next_number() - 1 if version is None else version)

    def announce(self) -> None:
        if self.partition:
            super().announce()
        elif self.identifier:
            self._entry.move_to(self._catalog_location())

    def _catalog_location(self) -> str:
        use_version_dir = self.has(0) and not self.partition
        return (
            f"{self.path}/{self._name(self.next_number() - 1)}"
            if use_version_dir
            else self.path
        )

    def _replaced(self) -> list[str]:
        """List the data of old versions. The second-latest is retained because a replayed batch starts from it."""
        version_dirs = map(self._name, range(self.next_number() - 2))
        data_prefix = self.partition or "part-"
        return [
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in self._folder.names(data_prefix, version_dir)
        ]

    def _catalog_partitions(self) -> dict[str, str]:
        return {
            name: name
            for name in self._partition_folders(range(self.next_number())[-1:])
        }

    @property
    def _catalog_layout(self) -> list[str]:
        return super()._catalog_layout if self.partition else []


class MergeTable(VersionedTable):
    """A partitioned table in which a merge atomically replaces some partitions and leaves the rest untouched.

    Overwriting partitions in place exposes partial merges and loses rows if interrupted. Instead, each version
    stores only the partitions that its merge wrote, plus a small index mapping every partition to its current version.
    """

    INDEX = "_partitions.json"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the current rows of the whole table, or of the given partitions."""
        return self.read_folders(self._current_folders(partitions))

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return list(self._index())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. These are dates or hash buckets, so cardinality stays low."""
        values_df = (
            df.select(self.partition)
            .distinct()
            .selectExpr(f"CAST({self.partition} AS string)")
        )
        return [
            NULL_PARTITION if value is None else value
            for (value,) in values_df.collect()
        ]

    def replace_partitions(
        self, partitions: Iterable[str], df: DataFrame, version: int
    ) -> None:
        """Overwrite ``partitions`` and any partition present in ``df``. Listed partitions with no new rows become empty."""
        if self.has(version):
            raise FileExistsError(f"{self.path} already has version {version}")
        replaced = set(partitions)
        staging_dir = self.draft(df)
        retained = {
            value: partition_version
            for value, partition_version in self._index().items()
            if value not in replaced
        }
        written = {
            name.partition("=")[2]: version
            for name in self._folder.names(f"{self.partition}=", staging_dir)
        }
        self._folder.write_text(
            f"{staging_dir}/{self.INDEX}",
            json.dumps(retained | written, sort_keys=True),
        )
        self.publish(staging_dir, version)

    def _index(self) -> dict[str, int]:
        version = self.next_number() - 1
        return (
            json.loads(self._folder.read_text(f"{self._name(version)}/{self.INDEX}"))
            if version >= 0
            else {}
        )

    def _current_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        index = self._index()
        values = index.keys() if partitions is None else index.keys() & set(partitions)
        return [
            f"{self._name(index[value])}/{self.partition}={value}" for value in values
        ]

    def _replaced(self) -> list[str]:
        return sorted(
            set(self._partition_folders(range(self.next_number())))
            - set(self._current_folders())
        )

    def _catalog_partitions(self) -> dict[str, str]:
        return {name: name for name in self._current_folders()}


def write_and_commit_in_order(
    spark: SparkSession,
    outputs: Mapping[BatchTable | SnapshotTable, DataFrame],
    batch_id: int,
    fills_cache: BatchTable | None = None,
) -> None:
    """Write a batch's outputs to several tables, skipping those that an earlier attempt already committed.

    Outputs are staged in parallel but committed in the given order, so the last table acts as the commit marker.
    If they share a cached DataFrame, ``fills_cache`` is staged first to populate the cache; otherwise each write
    would recompute it.
    """
    pending = [table for table in outputs if not table.has(batch_id)]
    staging_dirs = {
        table: table.draft(outputs[table]) for table in pending if table is fills_cache
    }
    unstaged = [table for table in pending if table not in staging_dirs]
    staging_dirs.update(
        zip(
            unstaged,
            run_in_parallel(
                spark, [partial(table.draft, outputs[table]) for table in unstaged]
            ),
        )
    )
    for table in pending:
        table.publish(staging_dirs[table], batch_id)
