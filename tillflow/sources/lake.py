"""Data lake layout: table and checkpoint locations for an environment."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.dates import processed_time
from tillflow.schemas import ColumnTypes
from tillflow.session import configure_session, new_scratch_path
from tillflow.sources.compacting import ID_RANGE_COLUMN, CompactingTable, IdRangeTable
from tillflow.sources.files import HadoopDirectory
from tillflow.sources.tables import VersionedTable, Table

AnyTable = TypeVar("AnyTable", bound=Table)
AnyIdTable = TypeVar("AnyIdTable", bound=IdRangeTable)

# Formats that preserve nulls, empty strings and microsecond precision. Avro requires the spark-avro package.
FILE_FORMATS = ("parquet", "orc", "avro")


@dataclass(frozen=True)
class Lake:
    """The storage root, checkpoint directory, environment and clock passed to every job.

    Tables are named ``<layer>.<table>`` and stored under ``<root>/<env>/<layer>/<table>``. The layers are ``brz`` for raw
    and rejected rows, ``slv`` for validated rows and ``gld`` for aggregates. ``as_of`` overrides the current time.

    If ``catalog`` is set, e.g. to ``spark_catalog``, every table is also registered as ``<catalog>.<layer>.<table>``.
    Environments that share a catalog each need their own ``schema_prefix``, which is prepended to the layer.
    """

    spark: SparkSession
    root: str
    checkpoints: str
    env: str = "prod"
    as_of: datetime | None = None
    table_format: str = "parquet"
    catalog: str | None = None
    schema_prefix: str = ""

    def __post_init__(self) -> None:
        if self.table_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown table format {self.table_format}; choose from {FILE_FORMATS}"
            )
        configure_session(self.spark)

    @staticmethod
    def scratch(
        spark: SparkSession, purpose: str, **lake_kwargs: object
    ) -> ScratchLake:
        """Create an empty lake in the cluster's shared directory."""
        return ScratchLake(spark, purpose=purpose, **lake_kwargs)

    def table(
        self,
        kind: type[AnyTable],
        name: str,
        columns: ColumnTypes,
        partition_column: str | None = None,
        **table_kwargs: object,
    ) -> AnyTable:
        """Return the table called ``name`` as an instance of ``kind``, passing ``table_kwargs`` to its constructor."""
        path = f"{self.root}/{self.env}/{name.replace('.', '/')}"
        if self.catalog and name.startswith(("brz.", "slv.", "gld.")):
            table_kwargs["identifier"] = f"{self.catalog}.{self.schema_prefix}{name}"
        if issubclass(kind, CompactingTable):
            table_kwargs["checkpoints"] = self.checkpoint("")
        return kind(
            self.spark,
            name,
            path,
            columns,
            partition_column,
            file_format=self.table_format,
            **table_kwargs,
        )

    def id_table(
        self,
        kind: type[AnyIdTable],
        name: str,
        columns: ColumnTypes,
        key: str,
        **table_kwargs: object,
    ) -> AnyIdTable:
        return self.table(
            kind,
            name,
            columns | {ID_RANGE_COLUMN: "int"},
            ID_RANGE_COLUMN,
            key=key,
            **table_kwargs,
        )

    def checkpoint(self, job: str) -> str:
        return f"{self.checkpoints}/{self.env}/{job}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a ``processed_time`` column, using ``as_of`` if set and the current time otherwise."""
        return df.withColumn("processed_time", processed_time(self.as_of))


@dataclass(frozen=True)
class ScratchLake(Lake):
    """A lake in its own new scratch directory. This is the only type of lake in which files are ever deleted."""

    root: str = field(init=False)
    checkpoints: str = field(init=False)
    purpose: str = "lake"

    def __post_init__(self) -> None:
        super().__post_init__()
        scratch_path = new_scratch_path(self.spark, self.purpose)
        object.__setattr__(self, "root", f"{scratch_path}/tables")
        object.__setattr__(self, "checkpoints", f"{scratch_path}/checkpoints")

    def reclaim(self, table: VersionedTable) -> None:
        """Delete the obsolete directories of a table in this lake."""
        if not table.path.startswith(
            f"{self.root}/"
        ) or ".." in table.path.removeprefix(self.root):
            raise ValueError(f"{table.path} is not in this lake")
        root_dir = HadoopDirectory(self.spark, self.root)
        for obsolete_dir in table.obsolete_folders():
            root_dir.remove(obsolete_dir.removeprefix(f"{self.root}/"))
