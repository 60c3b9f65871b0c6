"""Register tables in the Spark catalog so that readers can query their current data by name.

Entries are external tables over the lake's directories, so altering one never moves or deletes data files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillflow.schemas import ColumnTypes, to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Stores a hash of the table path, because Spark redacts property values that look like a URL or a secret.
_LOCATION_PROPERTY = "tillflow.folder"


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog entry for the table stored in ``folder``. ``identifier`` has the form ``catalog.layer.table``."""

    spark: SparkSession
    identifier: str
    folder: str

    def create(
        self,
        columns: ColumnTypes,
        file_format: str,
        partition_columns: Sequence[str],
        location: str,
    ) -> None:
        """Create the table if it does not exist. Raise if the name is already registered for another directory."""
        partitioned_by = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        schema = self.identifier.rpartition(".")[0]
        schema_location = self.folder.rpartition("/")[0]
        path_hash = hashlib.sha256(self.folder.encode()).hexdigest()
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(schema_location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({to_ddl(columns)}) USING {file_format} {partitioned_by}"
            f" LOCATION {_quote_sql_string(location)} TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{path_hash}')"
        )
        if (
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.identifier} ('{_LOCATION_PROPERTY}')"
            ).first()["value"]
            != path_hash
        ):
            raise ValueError(
                f"{self.identifier} exists but is not the table in {self.folder}"
            )

    def move_to(self, location: str) -> None:
        """Atomically point the table at a new location."""
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET LOCATION {_quote_sql_string(location)}"
        )

    def set_partitions(self, locations: Mapping[str, str]) -> None:
        """Add and drop partitions to match ``locations``, which maps specs such as ``a=1/b=2`` to directories."""
        existing = {
            spec
            for (spec,) in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier}"
            ).collect()
        }
        if to_drop := sorted(existing - locations.keys()):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(map(_partition_clause, to_drop))}"
            )
        if to_add := sorted(locations.keys() - existing):
            clauses = " ".join(
                f"{_partition_clause(spec)} LOCATION {_quote_sql_string(locations[spec])}"
                for spec in to_add
            )
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {clauses}")

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.identifier)


def _partition_clause(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    values = [
        f"{column} = {'null' if value == NULL_PARTITION else _quote_sql_string(value)}"
        for column, value in pairs
    ]
    return f"PARTITION ({', '.join(values)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
