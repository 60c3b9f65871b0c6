"""Readers for a directory of exported topics, archived events and control tables, each stored as ``<table>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.clock import instant
from tillflow.feeds import (
    EMPLOYEES,
    EVENT_ORDER,
    EXPENSES,
    REGIONS,
    SALES,
    FactFeed,
    Feed,
)
from tillflow.operators.history import flatten_changes
from tillflow.operators.messages import decode_messages, parse_payloads
from tillflow.operators.summaries import (
    conform_regions,
    get_current_cities,
    build_ledger,
)
from tillflow.operators.validation import get_current_facts
from tillflow.schemas import ColumnTypes, to_ddl
from tillflow.session import configure_session
from tillflow.sources.files import HadoopDirectory
from tillflow.sources.tables import empty_dataframe
from tillflow.sources.topics import ExportedTopics

_ARCHIVE_COLUMN_NAMES = {"before": "before_image", "after": "after_image"}


class Dataset:
    """Typed views of the directory's tables. Schemas are explicit, so nothing is read until an action runs."""

    def __init__(self, spark: SparkSession, folder: str, env: str = "prod") -> None:
        self.spark = configure_session(spark)
        self.folder = folder
        self.env = env
        self.topics = ExportedTopics(folder, env)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a topic's messages with the key and value decoded as strings."""
        return decode_messages(
            self._read(f"{feed.entity}_topic", schemas.MESSAGE_SCHEMA)
        )

    def raw_stream(self, feed: Feed) -> DataFrame:
        return decode_messages(self.topics.subscribe(self.spark, feed, self.env))

    def messages(self, feed: Feed) -> DataFrame:
        """Parse a topic's messages into business fields, keeping the partition, offset and message timestamp."""
        return parse_payloads(
            self.raw(feed), feed.fields, [*schemas.LOG_POSITION_SCHEMA, "msg_time"]
        )

    def events(self, feed: Feed) -> DataFrame:
        """Read a feed's archive using its payload field names, without deduplication or validation."""
        archive_schema = {
            _ARCHIVE_COLUMN_NAMES.get(name, name): data_type
            for name, data_type in feed.payload.items()
        }
        return self._read(feed.archive, archive_schema).toDF(*feed.payload)

    def facts(self, feed: FactFeed, since: date | None = None) -> DataFrame:
        """Return the archive's current facts, optionally only those dated on or after ``since``.

        An event never supersedes one with a later timestamp, so the date filter can be pushed down to the scan.
        """
        events_df = self.events(feed)
        return get_current_facts(
            (
                events_df.filter(F.col("event_time") >= instant(since))
                if since
                else events_df
            ),
            feed,
        )

    def ledger(self, since: date | None = None) -> DataFrame:
        return build_ledger(
            self.facts(SALES, since), self.facts(EXPENSES, since), keep=["employee_id"]
        )

    def changes(self) -> DataFrame:
        """Return the archived employee changes as a flattened CDC log."""
        return flatten_changes(self.events(EMPLOYEES))

    def cities(self) -> DataFrame:
        return get_current_cities(conform_regions(self.events(REGIONS)), EVENT_ORDER)

    def prices(self) -> DataFrame:
        return self._read("product_prices", schemas.PRODUCT_PRICE_SCHEMA)

    def job_runs(self) -> DataFrame:
        return self._read("job_runs", schemas.JOB_RUN_SCHEMA)

    def id_counters(self) -> DataFrame:
        """Return the producers' last saved id counters, or an empty DataFrame if none were saved."""
        if not HadoopDirectory(self.spark, self.folder).has("state_store.parquet"):
            return empty_dataframe(self.spark, schemas.ID_COUNTER_SCHEMA)
        return self._read("state_store", schemas.ID_COUNTER_SCHEMA)

    def _read(self, table_name: str, schema: ColumnTypes) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
