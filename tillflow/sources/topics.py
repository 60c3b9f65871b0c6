"""Topic subscribers and publishers, backed by Kafka or by Parquet files of Kafka messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import Feed
from tillflow.schemas import MESSAGE_SCHEMA, to_ddl
from tillflow.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopDirectory


class Subscriber(Protocol):
    def subscribe(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        """Return a stream of the feed's messages, starting from the earliest offset."""


class Publisher(Protocol):
    def publish(self, messages_df: DataFrame, feed: Feed, env: str) -> None:
        """Append messages with a binary ``msg_key`` and ``msg_value`` to a feed's topic."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector, which receives ``options`` such as credentials."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        """Stream the feed's topic. Offsets that the broker no longer has are skipped and appear in the offset gap report."""
        subscription = {
            "subscribe": feed.topic(env),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        records_df = spark.readStream.load(
            format="kafka", **(subscription | self._connection())
        )
        return records_df.select(
            "key", "value", "topic", "partition", "offset", "timestamp"
        ).toDF(*MESSAGE_SCHEMA)

    def publish(self, messages_df: DataFrame, feed: Feed, env: str) -> None:
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        records_df.write.save(
            format="kafka", topic=feed.topic(env), **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet under ``folder``, with one subdirectory named after each topic.

    Messages published here have no partition, offset or timestamp, because only a broker assigns those.
    """

    folder: str

    def subscribe(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        return _read_message_stream(spark, self.folder, feed.topic(env))

    def publish(self, messages_df: DataFrame, feed: Feed, env: str) -> None:
        messages_df.write.mode("append").parquet(f"{self.folder}/{feed.topic(env)}")

    def published(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{feed.topic(env)}")


@dataclass(frozen=True)
class ExportedTopics:
    """Topics exported from the environment ``env``, each stored as ``<entity>_topic.parquet`` in ``folder``."""

    folder: str
    env: str = "prod"

    def subscribe(self, spark: SparkSession, feed: Feed, env: str) -> DataFrame:
        if env != self.env:
            raise ValueError(f"{self.folder} is an export of {self.env}, not of {env}")
        return _read_message_stream(spark, self.folder, f"{feed.entity}_topic.parquet")


def _read_message_stream(spark: SparkSession, directory: str, name: str) -> DataFrame:
    if not HadoopDirectory(spark, directory).has(name):
        raise FileNotFoundError(f"There is no topic {name} in {directory}")
    # The file stream source rejects a single-file path, so use a glob that matches either a file or a directory.
    return (
        spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(f"{directory}/{{{name}}}")
    )
