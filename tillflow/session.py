"""Spark session configuration, shared scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

DEFAULT_CONF = {
    # Streaming state can exceed the heap during a backlog. Tracking its row count would add a read to every write.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume seller's sessions before the shuffle, and split skewed join keys even if it adds a shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in bytes and rows with the same key compress well, so the default factor of 5 detects it too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM does not JIT-compile larger methods, and the generated code for parsing employee changes is near the limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Treat JSON payloads with duplicate keys as well-formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Store timestamps as integers so that scans can use their statistics to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

LOCAL_MODE_CONF = {
    # The local file system has its own checksums, and the default manager spawns a process for every local rename.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Listing local directories is faster on the driver, and local tasks are cheap enough to use all cores on small data.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all date logic assumes, and apply defaults for unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(DEFAULT_CONF)
    if _is_local_mode(spark):
        defaults |= LOCAL_MODE_CONF
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return spark.sparkContext.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/tillflow"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark the actual size for planning later joins.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on executor disks for the duration of the block, so it is computed once and need not fit in memory.

    Without this, every action on a micro-batch rereads its source, with no column pruning.
    """
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all. Return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
