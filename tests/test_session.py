"""Tests for Spark session configuration and shared scratch storage."""

from __future__ import annotations

import json
from unittest.mock import MagicMock

import pytest

from tillflow.plans.streams import stream_hourly_profit
from tillflow.session import (
    CHECKPOINT_DIR_KEY,
    STATE_STORE_PROVIDER_KEY,
    run_in_parallel,
    configure_session,
    new_scratch_path,
)


def mock_cluster_session(checkpoint_dir: str | None) -> MagicMock:
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get = {CHECKPOINT_DIR_KEY: checkpoint_dir}.get
    return session


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    first, second = (
        new_scratch_path(mock_cluster_session("hdfs:///shared/"), "job")
        for _ in range(2)
    )
    assert first.startswith("hdfs:///shared/tillflow/job-")
    assert first != second


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_cluster_session(None), "job")


def test_configure_session_preserves_user_settings_except_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure_session(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_small_stream_uses_rocksdb_state_store(spark, small, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    stream_hourly_profit(session, small)
    (offsets_file,) = tmp_path.glob("**/hourly_profit/offsets/0")
    assert (
        "RocksDB"
        in json.loads(offsets_file.read_text().splitlines()[1])["conf"][
            STATE_STORE_PROVIDER_KEY
        ]
    )


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
