"""Helpers for ``availableNow`` streams: process the available data, stop, and resume from the checkpoint next run."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.files import HadoopDirectory

DEFAULT_TIMEOUT = timedelta(hours=12)

_POLL_INTERVAL_SECONDS = 1


def start_foreach_batch(
    df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    is_committed: Callable[[int], bool] = lambda batch_id: False,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id, skipping replays for which ``is_committed`` is true.

    Batch ids restart from 0 on a new checkpoint, so new data would be mistaken for replayed batches. Using a new
    checkpoint with a table that already has committed batches therefore raises ``ValueError``.
    """
    if is_committed(0) and not HadoopDirectory(df.sparkSession, checkpoint_path).has(
        "offsets"
    ):
        raise ValueError(
            f"The target was written from another checkpoint than {checkpoint_path}"
        )

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_committed(batch_id):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(availableNow=True).start()


def await_queries(
    queries: StreamingQuery | Iterable[StreamingQuery],
    timeout: timedelta = DEFAULT_TIMEOUT,
) -> None:
    """Wait for all queries to terminate. On failure or timeout, stop the remaining queries and raise.

    If ``queries`` is a generator that starts them lazily, earlier queries are also stopped when one fails to start.
    """
    deadline = time.monotonic() + timeout.total_seconds()
    started: list[StreamingQuery] = []
    try:
        for query in [queries] if isinstance(queries, StreamingQuery) else queries:
            started.append(query)
        running = started
        while running := [
            query
            for query in running
            if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
        ]:
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"Stream {running[0].id} did not finish within {timeout}"
                )
    finally:
        for query in started:
            query.stop()
