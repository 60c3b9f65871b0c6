"""Shuffle records in compressed packets, for workloads where Spark's per-row overhead would dominate.

A packet holds one task's records for one group. The number of groups grows with the corpus while task memory stays
fixed, so packets range from many thousands of records down to one. The integers in a small packet are stored
uncompressed, because compressing so few would cost far more than processing them.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.corpus import chunk_by_size, to_record_batch, iter_batch_rows
from tillflow.llm.words import run_start_mask

_PACKET_SCHEMA = pa.schema({"group": pa.int32(), "packet": pa.binary()})
# Header fields: uncompressed payload size, encoded size of the integers, row count, column count.
_HEADER_FORMAT = "<IIIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SMALL_PACKET_ROWS = 8


def pack(columns: Sequence[Sequence[int]], payloads: Sequence[bytes] = ()) -> bytes:
    """Serialize equal-length int64 columns and a list of binary payloads into one packet."""
    num_rows = len(columns[0])
    lengths = list(map(len, payloads))
    body = b"".join(payloads)
    if num_rows <= _SMALL_PACKET_ROWS:
        encoded = struct.pack(
            f"<{num_rows * len(columns) + len(lengths)}q",
            *chain(*zip(*columns), lengths),
        )
    else:
        values = np.concatenate(
            [np.asarray(column, "<i8") for column in (*columns, lengths)]
        )
        # Group bytes by significance (byte shuffle) to improve compression, as most high-order bytes are zero.
        encoded = zstandard.compress(
            values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1
        )
    header = struct.pack(
        _HEADER_FORMAT, len(body), len(encoded), num_rows, len(columns)
    )
    return header + encoded + (zstandard.compress(body, 5) if body else b"")


def unpack(packet: bytes) -> tuple[np.ndarray, list[bytes]]:
    body_size, encoded_size, num_rows, num_cols = struct.unpack_from(
        _HEADER_FORMAT, packet
    )
    encoded = packet[_HEADER_BYTES : _HEADER_BYTES + encoded_size]
    num_cells = num_rows * num_cols
    if num_rows <= _SMALL_PACKET_ROWS:
        values = np.frombuffer(encoded, "<i8")
        columns = values[:num_cells].reshape(num_rows, num_cols).T
    else:
        byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(
            8, -1
        )
        values = np.frombuffer(byte_planes.T.tobytes(), "<i8")
        columns = values[:num_cells].reshape(num_cols, num_rows)
    body = (
        zstandard.decompress(packet[_HEADER_BYTES + encoded_size :])
        if body_size
        else b""
    )
    return columns, [
        body[start:end]
        for start, end in pairwise(accumulate(values[num_cells:].tolist(), initial=0))
    ]


def piece_bytes(packet: bytes) -> int:
    """Return the total uncompressed size of a packet's payloads, reading only the header."""
    return struct.unpack_from(_HEADER_FORMAT, packet)[0]


def pack_by_group(
    groups: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(group, packet)`` for each run of equal ``groups``. Small packets are sliced from a shared buffer."""
    num_cols = len(columns)
    row_buffer = np.asarray(columns, "<i8").T.tobytes()
    starts = np.flatnonzero(run_start_mask(groups)).tolist()
    for group, (start, end) in zip(
        groups[starts].tolist(), pairwise([*starts, len(groups)])
    ):
        if end - start <= _SMALL_PACKET_ROWS:
            encoded = row_buffer[8 * num_cols * start : 8 * num_cols * end]
            yield group, struct.pack(
                _HEADER_FORMAT, 0, len(encoded), end - start, num_cols
            ) + encoded
        else:
            yield group, pack(columns[:, start:end])


def unpack_and_concat(packets: Iterable[bytes], num_cols: int) -> np.ndarray:
    """Concatenate the columns of packets that have no payloads. Row order is not preserved."""
    small_buffer, large_arrays = bytearray(), []
    for packet in packets:
        if struct.unpack_from(_HEADER_FORMAT, packet)[2] <= _SMALL_PACKET_ROWS:
            small_buffer += packet[_HEADER_BYTES:]
        else:
            large_arrays.append(unpack(packet)[0])
    return np.hstack(
        [np.frombuffer(small_buffer, "<i8").reshape(-1, num_cols).T, *large_arrays]
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total_size: float, max_group_size: int) -> int:
    """Return the number of groups needed to stay within ``max_group_size``, as a multiple of the partition count."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        1, math.ceil(total_size / max_group_size / num_partitions)
    )


def exchange(
    df: DataFrame,
    map_fn: Callable[[Iterator[tuple]], Iterator[tuple[int, bytes]]],
    reduce_fn: Callable[[int, Iterator[bytes]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Shuffle the ``(group, packet)`` pairs from ``map_fn`` and turn each group's packets into rows with ``reduce_fn``.

    Groups are assigned to shuffle partitions round-robin, and each task streams its groups one at a time.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in chunk_by_size(
            map_fn(iter_batch_rows(batches)), lambda row: len(row[1])
        ):
            yield to_record_batch(packets, _PACKET_SCHEMA)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, packets in groupby(iter_batch_rows(batches), itemgetter(0)):
            yield from reduce_fn(group, map(itemgetter(1), packets))

    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.mapInArrow(map_partition, from_arrow_schema(_PACKET_SCHEMA))
        .repartitionById(num_partitions, F.pmod("group", F.lit(num_partitions)))
        .sortWithinPartitions("group")
        .mapInArrow(reduce_partition, from_arrow_schema(schema))
    )
