"""A fixed-size frequency sketch of a corpus, used by operators to avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import CHUNK_BYTES, chunk_by_size, iter_batch_rows

_BUCKET_BITS = 22
_MAX_FREQUENT_BUCKETS = 2**17
_MIN_REPEATS_PER_CHUNK = 4
# Sentinel bucket, one past the last hash bucket, that holds the total text size in bytes.
_TOTAL_BUCKET = 2**_BUCKET_BITS


@dataclass(frozen=True)
class FrequencySketch:
    """Approximate hash frequencies on a log scale.

    ``cells`` holds each bucket's level: the bit length of its count, or 0 if its hashes are rare. Levels depend only
    on the hash, so ordering by level is consistent across tasks. An inaccurate level affects performance but never
    the result.
    """

    cells: np.ndarray
    text_bytes: int

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        return self.cells.take(_hash_buckets(hashes))


def build_frequency_sketch(
    texts_df: DataFrame, hash_fn: Callable[[Sequence[bytes]], np.ndarray]
) -> FrequencySketch:
    """Build a sketch of the most frequent hashes in the binary ``text`` column, counting repeats within each chunk.

    Counts are pre-aggregated per partition and then summed by bucket. Only the top buckets are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_BUCKET_BITS, np.int64)
        total_bytes = 0
        text_slices = (
            text[start : start + CHUNK_BYTES]
            for (text,) in iter_batch_rows(batches)
            for start in range(0, len(text), CHUNK_BYTES)
        )
        for chunk in chunk_by_size(text_slices):
            hashes = np.sort(hash_fn(chunk))
            shifted = hashes[_MIN_REPEATS_PER_CHUNK - 1 :]
            np.add.at(
                counts, _hash_buckets(shifted[shifted == hashes[: len(shifted)]]), 1
            )
            total_bytes += sum(map(len, chunk))
        buckets = _top_buckets(counts)
        yield pa.record_batch(
            {
                "cell": np.append(buckets, _TOTAL_BUCKET),
                "count": np.append(counts[buckets], total_bytes),
            }
        )

    partial_counts = texts_df.select("text").mapInArrow(
        count_partition, "cell long, count long"
    )
    bucket_counts = partial_counts.groupBy("cell").agg(F.sum("count").alias("count"))
    top_counts = (
        bucket_counts.orderBy(F.col("cell") != _TOTAL_BUCKET, F.desc("count"), "cell")
        .limit(1 + _MAX_FREQUENT_BUCKETS)
        .toArrow()
    )
    buckets = top_counts["cell"].to_numpy()
    counts = top_counts["count"].to_numpy()
    levels = np.zeros(2**_BUCKET_BITS, np.uint8)
    levels[buckets[1:]] = np.log2(counts[1:]) + 1
    return FrequencySketch(levels, int(counts[:1].sum()))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _top_buckets(counts: np.ndarray) -> np.ndarray:
    buckets = np.flatnonzero(counts)
    return buckets[np.argsort(-counts[buckets], kind="stable")[:_MAX_FREQUENT_BUCKETS]]
