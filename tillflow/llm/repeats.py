"""Shared logic for suffix array and suffix tree deduplication: sampling suffixes and converting repeats to spans.

Indexing every suffix would shuffle each symbol once per window that covers it. Instead, each window selects a
content-defined *anchor* (a minimizer): the start of its lowest-ranked *core*, a short n-gram of symbols. Identical
windows select the same offset, and adjacent windows usually share an anchor, so only suffixes at anchors are indexed,
each with the left and right context that its windows cover. The result is exact: no repeat is missed, and matches are
found by comparing the text itself. Hashes are only used to select anchors and to partition the work.

Three techniques limit group size and skew. Frequent cores rank last, so a window that extends past boilerplate is
anchored in its distinctive text. A suffix contained in another suffix of the same task is resolved map-side and never
shuffled. A group that still does not fit in memory is deferred, unprocessed, to another pass, where recomputed
frequencies expose its frequent cores.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    CHUNK_BYTES,
    left_join_results,
    iter_column_chunks,
    chunk_by_size,
    select_keyed_texts,
    configure_text_session,
    to_record_batch,
    row_key,
)
from tillflow.llm.exchange import exchange, group_count, pack, piece_bytes, unpack
from tillflow.llm.frequency import FrequencySketch, build_frequency_sketch
from tillflow.llm.words import run_start_mask
from tillflow.session import materialize

# (text starting at the anchor, text before the anchor, document id, text hash, anchor position)
Suffix = tuple[bytes, bytes, int, int, int]
# (document id, text hash, start, end), as symbol offsets with an exclusive end
Span = tuple[int, int, int, int]

SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# A row with a null ``text`` is a span. Any other row is a fragment at offset ``start``, deferred to the next pass.
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["id", "text_hash", "start", "end"], pa.int64())
    | {"text": pa.binary()}
)
_RUN_BYTES = 24 * 2**20
_HOSTS_PER_CORE = 4
_NO_WINDOW = 2**64 - 1


@dataclass(frozen=True)
class Symbols:
    """A batch of texts concatenated in ``data``. Text ``t`` spans the symbols from ``bounds[t]`` to ``bounds[t + 1]``.

    ``cores`` holds the hash of the core starting at each symbol. Symbols are single bytes unless ``starts`` and
    ``ends`` give their byte offsets, in which case ``hashes`` holds the hash of each symbol.
    """

    data: bytes
    bounds: np.ndarray
    cores: np.ndarray
    hashes: np.ndarray | None = None
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def start_of(self, indices: np.ndarray) -> np.ndarray:
        return indices if self.starts is None else self.starts[indices]

    def end_of(self, indices: np.ndarray) -> np.ndarray:
        return indices + 1 if self.ends is None else self.ends[indices]


# Maps the suffix at each anchor to a group. Suffixes with equal cores must map to the same group.
Partitioner = Callable[[Symbols, np.ndarray], np.ndarray]


def common_prefix(first: bytes, second: bytes, offset: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``offset`` bytes already match."""
    max_length = min(len(first), len(second))
    step = 16
    while offset < max_length:
        end = min(offset + step, max_length)
        if difference := int.from_bytes(first[offset:end]) ^ int.from_bytes(
            second[offset:end]
        ):
            return end - (difference.bit_length() + 7) // 8
        offset, step = end, step * 32
    return max_length


def merge_spans(spans: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Merge adjacent or overlapping spans that have the same key. Each span is a ``(*key, start, end)`` tuple."""
    merged: list[tuple[int, ...]] = []
    for span in sorted(spans):
        if not merged or span[-2] > merged[-1][-1] or span[:-2] != merged[-1][:-2]:
            merged.append(span)
        elif span[-1] > merged[-1][-1]:
            merged[-1] = (*merged[-1][:-1], span[-1])
    return merged


def merge_spans_per_row(spans: pa.ListArray) -> Iterator[list[tuple[int, ...]]]:
    """Merge each row's spans into maximal non-overlapping intervals."""
    intervals = list(
        zip(*[field.to_numpy().tolist() for field in spans.flatten().flatten()])
    )
    row_offsets = [0, *np.cumsum(spans.value_lengths().fill_null(0)).tolist()]
    return (merge_spans(intervals[start:end]) for start, end in pairwise(row_offsets))


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Finds all symbols covered by a repeated ``window``, processing about ``group_bytes`` of suffixes at a time."""

    window: int
    core: int
    group_bytes: int

    SEPARATOR: ClassVar[bytes] = b""

    def __post_init__(self) -> None:
        if not 1 <= self.core <= self.window:
            raise ValueError("A repeat must be at least one symbol long")

    @abstractmethod
    def symbols(self, texts: Sequence[bytes]) -> Symbols:
        """Tokenize the texts into symbols."""

    @abstractmethod
    def spelling(self, text: bytes) -> bytes:
        """Normalize a text so that consecutive symbols are joined by exactly one separator."""

    @abstractmethod
    def length(self, segment: bytes) -> int:
        """Count the complete symbols in a segment of a suffix, moving outward from the anchor."""

    @abstractmethod
    def partitioner(
        self, fragments: DataFrame, frequencies: FrequencySketch, num_groups: int
    ) -> Partitioner:
        """Build the partitioner that assigns the fragments' suffixes to groups."""

    @abstractmethod
    def encode(self, suffixes: list[Suffix]) -> bytes:
        """Serialize a task's suffixes for one group into a packet."""

    @abstractmethod
    def decode(self, packet: bytes) -> Iterable[Suffix]:
        """Deserialize a packet into suffixes."""

    @abstractmethod
    def branches(self, packets: list[bytes]) -> Iterator[tuple[int, Sequence[Suffix]]]:
        """Yield ``(length, suffixes)`` for each longest common prefix in a group that is at least one core long."""

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``: possibly overlapping ranges that cover the document's repeated windows, or null if none."""
        spark = configure_text_session(docs.sparkSession)
        fragments = select_keyed_texts(docs).select(
            "id", "text_hash", F.lit(0).alias("start"), "text"
        )
        pass_dfs, limit = [], 4 * self.group_bytes
        while not pass_dfs or not fragments.isEmpty():
            frequencies = build_frequency_sketch(
                fragments, lambda texts: self.symbols(texts).cores
            )
            # The expected anchor density is about 2 / (window - core + 2).
            estimated_bytes = frequencies.text_bytes * (
                1 + 2 * self.window / (self.window - self.core + 2)
            )
            num_groups = group_count(spark, estimated_bytes, self.group_bytes)
            send = partial(
                self._send,
                frequencies,
                self.partitioner(fragments, frequencies, num_groups),
            )
            # Map-side resolution depends on row order, so sort to keep task retries deterministic.
            sorted_df = fragments.sortWithinPartitions(
                "id", "text_hash", "start", F.length("text")
            )
            pass_dfs.append(
                materialize(
                    exchange(
                        sorted_df, send, partial(self._receive, limit), _RESULT_SCHEMA
                    )
                )
            )
            fragments = pass_dfs[-1].filter("text IS NOT NULL").drop("end")
            limit = 2 * limit
        repeats_df = reduce(DataFrame.unionByName, pass_dfs).filter("text IS NULL")
        spans_df = repeats_df.groupBy("id", "text_hash").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        return left_join_results(docs, spans_df, row_key())

    def slices(
        self, fragments: Iterable[tuple]
    ) -> Iterator[tuple[np.ndarray, Symbols]]:
        """Yield batches of fragments as an array of their ids, text hashes and start offsets, plus their symbols."""
        split_fragments = chain.from_iterable(
            self._cut(*fragment) for fragment in fragments
        )
        for *metadata, texts in iter_column_chunks(split_fragments, CHUNK_BYTES // 4):
            yield np.array(metadata, np.int64), self.symbols(texts)

    def anchors(
        self, symbols: Symbols, frequencies: FrequencySketch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return three symbol indices per anchor: the first its windows cover, the anchor, and the last they cover."""
        ranks = frequencies.levels(symbols.cores).astype(np.uint64) << 58
        ranks |= symbols.cores >> 38 << 32
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        covered = 1
        cores_per_window = self.window - self.core + 1
        while covered < cores_per_window:
            step = min(covered, cores_per_window - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        for end in symbols.bounds[1:].tolist():
            ranks[max(end - self.window + 1, 0) : end] = _NO_WINDOW
        first_indices = np.flatnonzero(run_start_mask(ranks))
        last_indices = np.append(first_indices, len(ranks))[1:] + self.window - 2
        valid = ranks[first_indices] != _NO_WINDOW
        return (
            first_indices[valid],
            (ranks[first_indices[valid]] & 0xFFFFFFFF).view(np.int64),
            last_indices[valid],
        )

    def _cut(
        self, doc_id: int, text_hash: int, start: int, text: bytes
    ) -> Iterator[tuple]:
        """Split a long fragment into overlapping chunks so that every window falls in exactly one chunk."""
        text = self.spelling(text)
        offset = 0
        separator = self.SEPARATOR
        while (
            offset + CHUNK_BYTES < len(text)
            and (split_pos := text.find(separator, offset + CHUNK_BYTES)) >= 0
        ):
            end = split_pos
            for _ in range(self.window - 1):
                end = (
                    next_pos
                    if (next_pos := text.find(separator, end + 1)) >= 0
                    else len(text)
                )
            yield doc_id, text_hash, start, text[offset:end]
            start = start + self.length(text[offset : split_pos + len(separator)])
            offset = split_pos + len(separator)
        yield doc_id, text_hash, start, text[offset:]

    def _suffixes(
        self,
        frequencies: FrequencySketch,
        partitioner: Partitioner,
        fragments: Iterable[tuple],
    ) -> Iterator[tuple[int, int, Suffix]]:
        """Yield ``(group, core hash, suffix)`` for every anchor."""
        sep_len = len(self.SEPARATOR)
        for metadata, symbols in self.slices(fragments):
            first_indices, anchors, last_indices = self.anchors(symbols, frequencies)
            text_indices = np.searchsorted(symbols.bounds, anchors, "right") - 1
            ids, text_hashes, starts = metadata[:, text_indices]
            positions = starts + anchors - symbols.bounds[text_indices]
            anchor_offsets = symbols.start_of(anchors)
            after = _slice_bytes(
                symbols.data, anchor_offsets, symbols.end_of(last_indices) + sep_len
            )
            before = _slice_bytes(
                symbols.data,
                symbols.start_of(first_indices) - sep_len,
                anchor_offsets - sep_len,
            )
            suffixes = zip(
                after, before, ids.tolist(), text_hashes.tolist(), positions.tolist()
            )
            yield from zip(
                partitioner(symbols, anchors).tolist(),
                symbols.cores[anchors].tolist(),
                suffixes,
            )

    def _send(
        self,
        frequencies: FrequencySketch,
        partitioner: Partitioner,
        fragments: Iterable[tuple],
    ) -> Iterator[tuple[int, bytes]]:
        """Yield ``(group, packet)`` pairs to shuffle. Spans resolved map-side are sent under negative group ids."""
        suffixes = self._suffixes(frequencies, partitioner, fragments)
        for chunk in chunk_by_size(
            suffixes, lambda item: len(item[2][0]) + len(item[2][1]) + 128, _RUN_BYTES
        ):
            outgoing, cache, resolved = defaultdict(list), {}, set()
            for group, core, suffix in chunk:
                candidates = cache.get(core, ())
                for other in candidates:
                    if other[0].startswith(suffix[0]) and other[1].endswith(suffix[1]):
                        resolved.update(
                            _suffixes_to_spans(
                                (other, suffix),
                                self.length(suffix[1]),
                                self.length(suffix[0]),
                            )
                        )
                        break
                else:
                    if len(candidates) == _HOSTS_PER_CORE:
                        candidates = sorted(
                            candidates, key=lambda other: len(other[0]) + len(other[1])
                        )[1:]
                    cache[core] = (*candidates, suffix)
                    outgoing[group].append(suffix)
            yield from (
                (group, self.encode(group_suffixes))
                for group, group_suffixes in outgoing.items()
            )
            if resolved:
                yield -1 - hash(min(resolved)) % 2**30, pack(
                    list(zip(*merge_spans(resolved)))
                )

    def _receive(
        self, limit: int, group: int, packets: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        if group < 0:
            yield from (_to_span_batch(unpack(packet)[0]) for packet in packets)
            return
        buffered = next(chunk_by_size(packets, piece_bytes, limit))
        if (overflow := next(packets, None)) is None:
            spans = merge_spans(
                chain.from_iterable(
                    self._stretch(*branch) for branch in self.branches(buffered)
                )
            )
            yield _to_span_batch(np.array(spans, np.int64).reshape(-1, 4).T)
            return
        for packet in chain(buffered, [overflow], packets):
            fragments = [
                (
                    doc_id,
                    text_hash,
                    position - self.length(before),
                    None,
                    before + self.SEPARATOR + after,
                )
                for after, before, doc_id, text_hash, position in self.decode(packet)
            ]
            yield to_record_batch(fragments, _RESULT_SCHEMA)

    def _stretch(
        self, prefix_length: int, suffixes: Sequence[Suffix]
    ) -> Iterator[Span]:
        """Extend the suffixes' common prefix to the left, as far as any two match, and yield the maximal repeats."""
        min_left = self.window - prefix_length
        left_contexts = sorted(
            (suffix[1][::-1], suffix)
            for suffix in suffixes
            if self.length(suffix[1]) >= min_left
        )
        for (text, suffix), (next_text, next_suffix) in pairwise(left_contexts):
            match_length = self.length(
                text if text == next_text else text[: common_prefix(text, next_text)]
            )
            if match_length >= min_left:
                yield from _suffixes_to_spans(
                    (suffix, next_suffix), match_length, prefix_length
                )


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _suffixes_to_spans(
    suffixes: Iterable[Suffix], before: int, after: int
) -> list[Span]:
    return [
        (doc_id, text_hash, anchor - before, anchor + after)
        for _, _, doc_id, text_hash, anchor in suffixes
    ]


def _to_span_batch(columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*columns, pa.nulls(columns.shape[1], pa.binary())], schema=_RESULT_SCHEMA
    )
