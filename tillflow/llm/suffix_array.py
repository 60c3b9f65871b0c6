"""Exact substring deduplication using a suffix array built by distributed merge sort.

Each task sorts its suffixes into one run per group and front-codes it: a suffix is stored as the length of its longest
common prefix (LCP) with the previous suffix, plus the remaining bytes. A group's runs are merged with an LCP-aware
loser tree, so bytes known to be equal are never compared again (Bingmann, Sanders and Schimek, "Communication-Efficient
String Sorting", 2020). The merge yields the suffix array and its LCP array, whose intervals are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import to_utf8_bytes, with_struct_fields
from tillflow.llm.exchange import pack, unpack
from tillflow.llm.frequency import FrequencySketch
from tillflow.llm.repeats import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Partitioner,
    RepeatFinder,
    Suffix,
    Symbols,
    common_prefix,
    merge_spans_per_row,
)
from tillflow.llm.words import (
    GOLDEN,
    LOW_BYTE_MASKS,
    hash_ngrams,
    mix64,
    sliding_uint64,
)

# A sorted run of (LCP with the previous suffix, suffix) pairs.
Run = Iterator[tuple[int, Suffix]]

_CORE_BYTES = 32
_EXHAUSTED = (-1, None)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = 16 * 2**20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across documents.

    Adds ``spans``, the maximal removed ranges as end-exclusive UTF-8 offsets, and ``kept``, the remaining bytes, which
    may be split mid-character. All occurrences are removed, including the first, and duplicate rows count as repeats.
    Null, empty and short texts have nothing removed. ``group_bytes`` bounds memory and does not affect the result.
    """
    finder = SuffixArrayRepeatFinder(
        min_bytes, min(_CORE_BYTES, (min_bytes + 1) // 2), group_bytes
    )

    @F.arrow_udf(f"spans {SPANS_TYPE}, kept binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        merged_spans = list(merge_spans_per_row(spans))
        deduplicated = pa.array(
            map(_remove_byte_spans, texts.to_pylist(), merged_spans), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [pa.array(merged_spans, ARROW_SPANS_TYPE), deduplicated], ["spans", "kept"]
        )

    return with_struct_fields(
        finder.with_spans(docs), remove_spans(to_utf8_bytes(), "spans")
    )


def front_encode(suffixes: Iterable[Suffix]) -> bytes:
    """Sort suffixes into a run and serialize it with front coding, omitting each one's LCP with its predecessor."""
    texts, left_contexts, *metadata = zip(*sorted(suffixes, key=itemgetter(0)))
    lcps = [0, *map(common_prefix, texts, texts[1:])]
    return pack(
        [lcps, *metadata],
        [*(text[lcp:] for text, lcp in zip(texts, lcps)), *left_contexts],
    )


def decode_run(packet: bytes) -> Run:
    metadata, strings = unpack(packet)
    count, text = metadata.shape[1], b""
    for tail, left_context, lcp, doc_id, text_hash, position in zip(
        strings[:count], strings[count:], *metadata.tolist()
    ):
        text = text[:lcp] + tail
        yield lcp, (text, left_context, doc_id, text_hash, position)


def merge_runs(runs: Sequence[Run]) -> Run:
    """K-way merge sorted runs into a single run using an LCP-aware loser tree.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Along the path of the most
    recently emitted suffix, all stored LCPs are relative to that suffix, as is the front-coded LCP of its successor.
    Of two candidates, the one with the longer LCP sorts first, so texts are compared only when the LCPs tie, and only
    from that offset onward.
    """
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[tuple[int, int] | None] = [None] * num_runs

    def advance(run_id: int) -> tuple[int, int]:
        lcp, heads[run_id] = next(runs[run_id], _EXHAUSTED)
        node = (num_runs + run_id) // 2
        while node:
            if losers[node] is None:
                losers[node] = (run_id, lcp)
                break
            other_id, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run_id, lcp = (run_id, lcp), other_id, other_lcp
            elif other_lcp == lcp >= 0:
                text = heads[run_id][0]
                other_text = heads[other_id][0]
                pair_lcp = common_prefix(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    run_id, other_id = other_id, run_id
                losers[node] = (other_id, pair_lcp)
            node //= 2
        return run_id, lcp

    winner, lcp = 0, -1
    for run_id in range(num_runs):
        winner, lcp = advance(run_id)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)


def iter_lcp_intervals(run: Run, min_lcp: int) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield ``(lcp, suffixes)`` for each maximal interval of a run whose suffixes share at least ``min_lcp`` bytes."""
    suffixes: list[Suffix] = []
    open_intervals: list[tuple[int, int]] = []
    while True:
        lcp, suffix = next(run, _EXHAUSTED)
        start = len(suffixes) - 1
        while open_intervals and open_intervals[-1][0] > lcp:
            depth, start = open_intervals.pop()
            yield depth, suffixes[start:]
        if suffix is None:
            return
        if lcp < min_lcp:
            suffixes.clear()
        elif not open_intervals or open_intervals[-1][0] < lcp:
            open_intervals.append((lcp, start))
        suffixes.append(suffix)


class SuffixArrayRepeatFinder(RepeatFinder):
    """Finds repeated byte strings from the LCP intervals of the merged runs."""

    def symbols(self, texts: Sequence[bytes]) -> Symbols:
        data, width = b"".join(texts), min(self.core, 8)
        chunk_hashes = (sliding_uint64(data) & LOW_BYTE_MASKS[width]) * GOLDEN
        chunk_hashes ^= chunk_hashes >> 32
        core_hashes = hash_ngrams(chunk_hashes, range(0, self.core - width + 1, width))
        return Symbols(data, np.cumsum([0, *map(len, texts)]), core_hashes)

    def spelling(self, text: bytes) -> bytes:
        return text

    def length(self, substring: bytes) -> int:
        return len(substring)

    def partitioner(
        self, fragments: DataFrame, frequencies: FrequencySketch, num_groups: int
    ) -> Partitioner:
        """Hash-partition by core. Only suffixes with equal cores must be adjacent, so no range splitters are needed."""
        return lambda symbols, anchors: mix64(symbols.cores[anchors]) % num_groups

    def encode(self, suffixes: list[Suffix]) -> bytes:
        return front_encode(suffixes)

    def decode(self, packet: bytes) -> Iterable[Suffix]:
        return map(itemgetter(1), decode_run(packet))

    def branches(self, packets: list[bytes]) -> Iterator[tuple[int, Sequence[Suffix]]]:
        return iter_lcp_intervals(
            merge_runs([decode_run(packet) for packet in packets]), self.core
        )


def _remove_byte_spans(text: bytes, spans: Sequence[tuple[int, ...]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
