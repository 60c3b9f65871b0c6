"""Passage deduplication using word-level suffix trees, built in partitions that fit in memory.

The tree is partitioned by variable-length prefixes: a prefix shared by too many suffixes is extended one word at a time
until its subtree is small (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings", 2011). Small subtrees are assigned to evenly sized groups and built top-down. Each sufficiently deep internal
node is a right-maximal repeat, which is then extended to the left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import iter_batch_rows, to_utf8_bytes, with_struct_fields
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
from tillflow.llm.words import hash_ngrams, mix64, tokenize_whitespace

_CORE_WORDS = 5
_BUCKETS_PER_GROUP = 16
_MAX_BUCKETS = 2**20
# Tasks report only buckets that exceed this multiple of their expected share. Any bucket at twice the threshold is
# guaranteed to be detected, which keeps each subtree under a quarter of a group.
_SPLIT_THRESHOLD = 2


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, group_bytes: int = 16 * 2**20
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``; ``spans``, the maximal removed ranges
    as end-exclusive word indices; and ``kept``, the text without those words and their trailing whitespace. All
    occurrences are removed, including the first, and duplicate rows count as repeats. A text without repeats is
    preserved byte for byte, and a null text becomes empty. ``group_bytes`` bounds memory and does not affect the result.
    """
    finder = SuffixTreeRepeatFinder(
        min_words, min(_CORE_WORDS, (min_words + 1) // 2), group_bytes
    )

    @F.arrow_udf(f"n_words long, spans {SPANS_TYPE}, kept binary")
    def remove_spans(text_array: pa.Array, spans: pa.Array) -> pa.Array:
        texts = text_array.to_pylist()
        merged_spans = list(merge_spans_per_row(spans))
        fields = [
            tokenize_whitespace(texts).counts,
            pa.array(merged_spans, ARROW_SPANS_TYPE),
            pa.array(map(_remove_word_spans, texts, merged_spans), "binary"),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "kept"])

    return with_struct_fields(
        finder.with_spans(docs), remove_spans(to_utf8_bytes(), "spans")
    ).withColumn("kept", F.col("kept").cast("string"))


@dataclass
class Node:
    """An internal node with its path label (words from the root, each followed by a space) and its subtree's suffixes."""

    label: bytes
    leaves: list[Suffix]
    children: list[Node] = field(default_factory=list)


def build_suffix_tree(suffixes: list[Suffix]) -> Node:
    """Build a compacted trie of the suffixes. Each non-root node marks where at least two suffixes diverge or end."""
    root = Node(b"", suffixes)
    stack = [root]
    while stack:
        node = stack.pop()
        depth = len(node.label)
        by_next_word = defaultdict(list)
        for leaf in node.leaves:
            by_next_word[leaf[0][depth : leaf[0].find(b" ", depth) + 1]].append(leaf)
        for word, leaves in by_next_word.items():
            if word and len(leaves) > 1:
                min_text = min(leaves)[0]
                max_text = max(leaves)[0]
                lcp = common_prefix(min_text, max_text, depth + len(word))
                node.children.append(
                    Node(min_text[: min_text.rfind(b" ", 0, lcp) + 1], leaves)
                )
        stack += node.children
    return root


def iter_deep_nodes(root: Node, min_depth: int) -> Iterator[Node]:
    """Yield the internal nodes whose path label has at least ``min_depth`` words."""
    stack = [root]
    while stack:
        node = stack.pop()
        stack += node.children
        if node.label.count(b" ") >= min_depth:
            yield node


@dataclass(frozen=True)
class PrefixPartition:
    """Assigns suffixes to groups by hashing a variable-length prefix.

    ``crowded[n, bucket]`` is true if prefixes of ``n + 1`` words that hash to the bucket must be extended by a word.
    """

    crowded: np.ndarray
    groups: int

    def __call__(self, symbols: Symbols, anchors: np.ndarray) -> np.ndarray:
        num_lengths, num_buckets = self.crowded.shape
        *shorter_prefixes, partition_keys = _prefix_hashes(
            symbols, anchors, num_lengths + 1
        )
        for is_oversized, prefixes in zip(self.crowded[::-1], shorter_prefixes[::-1]):
            partition_keys = np.where(
                is_oversized[prefixes % num_buckets], partition_keys, prefixes
            )
        return mix64(partition_keys) % self.groups


class SuffixTreeRepeatFinder(RepeatFinder):
    """Finds repeated word sequences from the internal nodes of the suffix subtrees."""

    SEPARATOR = b" "

    def symbols(self, texts: Sequence[bytes]) -> Symbols:
        words = tokenize_whitespace(texts)
        hashes = words.hashes()
        return Symbols(
            words.data,
            words.bounds,
            hash_ngrams(hashes, range(self.core)),
            hashes,
            words.starts,
            words.ends,
        )

    def spelling(self, text: bytes) -> bytes:
        return b" ".join(text.split())

    def length(self, substring: bytes) -> int:
        return substring.count(b" ")

    def partitioner(
        self, fragments: DataFrame, frequencies: FrequencySketch, num_groups: int
    ) -> Partitioner:
        """Build a skew-aware partitioner by counting, in one pass, the suffixes under every prefix shorter than a core.

        Prefixes are hashed into a bounded number of buckets. Collisions can only overestimate a count, so at worst a
        subtree is split unnecessarily.
        """
        num_lengths = self.core - 1
        num_buckets = min(_BUCKETS_PER_GROUP * num_groups, _MAX_BUCKETS)
        split_fraction = _SPLIT_THRESHOLD / (_BUCKETS_PER_GROUP * num_groups)

        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((num_lengths, num_buckets), np.int64)
            for _, symbols in self.slices(iter_batch_rows(batches)):
                _, anchors, _ = self.anchors(symbols, frequencies)
                for bucket_counts, prefixes in zip(
                    counts, _prefix_hashes(symbols, anchors, num_lengths)
                ):
                    np.add.at(bucket_counts, prefixes % num_buckets, 1)
            total = counts[:1].sum()
            oversized = np.flatnonzero(counts > split_fraction * total)
            yield pa.record_batch(
                {
                    "cell": np.append(oversized, counts.size),
                    "count": np.append(counts.take(oversized), total),
                }
            )

        partial_counts = fragments.mapInArrow(count_prefixes, "cell long, count long")
        merged_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(num_lengths * num_buckets + 1, np.int64)
        counts[merged_counts["cell"].to_numpy()] = merged_counts["count"].to_numpy()
        return PrefixPartition(
            counts[:-1].reshape(num_lengths, num_buckets) > split_fraction * counts[-1],
            num_groups,
        )

    def encode(self, suffixes: list[Suffix]) -> bytes:
        texts, left_contexts, *metadata = zip(*suffixes)
        return pack(metadata, texts + left_contexts)

    def decode(self, packet: bytes) -> Iterable[Suffix]:
        metadata, strings = unpack(packet)
        return zip(strings, strings[metadata.shape[1] :], *metadata.tolist())

    def branches(self, packets: list[bytes]) -> Iterator[tuple[int, Sequence[Suffix]]]:
        root = build_suffix_tree(
            [suffix for packet in packets for suffix in self.decode(packet)]
        )
        return (
            (self.length(node.label), node.leaves)
            for node in iter_deep_nodes(root, self.core)
        )


def _prefix_hashes(
    symbols: Symbols, anchors: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    prefixes = np.zeros(len(anchors), np.uint64)
    for offset in range(max_length):
        prefixes = mix64(prefixes + symbols.hashes[anchors + offset])
        yield prefixes


def _remove_word_spans(text: bytes, spans: Sequence[tuple[int, ...]]) -> bytes:
    if not spans:
        return text
    word_starts = np.append(tokenize_whitespace([text]).starts - 1, len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
