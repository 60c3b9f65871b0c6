"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Uses two optimizations from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). First, posting
lists are split into blocks by set size and sorted by token position, so a block scan stops at the first entry that
fails the position filter. Second, a set that is similar to an earlier one reuses that set's intersection sizes,
adjusted for the few tokens that differ. ``set_join`` distributes the join across the cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    chunk_by_size,
    non_text_columns_struct,
    temp_column_name,
    to_utf8_bytes,
)
from tillflow.llm.frequency import FrequencySketch
from tillflow.llm.set_join import (
    SetSimilarityJoin,
    as_fraction,
    rank_tokens_by_frequency,
    text_digest,
)
from tillflow.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    run_start_mask,
    tokenize_whitespace,
)


def near_duplicate_classes(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Adds ``n_shingles``, ``component_id``, ``component_size`` and, if ``count_links`` is set, ``n_links``.

    Each document is represented by its distinct shingles of ``words`` words, with ASCII letters lowercased. A shorter
    document forms a single shingle. Documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the component, and is null only if all its IDs are null. Null and
    blank texts have no shingles and are never linked.

    Shingles are compared by 56-bit hash. ``block_size`` bounds memory use and does not affect the result. Counting
    links compares every pair of distinct texts in a cluster, whereas finding components alone skips most pairs.
    """
    join = ShingleJoin(as_fraction(threshold), block_size, words)

    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                size
                for chunk in chunk_by_size(texts.to_pylist())
                for size in join.sizes(chunk)
            ],
            pa.int64(),
        )

    return join.with_classes(
        docs, _has_words(), count_links, n_shingles=count_shingles(to_utf8_bytes())
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_size: int = 256
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each ``near_duplicate_classes`` component.

    Documents without words are kept, but rows with the same ID and text are always deduplicated.
    """
    components = ShingleJoin(as_fraction(threshold), block_size, words).classes(
        docs.filter(_has_words())
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    is_canonical_col = temp_column_name()
    canonical_keys = components.filter("digest = first_digest").select(
        F.struct(F.col("component_id").alias("doc_id"), "digest").alias(key_col),
        F.lit(True).alias(is_canonical_col),
    )
    tie_breaker = F.xxhash64(F.to_json(non_text_columns_struct(docs)))
    return (
        docs.withColumn(key_col, F.struct("doc_id", text_digest().alias("digest")))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left")
        .filter(F.col(is_canonical_col) | ~_has_words())
        .drop(key_col, row_number_col, is_canonical_col)
    )


@dataclass
class _PostingBlock:
    """The entries of a posting list for sets of one size, sorted by token position."""

    size: int
    positions: list[int] = field(default_factory=list)
    members: list[int] = field(default_factory=list)


class SkippingIndex:
    """Inverted index over set prefixes. Sets must be added in ascending order of size."""

    def __init__(self, join: SetSimilarityJoin) -> None:
        self._least_size = join.least_size
        self._least_overlap = cache(join.least_overlap)
        self._lists: dict[int, list[_PostingBlock]] = defaultdict(list)

    def add(self, set_id: int, tokens: list[int]) -> None:
        size = len(tokens)
        for position, token in enumerate(
            tokens[: size - self._least_overlap(size, size) + 1]
        ):
            blocks = self._lists[token]
            if not blocks or blocks[-1].size != size:
                blocks.append(_PostingBlock(size))
            insert_index = bisect_right(blocks[-1].positions, position)
            blocks[-1].positions.insert(insert_index, position)
            blocks[-1].members.insert(insert_index, set_id)

    def candidates(self, tokens: list[int]) -> set[int]:
        """Return the IDs of the indexed sets that pass the prefix, length and position filters for ``tokens``."""
        size, candidate_ids = len(tokens), set()
        min_size = self._least_size(size)
        for position, token in enumerate(tokens[: size - min_size + 1]):
            for block in reversed(self._lists.get(token, ())):
                if block.size < min_size:
                    break
                min_overlap = self._least_overlap(size, block.size)
                if size - position >= min_overlap:
                    candidate_ids.update(
                        block.members[
                            : bisect_right(block.positions, block.size - min_overlap)
                        ]
                    )
        return candidate_ids


class OverlapCalculator:
    """Computes intersection sizes between one token set and others.

    The first sufficiently similar set found becomes the reference set (``_guide``). Later overlaps are derived from
    the reference's cached results, which are shared by all sets that use it, and adjusted for the tokens that differ.
    """

    def __init__(self, tokens: set[int]) -> None:
        self.tokens = tokens
        self.known: dict[OverlapCalculator, int] = {}
        self._guide = self
        self._added = set()
        self._dropped = set()

    def measure(self, other: OverlapCalculator) -> int:
        reference = other._guide
        if self._guide is self and 4 * self._exact(reference) >= 3 * max(
            len(self.tokens), len(reference.tokens)
        ):
            self._guide, self._added, self._dropped = (
                reference,
                self.tokens - reference.tokens,
                reference.tokens - self.tokens,
            )
        return (
            self._guide._exact(other)
            + len(self._added & other.tokens)
            - len(self._dropped & other.tokens)
        )

    def _exact(self, other: OverlapCalculator) -> int:
        if other not in self.known:
            self.known[other] = len(self.tokens & other.tokens)
        return self.known[other]


@dataclass(frozen=True)
class ShingleJoin(SetSimilarityJoin):
    words: int

    def counted(self, texts: Sequence[bytes]) -> np.ndarray:
        return np.concatenate(self._shingles(texts)[1:])

    def token_sets(
        self, texts: Sequence[bytes], sketch: FrequencySketch
    ) -> list[np.ndarray]:
        """Return each text's shingles ordered by frequency, ranking rare ones by the summed levels of their words."""
        words, hashes, shingles = self._shingles(texts)
        cumulative_levels = np.append(
            0, np.cumsum(sketch.levels(hashes), dtype=np.int64)
        )
        ends = np.minimum(
            np.arange(len(hashes)) + self.words,
            np.repeat(words.bounds[1:], words.counts),
        )
        word_level_sums = cumulative_levels[ends] - cumulative_levels[:-1]
        return self._sets(
            words,
            rank_tokens_by_frequency(
                shingles, sketch.levels(shingles), word_level_sums
            ),
        )

    def sizes(self, texts: Sequence[bytes]) -> list[int]:
        words, _, shingles = self._shingles(texts)
        return [len(tokens) for tokens in self._sets(words, shingles)]

    def pairs(
        self, sets: Sequence[np.ndarray], should_compare: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, int]]:
        index, calculators = SkippingIndex(self), []
        for set_id, tokens in enumerate(map(np.ndarray.tolist, sets)):
            calculators.append(calculator := OverlapCalculator(set(tokens)))
            for candidate_id in sorted(index.candidates(tokens), reverse=True):
                if not should_compare(set_id, candidate_id):
                    continue
                if calculator.measure(calculators[candidate_id]) >= self.least_overlap(
                    len(tokens), len(sets[candidate_id])
                ):
                    yield set_id, candidate_id
            index.add(set_id, tokens)

    def _shingles(
        self, texts: Sequence[bytes]
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, the word hashes and the hash of the shingle starting at each word."""
        words = tokenize_whitespace([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, range(self.words))
        for text_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.words)
        ):
            start, end = words.bounds[text_index : text_index + 2]
            shingles[start] = hash_ngrams(hashes[start:end], range(self.words))[0]
        return words, hashes, shingles

    def _sets(self, words: TokenizedTexts, tokens: np.ndarray) -> list[np.ndarray]:
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        sorted_tokens = (
            np.sort(tokens[start : start + count])
            for start, count in zip(words.bounds, counts)
        )
        return [tokens[run_start_mask(tokens)] for tokens in sorted_tokens]


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
