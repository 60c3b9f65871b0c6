"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stop word plus the chain of content words that follows it. Stop words are frequent in prose and rare
in menus, tables and banners, so the fingerprint captures a page's main content rather than its boilerplate.
Fingerprints are multisets, compared by Jaccard similarity. Only fingerprints of similar length can match, so the
similarity join partitions them by length and prunes a candidate pair as soon as too many signatures differ.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import chunk_by_size, to_utf8_bytes
from tillflow.llm.frequency import FrequencySketch
from tillflow.llm.set_join import (
    SetSimilarityJoin,
    as_fraction,
    rank_tokens_by_frequency,
)
from tillflow.llm.words import (
    GOLDEN,
    tokenize_casefolded,
    mix64,
    ragged_indices,
    run_start_mask,
)

# English, German, French and Spanish stop words: articles, forms of "to be", and common conjunctions and prepositions.
COMMON_WORDS = """
    a an the is are was were be and or that of to in on for with
    der die das den dem des ein eine ist sind war und von zu mit auf
    le la les un une du est sont et que qui de en dans pour
    el los las una del es son y por con para
"""


@dataclass(frozen=True)
class SpotSignatures:
    """Spot signature extractor.

    A chain has ``chain_length`` words, each the first content word at least ``distance`` positions after the previous
    one. Words are case-insensitive runs of letters and digits. Chains are truncated at the end of the text. A text with
    no chains falls back to using its words as signatures, and a text with no words has no signatures.
    """

    common_words: str = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the text's sorted 32-bit signatures, Base64-encoded. A null text yields an empty string."""

        @F.arrow_udf("string")
        def encode_fingerprints(texts: pa.Array) -> pa.Array:
            multisets = (
                multiset
                for chunk in chunk_by_size(texts.to_pylist())
                for multiset in self.multisets(chunk)
            )
            return pa.array(
                [
                    base64.b64encode(multiset.astype(">u4").tobytes())
                    for multiset in multisets
                ],
                pa.string(),
            )

        return encode_fingerprints(to_utf8_bytes(text))

    def multisets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's signatures in ascending order."""
        words = tokenize_casefolded(texts)
        hashes, (text_ids, _) = words.hashes(), ragged_indices(words.counts)
        is_stop_word = (
            self._common[np.searchsorted(self._common[:-1], hashes)] == hashes
        )
        anchors = np.flatnonzero(is_stop_word)
        content_positions = np.append(np.flatnonzero(~is_stop_word), len(hashes))
        content_ranks = np.append(0, np.cumsum(~is_stop_word))

        chains = hashes[anchors]
        positions = anchors
        text_ends = words.bounds[text_ids[anchors] + 1]
        has_chain = False
        for _ in range(self.chain_length):
            positions = content_positions[
                content_ranks[np.minimum(positions + self.distance, len(hashes))]
            ]
            chains = chains * GOLDEN + hashes.take(positions, mode="clip") * (
                positions < text_ends
            )
            has_chain = has_chain | (positions < text_ends)
        chains = chains[has_chain]
        chain_text_ids = text_ids[anchors[has_chain]]

        is_fallback = (np.bincount(chain_text_ids, minlength=len(texts)) == 0)[text_ids]
        signatures = mix64(np.append(chains, hashes[is_fallback])) >> 32
        keys = np.sort(
            np.append(chain_text_ids, text_ids[is_fallback]) << 32
            | signatures.view(np.int64)
        )
        return np.split(
            keys.astype(np.uint32),
            np.searchsorted(keys, np.arange(1, len(texts)) << 32),
        )

    @cached_property
    def _common(self) -> np.ndarray:
        return np.sort(tokenize_casefolded([self.common_words.encode()]).hashes())


def multiset_jaccard(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the multiset Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    Two empty fingerprints have similarity 1. A null fingerprint is treated as empty.
    """
    threshold = as_fraction(min_similarity) if min_similarity else 0

    def jaccard(*fingerprints: str | None) -> float:
        set_a, set_b = (
            _multiset_to_set(np.frombuffer(base64.b64decode(text or ""), ">u4"))
            for text in fingerprints
        )
        total_size = len(set_a) + len(set_b)
        overlap = pruned_overlap(
            set_a, set_b, -(-threshold * total_size // (1 + threshold))
        )
        return overlap / (total_size - overlap) if total_size else 1.0

    @F.arrow_udf("double")
    def jaccard_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(jaccard, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return jaccard_udf(left, right)


def similar_document_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    signatures: SpotSignatures = SpotSignatures(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates into connected components, adding ``component_id`` and ``component_size``.

    Documents are linked if the ``multiset_jaccard`` of their fingerprints is at least ``threshold``. ``component_id``
    is the smallest ``doc_id`` in the component. A text with no letters or digits is never linked.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[\p{L}\p{M}\p{N}]"), F.lit(False))
    return SignatureJoin(as_fraction(threshold), block_size, signatures).with_classes(
        docs, has_words
    )


def pruned_overlap(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted sets, exiting early with 0 once it cannot reach ``min_overlap``."""
    shorter, longer = sorted((left, right), key=len)
    upper_bound, offset = len(shorter), 0
    while upper_bound >= min_overlap and offset < len(shorter):
        chunk = shorter[
            offset : offset + max(upper_bound - min_overlap + 1, offset, 64)
        ]
        upper_bound -= int(
            np.count_nonzero(longer[np.searchsorted(longer[:-1], chunk)] != chunk)
        )
        offset += len(chunk)
    return upper_bound if upper_bound >= min_overlap else 0


@dataclass(frozen=True)
class SignatureJoin(SetSimilarityJoin):
    """Set similarity join with one inverted index per length partition.

    Each set probes the index of its own partition and that of the next shorter one.
    """

    signatures: SpotSignatures

    def partitions(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length partition for each set size. Similar sets fall in the same or adjacent partitions."""
        return (
            sizes
            if self.threshold == 1
            else np.searchsorted(self._boundaries, sizes, "right")
        )

    def indexes(self, sizes: np.ndarray) -> list[np.ndarray]:
        return [self.partitions(sizes), self.partitions(sizes) - 1]

    def counted(self, texts: Sequence[bytes]) -> np.ndarray:
        return mix64(
            np.concatenate(
                [
                    _multiset_to_set(multiset)
                    for multiset in self.signatures.multisets(texts)
                ]
            )
        )

    def token_sets(
        self, texts: Sequence[bytes], frequencies: FrequencySketch
    ) -> list[np.ndarray]:
        hashed_sets = (
            mix64(_multiset_to_set(multiset))
            for multiset in self.signatures.multisets(texts)
        )
        return [
            np.sort(rank_tokens_by_frequency(hashes, frequencies.levels(hashes)))
            for hashes in hashed_sets
        ]

    def pairs(
        self, sets: Sequence[np.ndarray], should_verify: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, int]]:
        inverted_index = defaultdict(list)
        partitions = self.partitions(
            np.array([len(tokens) for tokens in sets])
        ).tolist()
        for set_id, (tokens, partition) in enumerate(zip(sets, partitions)):
            prefix = tokens[: len(tokens) - self.least_size(len(tokens)) + 1].tolist()
            postings = [
                inverted_index.get((p, token), ())
                for p in (partition, partition - 1)
                for token in prefix
            ]
            for candidate_id in set().union(*postings):
                if not should_verify(set_id, candidate_id):
                    continue
                if pruned_overlap(
                    tokens,
                    sets[candidate_id],
                    self.least_overlap(len(tokens), len(sets[candidate_id])),
                ):
                    yield set_id, candidate_id
            for token in prefix:
                inverted_index[partition, token].append(set_id)

    @cached_property
    def _boundaries(self) -> np.ndarray:
        """Minimum set size of each partition: one more than the largest size that can match a set two partitions down."""
        boundaries = [1]
        while boundaries[-1] < 2**31:
            boundaries.append(
                max((boundaries[-1] - 1) // self.threshold, boundaries[-1]) + 1
            )
        return np.array(boundaries)


def _multiset_to_set(multiset: np.ndarray) -> np.ndarray:
    """Convert a sorted multiset to a sorted set by tagging each element with its occurrence number."""
    positions = np.arange(len(multiset), dtype=np.uint64)
    return multiset.astype(np.uint64) << 32 | positions - np.maximum.accumulate(
        positions * run_start_mask(multiset)
    )
