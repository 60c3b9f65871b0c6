"""Splitting and hashing many UTF-8 texts at once with NumPy, inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence

import numpy as np

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position of ``data``, the eight bytes that start there as one number."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of the given lengths laid end to end: each element's list, and its place in that list."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns. The first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def hash_ngrams(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For every position, one hash of the symbols at the ``offsets`` from it. Symbols beyond the end count as 0."""
    grams = np.zeros_like(hashes)
    for offset in offsets:
        ahead = hashes[offset:]
        grams *= GOLDEN
        grams[: len(ahead)] += ahead
    return grams


class TokenizedTexts:
    """The words of several texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and those of text ``t`` are numbered
    from ``bounds[t]`` up to ``bounds[t + 1]``. In ``data`` every text stands between two spaces.
    """

    def __init__(
        self, texts: Sequence[bytes], word_bytes: Callable[[bytes], np.ndarray]
    ) -> None:
        self.data = b" ".join([b"", *texts, b""])
        inside = word_bytes(self.data)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word."""
        eight = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(eight[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )
        long = np.flatnonzero(lengths > 8)
        owners, places = ragged_indices((lengths[long] - 1) // 8)
        words, skipped = long[owners], 8 * (places + 1)
        chunks = (
            eight[self.starts[words] + skipped]
            & LOW_BYTE_MASKS[np.minimum(lengths[words] - skipped, 8)]
        )
        np.add.at(
            hashes, words, mix64(mix64(chunks) + skipped.view(np.uint64) * GOLDEN)
        )
        return mix64(hashes)


def tokenize_whitespace(texts: Sequence[bytes]) -> TokenizedTexts:
    """Words as they stand between ASCII white space, with their case and punctuation."""
    return TokenizedTexts(texts, _non_whitespace_mask)


def tokenize_casefolded(texts: Sequence[bytes]) -> TokenizedTexts:
    """Runs of letters, marks and digits of any script, with their case folded."""
    folded = [
        (
            text.lower()
            if text.isascii()
            else text.decode(errors="replace").casefold().encode()
        )
        for text in texts
    ]
    return TokenizedTexts(folded, _alphanumeric_mask)


def _non_whitespace_mask(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    return (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))


def _alphanumeric_mask(data: bytes) -> np.ndarray:
    """Which bytes of well-formed lower-case UTF-8 belong to a letter, mark or digit."""
    codes = np.frombuffer(data, np.uint8)
    inside = (codes - ord("a") < 26) | (codes - ord("0") < 10) | (codes >= 0x80)
    leads = np.flatnonzero(codes >= 0xC0)
    widths = 2 + (codes[leads] >= 0xE0) + (codes[leads] >= 0xF0)
    characters = sliding_uint64(data)[leads] & LOW_BYTE_MASKS[widths]
    signs = [
        packed
        for packed in np.unique(characters).tolist()
        if unicodedata.category(packed.to_bytes(4, "little").decode()[0])[0]
        not in "LMN"
    ]
    is_sign = np.isin(characters, np.array(signs, np.uint64))
    owners, places = ragged_indices(widths[is_sign])
    inside[leads[is_sign][owners] + places] = False
    return inside
