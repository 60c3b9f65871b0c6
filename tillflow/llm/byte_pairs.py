"""Byte-level BPE tokenizer for a pretrained vocabulary, with a fast path for whole-token matches.

Most pre-tokens are already in the vocabulary and are resolved with a single minimal perfect hash lookup. The rest are
merged from their bytes using a linked list of tokens and a min-heap of adjacent pairs ordered by rank. Merging takes
``O(n log n)`` time, so pre-tokens of any length are encoded without splitting or truncation.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.llm.corpus import to_utf8_bytes
from tillflow.llm.perfect_hash import PerfectHashTable

# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PRE_TOKENS = 2**19
_MAX_CACHED_LENGTH = 32


class _EncodingCache(dict):
    """Bounded per-task cache of short pre-token encodings. It keeps the first ones seen, which tend to be frequent."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, pre_token: str) -> bytes:
        packed_ids = array("i", self._encode(pre_token.encode())).tobytes()
        if len(self) < _MAX_CACHED_PRE_TOKENS and len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps each token to its id, which is also its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary lacks the single bytes {missing}")
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHashTable(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        # _merges[left_id][right_id] is the id of the merged token.
        self._merges: list[dict[int, int]] = [{} for _ in self._tokens]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    @classmethod
    def from_file(
        cls, filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> BytePairCodec:
        """Load a vocabulary with one Base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids. Null or empty text gives an empty array; special tokens are treated as plain text."""

        @F.arrow_udf("array<int>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_cached = _EncodingCache(self.encode_pre_token).__getitem__
            for batch in batches:
                texts = (data.decode(errors="replace") for data in batch.to_pylist())
                encoded = [
                    b"".join(
                        map(
                            encode_cached, self._pattern.findall(text, concurrent=False)
                        )
                    )
                    for text in texts
                ]
                ids = np.frombuffer(b"".join(encoded), np.int32)
                yield pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, encoded)]) // ids.itemsize, ids
                )

        return encode_batches(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        tokens = self._tokens

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            in_range = pc.and_(
                pc.greater_equal(id_lists.values, 0),
                pc.less(id_lists.values, len(tokens)),
            )
            token_lists = pa.ListArray.from_arrays(
                id_lists.offsets,
                tokens.take(pc.if_else(in_range, id_lists.values, None)),
            )
            return pc.if_else(
                id_lists.is_valid(), pc.binary_join(token_lists, b""), None
            )

        return decode_batch(ids)

    def encode_pre_token(self, pre_token: bytes) -> list[int]:
        token_id = self._whole.get(pre_token)
        return self._merge(pre_token) if token_id is None else [token_id]

    def _merge(self, pre_token: bytes) -> list[int]:
        """Repeatedly merge the lowest-rank adjacent pair, leftmost first on ties, until no merge applies.

        Each token is indexed by its starting byte offset, and ``pair_ranks`` holds the rank of its merge with the next
        token. Heap entries pack rank and offset into one integer and are stale if that offset's pair rank has changed.
        """
        merges, size = self._merges, len(pre_token)
        ids = list(map(self._byte_ids.__getitem__, pre_token))
        pair_ranks = [*map(dict.get, map(merges.__getitem__, ids), ids[1:]), None]
        next_links = [*range(1, size + 1)]
        prev_links = [*range(-1, size)]
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if pair_ranks[left] != rank:
                continue
            right = next_links[left]
            prev_pos = prev_links[left]
            next_pos = next_links[left] = next_links[right]
            ids[left], prev_links[next_pos] = rank, left
            ids[right] = pair_ranks[right] = None
            new_rank = pair_ranks[left] = (
                merges[rank].get(ids[next_pos]) if next_pos < size else None
            )
            if new_rank is not None:
                heappush(heap, new_rank * size + left)
            if prev_pos >= 0:
                new_rank = pair_ranks[prev_pos] = merges[ids[prev_pos]].get(rank)
                if new_rank is not None:
                    heappush(heap, new_rank * size + prev_pos)
        return [token_id for token_id in ids if token_id is not None]
