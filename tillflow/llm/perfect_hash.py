"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest

_KEYS_PER_BUCKET = 2


class PerfectHashTable:
    """A static mapping from byte strings to integers, with exactly one slot per key and one comparison per lookup.

    Keys are hashed into buckets. Each bucket, largest first, is assigned the first seed that hashes its keys to
    distinct free slots. A single-key bucket stores its slot index directly, encoded as a negative displacement.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        self.keys: list[bytes | None] = [None] * len(entries)
        self._displacements = [0] * (len(entries) // _KEYS_PER_BUCKET + 1)
        buckets: list[list[bytes]] = [[] for _ in self._displacements]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % len(buckets)].append(key)

        free_slots = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket_index, keys in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            self._displacements[bucket_index] = (
                ~next(free_slots) if len(keys) == 1 else self._seed_for(keys)
            )
            for key in keys:
                self.keys[self.slot(key)] = key
        self._values = [entries[key] for key in self.keys]

    def slot(self, key: bytes) -> int:
        """Return the key's slot index. Stored keys have unique slots; unknown keys map to an arbitrary valid slot."""
        displacement = self._displacements[
            xxh3_64_intdigest(key) % len(self._displacements)
        ]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % len(self.keys)
        )

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self._values[slot] if self.keys[slot] == key else None

    def _seed_for(self, keys: list[bytes]) -> int:
        def is_collision_free(seed: int) -> bool:
            slots = {xxh3_64_intdigest(key, seed) % len(self.keys) for key in keys}
            return len(slots) == len(keys) and all(
                self.keys[slot] is None for slot in slots
            )

        return next(filter(is_collision_free, count(1)))
