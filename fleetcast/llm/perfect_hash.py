"""A minimal perfect hash table over byte strings, built with hash-and-displace (Belazzougui et al. 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n fixed keys onto n slots without collisions, so that a lookup compares against exactly one key.

    A first hash assigns keys to buckets. A multi-key bucket stores the seed of a second hash that maps all its keys
    to free slots. A single-key bucket stores that key's slot directly, encoded as a negative number.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        self.size = len(entries)
        buckets: list[list[bytes]] = [[] for _ in range(self.size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % self.size].append(key)

        self.seeds = [0] * self.size
        self.keys: list[bytes | None] = [None] * self.size
        free_slots = set(range(self.size))
        for index, bucket in sorted(enumerate(buckets), key=lambda item: -len(item[1])):
            if len(bucket) == 1:
                slots = [free_slots.pop()]
                self.seeds[index] = ~slots[0]
            else:
                self.seeds[index], slots = self._displace(bucket, free_slots)
                free_slots.difference_update(slots)
            for key, slot in zip(bucket, slots):
                self.keys[slot] = key
        self.values = [entries[key] for key in self.keys]

    def _displace(
        self, bucket: list[bytes], free_slots: set[int]
    ) -> tuple[int, list[int]]:
        candidates = (
            (seed, [xxh3_64_intdigest(key, seed) % self.size for key in bucket])
            for seed in count(1)
        )
        return next(
            (seed, slots)
            for seed, slots in candidates
            if len(free_slots.intersection(slots)) == len(bucket)
        )

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None if it is not in the table."""
        seed = self.seeds[xxh3_64_intdigest(key) % self.size]
        slot = ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self.size
        return self.values[slot] if self.keys[slot] == key else None
