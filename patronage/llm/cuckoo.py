"""A cuckoo filter of 64-bit keys: a set that forgets keys again, with few false positives."""

from __future__ import annotations

import numpy as np

from patronage.llm.spans import mix

SLOTS = 4
FULL = 0.85
MAX_MOVES = 500


class CuckooFilter:
    """Keeps a 32-bit fingerprint of each key in one of two buckets of four slots.

    A lookup of an absent key is wrong with a chance of at most 8 / 2**32. Keys may be removed, but
    only such as were added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of the keys, each of which must come once."""
        size = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / SLOTS / FULL))))
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint32))
            if made.add(keys):
                return made
            size *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(keys & np.uint64(0xFFFFFFFF), np.uint64(1))
        first = (keys >> np.uint64(32)) & np.uint64(len(self.table) - 1)
        return prints.astype(np.uint32), first.astype(np.int64), self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return ((np.asarray(bucket, np.uint64) ^ mix(np.asarray(prints, np.uint64)))
                & np.uint64(len(self.table) - 1)).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, a, b = self._places(keys)
        return ((self.table[a] == prints[:, None]) | (self.table[b] == prints[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add the keys; false if the filter is too full for them."""
        random = np.random.default_rng(0)
        for own, a, b in zip(*self._places(keys), strict=True):
            for bucket in (a, b):
                if len(free := np.flatnonzero(self.table[bucket] == 0)):
                    self.table[bucket, free[0]] = own
                    break
            else:
                for _ in range(MAX_MOVES):
                    slot = random.integers(SLOTS)
                    own, self.table[bucket, slot] = self.table[bucket, slot], own
                    bucket = int(self._other(bucket, own))
                    if len(free := np.flatnonzero(self.table[bucket] == 0)):
                        self.table[bucket, free[0]] = own
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for own, a, b in zip(*self._places(keys), strict=True):
            for bucket in (a, b):
                if len(held := np.flatnonzero(self.table[bucket] == own)):
                    self.table[bucket, held[0]] = 0
                    break
