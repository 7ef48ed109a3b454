"""Cuckoo filters: compact sets of 128-bit keys that support deletion."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilters:
    """Filters of equal size, one per shard; a key belongs to one shard.

    ``slots`` has the shape (shards, buckets, 4), the first two powers of two,
    and holds 32-bit fingerprints, 0 where free. ``keys`` are pairs of 64-bit
    numbers whose bits are random. A key that was never inserted is found with
    a chance of about 2 in a billion.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shard, fingerprint and both possible buckets of every key."""
        shards, buckets, _ = self.slots.shape
        keys = keys.view(np.uint64)
        prints = np.maximum(keys[:, 1] & np.uint64(0xFFFFFFFF), np.uint64(1))
        first = keys[:, 0] >> np.uint64(32) & np.uint64(buckets - 1)
        shard = keys[:, 0] & np.uint64(shards - 1)
        return shard, prints.astype(np.uint32), first, first ^ self.jump(prints)

    def jump(self, prints: np.ndarray) -> np.ndarray:
        """What separates the two buckets of a fingerprint."""
        return prints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(self.slots.shape[1] - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        shard, prints, first, second = self.places(keys)
        found = (self.slots[shard, first] == prints[:, None]).any(1)
        return found | (self.slots[shard, second] == prints[:, None]).any(1)

    def _swap(self, shard: int, bucket: int, old: int, new: int) -> bool:
        """Put ``new`` in place of ``old`` in a bucket, if that is there."""
        at = np.flatnonzero(self.slots[shard, bucket] == old)
        if len(at):
            self.slots[shard, bucket, at[0]] = new
        return len(at) > 0

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys; False if the filter is too full for them."""
        draw = random.Random(len(keys))
        for shard, mark, first, second in zip(*self.places(keys), strict=True):
            if self._swap(shard, first, 0, mark) or self._swap(shard, second, 0, mark):
                continue
            bucket = second
            for _ in range(MAX_MOVES):
                at = draw.randrange(SLOTS)
                mark, self.slots[shard, bucket, at] = self.slots[shard, bucket, at], mark
                bucket = bucket ^ self.jump(np.array([mark], np.uint64))[0]
                if self._swap(shard, bucket, 0, mark):
                    break
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys that were inserted."""
        for shard, mark, first, second in zip(*self.places(keys), strict=True):
            _ = self._swap(shard, first, mark, 0) or self._swap(shard, second, mark, 0)
