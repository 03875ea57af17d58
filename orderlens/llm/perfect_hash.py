"""A minimal perfect hash table over 128-bit hashes, storing a fingerprint and a count per slot.

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit;
colliding keys move to the next, smaller level. A key's slot is the rank of its bit, so n keys fill
slots 0 to n - 1 at about three bits each. An absent key can also hash to a set bit, so lookups
compare fingerprints to reject false positives.
"""

from typing import NamedTuple, Self

import numpy as np

from orderlens.llm import batches as arrays


class CountTable(NamedTuple):
    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Build a table from distinct (key, fingerprint) pairs. Counts saturate at 2^32 - 1."""
        keys = keys.view(np.uint64)
        fingerprints = fingerprints.view(np.uint64)
        levels = [np.zeros(0, bool)]
        slots = [np.zeros(0, np.int64)]
        pending = np.arange(len(keys))
        while len(pending):
            size = -(-len(pending) // 32) * 64
            positions = _hash_to_slots(
                keys[pending], fingerprints[pending], len(levels) - 1, size
            )
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_unique = levels[-1][positions]
            slots.append(pending[is_unique][np.argsort(positions[is_unique])])
            pending = pending[~is_unique]
        order = np.concatenate(slots)
        return cls(
            np.array([len(level) for level in levels[1:]], "<i8"),
            np.packbits(np.concatenate(levels), bitorder="little").view("<u8"),
            fingerprints[order].astype("<u8"),
            np.minimum(counts[order], 2**32 - 1).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, *buffers: bytes) -> Self:
        return cls(*map(np.frombuffer, buffers, ("<i8", "<u8", "<u8", "<u4")))

    def look_up(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count for each (key, fingerprint) pair, or 0 if it is not in the table."""
        keys = keys.view(np.uint64)
        fingerprints = fingerprints.view(np.uint64)
        ranks = arrays.lengths_to_offsets(np.bitwise_count(self.bits))
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            bit_idx = level_offset + _hash_to_slots(
                keys[pending], fingerprints[pending], level, size
            )
            words = self.bits[bit_idx >> 6]
            mask = np.uint64(1) << (bit_idx & 63).astype(np.uint64)
            hit = words & mask != 0
            slots = (
                ranks[bit_idx >> 6] + np.bitwise_count(words & (mask - np.uint64(1)))
            )[hit]
            is_member = self.fingerprints[slots] == fingerprints[pending[hit]]
            counts[pending[hit]] = np.where(is_member, self.counts[slots], 0)
            pending = pending[~hit]
            level_offset = level_offset + size
        return counts


def _hash_to_slots(
    keys: np.ndarray, fingerprints: np.ndarray, level: int, size: int
) -> np.ndarray:
    hashes = arrays.mix64(arrays.mix64(keys + np.uint64(level)) ^ fingerprints)
    return (hashes % np.uint64(size)).astype(np.int64)
