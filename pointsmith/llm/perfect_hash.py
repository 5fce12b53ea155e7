"""A minimal perfect hash of byte strings, with vectorised construction and lookup.

Uses hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009): keys are hashed into
buckets, and each bucket gets a displacement that maps all its keys to free slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointsmith.llm.arrays import hash_strings, mix_bits

ABSENT = -1


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, so a lookup needs one comparison."""

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        self._keys = keys
        self._key_in_slot = np.full(len(keys), ABSENT, np.int32)
        # A negative entry marks a single-key bucket and holds the bitwise complement of its slot.
        self._displacements = np.zeros(len(keys), np.int32)
        buckets = self._reduce(hashes)
        by_bucket = np.argsort(buckets)
        bucket_sizes = np.bincount(buckets)[buckets[by_bucket]]
        for size in range(bucket_sizes.max(initial=0), 1, -1):
            self._displace(by_bucket[bucket_sizes == size].reshape(-1, size), hashes)
        singletons = by_bucket[bucket_sizes == 1]
        free_slots = np.flatnonzero(self._key_in_slot == ABSENT)
        self._key_in_slot[free_slots] = singletons
        self._displacements[buckets[singletons]] = ~free_slots

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or :data:`ABSENT` if it is not a key."""
        if not len(self._keys):
            return np.full(len(strings), ABSENT)
        hashes = hash_strings(strings)
        displacements = self._displacements[self._reduce(hashes)]
        slots = np.where(
            displacements < 0, ~displacements, self._slots(hashes, displacements)
        )
        key_indices = self._key_in_slot[slots]
        is_match = pc.equal(self._keys.take(key_indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, key_indices, ABSENT)

    def _displace(self, pending: np.ndarray, hashes: np.ndarray) -> None:
        """Assign slots to a batch of equal-sized buckets, each given as a row of key indices."""
        displacement = np.int32(0)
        while len(pending):
            slots = self._slots(hashes[pending], displacement)
            collision_free = np.bincount(slots.ravel())[slots] == 1
            fits = (collision_free & (self._key_in_slot[slots] == ABSENT)).all(axis=1)
            self._key_in_slot[slots[fits]] = pending[fits]
            self._displacements[self._reduce(hashes[pending[fits, 0]])] = displacement
            pending = pending[~fits]
            displacement = displacement + 1

    def _slots(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._reduce(mix_bits(hashes + displacements.astype(np.uint64)))

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._keys))).astype(np.int64)
