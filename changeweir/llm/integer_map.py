"""A hash table with vectorised lookups."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class IntegerMap:
    """An immutable map from non-negative integers to integers, queried with arrays of keys."""

    def __init__(self, entries: Mapping[int, int]):
        self._shift = np.uint64(64 - (4 * len(entries) + 1).bit_length())
        keys = np.fromiter(entries, np.int64, len(entries))
        order = np.argsort(self._home(keys))
        ranks = np.arange(len(keys))
        # Linear probing: insert keys in hash bucket order, each into the next free slot.
        slots = np.maximum.accumulate(self._home(keys)[order] - ranks) + ranks
        capacity = (1 << 64 - int(self._shift)) + len(keys) + 1
        self._keys = np.full(capacity, -1, np.int64)
        self._values = np.full(capacity, -1, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.fromiter(entries.values(), np.int32, len(entries))[
            order
        ]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each 64-bit key, or -1 if the key is missing."""
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._values[slots]
