"""A bounded memoization cache for functions of short byte strings, with vectorized lookups.

Lookup cost is independent of cache size. Strings are compared in full, so a hash collision only causes
recomputation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gustline.llm.arrays import to_binary_array, flatten_binary_array

#: A key is a string zero-padded to this size, with its length in the last byte. Strings that do not fit are not cached.
KEY_BYTES = 24

_SLOTS_PER_ENTRY = 4
_STRINGS_PER_PASS = 1 << 14
_KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)

# Odd multipliers for the three parts of a key: the golden ratio and the two SplitMix64 constants.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _keys(strings: pa.Array) -> np.ndarray:
    """Encode each string as a row of 64-bit integers. Rows for oversized strings never match a valid key."""
    data, offsets = flatten_binary_array(strings)
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    prefixes = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))[
        offsets[:-1]
    ]
    keys = prefixes.view(np.uint64).reshape(-1, len(_MULTIPLIERS))
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class StringCache:
    """A cache of results for up to ``capacity`` strings. All entries are evicted when the capacity is exceeded."""

    def __init__(self, capacity: int):
        slot_bits = (capacity * _SLOTS_PER_ENTRY - 1).bit_length()
        self._shift = 64 - slot_bits
        self._entry_in_slot = np.zeros(1 << slot_bits, np.int32)
        # Empty slots point to entry 0, a sentinel whose key matches no string.
        self._keys = np.zeros((capacity + 1, len(_MULTIPLIERS)), np.uint64)
        self._keys[0] = _KEY_MASKS[-1]
        self._answers = pa.array([b""], pa.large_binary())

    def __len__(self) -> int:
        return len(self._answers) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _MULTIPLIERS >> self._shift).view(np.int64)

    def _find(self, strings: pa.Array) -> np.ndarray:
        """Return the entry index of each string, or 0 on a cache miss."""
        keys = _keys(strings)
        entries = self._entry_in_slot.take(self._slots(keys))
        diff0, diff1, diff2 = (keys ^ self._keys.take(entries, axis=0)).T
        return entries * (diff0 | diff1 | diff2 == 0)

    def _remember(self, strings: pa.Array, results: pa.Array) -> None:
        """Insert ``strings``, or clear the cache on overflow. ``results`` has the cached results, then the new ones."""
        start = len(self._answers)
        end = len(self._answers) + len(strings)
        if end > len(self._keys):
            self._entry_in_slot[:], self._answers = 0, results.take([0])
            return
        self._keys[start:end], self._answers = _keys(strings), results[:end]
        self._entry_in_slot[self._slots(self._keys[start:end])] = np.arange(start, end)

    def answers(
        self,
        strings: pa.LargeBinaryArray,
        compute: Callable[[pa.Array], pa.LargeBinaryArray],
    ) -> pa.Array:
        """Return ``compute(strings)``, evaluating only distinct cache misses. ``compute`` must be element-wise."""
        batch_starts = range(0, max(len(strings), 1), _STRINGS_PER_PASS)
        entries = np.concatenate(
            [
                self._find(strings[start : start + _STRINGS_PER_PASS])
                for start in batch_starts
            ]
        )
        misses = np.flatnonzero(entries == 0)
        encoded = strings.take(misses).dictionary_encode()
        too_long = np.diff(flatten_binary_array(encoded.dictionary)[1]) >= KEY_BYTES
        cacheable_first = np.argsort(too_long, kind="stable")
        uncached = encoded.dictionary.take(cacheable_first)
        entries[misses] = (
            len(self._answers)
            + np.argsort(cacheable_first, kind="stable")[encoded.indices.to_numpy()]
        )
        results = pa.concat_arrays([self._answers, compute(uncached)])
        self._remember(uncached[: len(uncached) - too_long.sum()], results)
        return results.take(entries)
