"""Shingle sets and banded MinHash signatures, using one-permutation hashing with optimal densification.

Each shingle is hashed once, the hash range is split into equal bins, and the signature is the minimum hash in each
bin (Li, Owen and Zhang, 2012). An empty bin copies from the first non-empty bin in its own random probe sequence,
which is the same for all documents (Shrivastava, 2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    owners,
    prefix_sums,
    concat_ranges,
    mix64,
)
from gustline.llm.words import Words

BANDS, MAX_BAND_ROWS = 32, 16

#: Maximum probability that two sets exactly at the threshold share no band. It drops steeply as similarity increases.
MAX_MISS_RATE = 1e-5


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the offsets that delimit the texts.

    ASCII letters are lowercased. A text shorter than a shingle yields one shingle; a text without words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = (words.counts - lengths + 1) * (lengths > 0)
    hashes = words.sequence_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = change_mask(hashes) | change_mask(owners(counts))
    return hashes[is_first_occurrence], prefix_sums(is_first_occurrence)[offsets]


class MinHasher:
    """Computes signatures with the longest LSH bands that satisfy ``MAX_MISS_RATE`` at the Jaccard ``threshold``."""

    def __init__(self, threshold: float):
        band_sizes = [
            rows
            for rows in range(1, MAX_BAND_ROWS + 1)
            if (1 - threshold**rows) ** BANDS <= MAX_MISS_RATE
        ]
        if not band_sizes or threshold > 1:
            raise ValueError(
                f"{BANDS} bands cannot find pairs of similarity {threshold}"
            )
        self.bins = BANDS * max(band_sizes)
        sort_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        np.fill_diagonal(sort_keys, 0)
        #: Bin i probes bin ``_probes[n, i]`` on attempt n (itself first), and bin j on attempt ``_attempts[j, i]``.
        self._probes = np.argsort(sort_keys, axis=0).astype(np.int16)
        self._attempts = np.argsort(self._probes, axis=0).astype(np.int16)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of ``bins`` hashes per set from ``shingle_sets``. Empty sets get all zeros."""
        flat_bins = owners(np.diff(offsets)) * self.bins + (
            (hashes >> 32) * self.bins >> 32
        ).view(np.int64)
        min_indices = np.flatnonzero(change_mask(flat_bins))
        signatures = np.zeros((len(offsets) - 1, self.bins), np.uint64)
        signatures.ravel()[flat_bins[min_indices]] = hashes[min_indices]
        filled_bins = flat_bins[min_indices] % self.bins
        all_bins = np.arange(self.bins)
        for signature, (start, end) in zip(
            signatures, pairwise(np.searchsorted(min_indices, offsets).tolist())
        ):
            if 0 < end - start < self.bins:
                signature[:] = signature[
                    self._probes[
                        self._attempts[filled_bins[start:end]].min(axis=0), all_bins
                    ]
                ]
        return signatures

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each set and band: a hash of the band index and the band's signature values."""
        buckets = np.arange(BANDS, dtype=np.uint64)
        for values in (
            self.signatures(hashes, offsets)
            .reshape(len(offsets) - 1, -1, BANDS)
            .swapaxes(0, 1)
        ):
            buckets = mix64(buckets ^ values)
        return buckets
