"""Vectorised whitespace tokenisation and word hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gustline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    owners,
    prefix_sums,
    concat_ranges,
    mix64,
    find_true_runs,
)

#: Words of up to this many bytes use vectorised hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def add_prefix_and_suffix(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Wrap each text in ``prefix`` and ``suffix``. Nulls are treated as empty strings."""
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts.fill_null(""), suffix, separator)


class Words:
    """The words of ``texts``, indexed across the batch. Text i spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the concatenated, newline-terminated texts. ``starts`` and ``stops`` are byte offsets into it.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_binary_array(
            add_prefix_and_suffix(texts, "", "\n")
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.stops = find_true_runs(self.in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        return owners(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        blocks = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_blocks ^ lengths.astype(np.uint64) * _HASH_BASE)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.stops[word_idx]]
            )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self), pow(_HASH_BASE, sign, 2**64), np.uint64))
            for sign in (1, -1)
        )
        return prefix_sums(self.hashes * powers), inverses

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of the n-gram at each word index in ``starts``."""
        sums, inverses = self._polynomial
        return mix64((sums[starts + lengths] - sums[starts]) * inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    @cached_property
    def _single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each prefixed with one space, and their offsets in it."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.stops], keep_mask[self.stops] = 0x20, True
        return np.roll(data[keep_mask], 1), lengths_to_offsets(
            self.stops - self.starts + 1
        )

    def spaced(self) -> pa.Array:
        """Return each text with whitespace normalised to a single space before every word."""
        data, offsets = self._single_spaced
        return to_binary_array(data, offsets[self.bounds])

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the n-gram at each word index in ``starts``, joined by single spaces."""
        data, offsets = self._single_spaced
        data = data.tobytes()
        return [
            data[start + 1 : stop]
            for start, stop in zip(
                offsets[starts].tolist(), offsets[starts + lengths].tolist()
            )
        ]

    def line_bounds(self) -> np.ndarray:
        """Return the byte offsets of the line boundaries in ``data``. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
