"""Simple-8b encoding of token ids (Anh and Moffat, 2010), extended with escapes and blocks.

A 64-bit word has a 4-bit *selector* above 60 bits of equal-width fields, with the first id in the lowest field. An
all-ones field is an *escape*: its id is the next entry in a list of uncompressed values, so an outlier does not widen
the neighbouring fields. Words never cross a *block* boundary, and the offsets of each block's first word and first
escape are stored, so any range of blocks can be decoded independently in one vectorized pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gustline.llm.arrays import lengths_to_offsets, concat_ranges

#: Number of fields per word and their bit width, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

BLOCK_IDS = 512
MAX_ESCAPES_PER_WORD = 2

_MASKS = (1 << WIDTHS) - 1
_SELECTOR_SHIFT = 60
_IDS_PER_PASS = 1 << 18


class EncodedBlocks(NamedTuple):
    """Encoded ids. Block b is ``words[word_offsets[b] : word_offsets[b + 1]]``; ``escapes`` is sliced likewise."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Return sliding-window sums of ``width`` values. Recursive doubling is several times faster than a cumsum."""
    if width == 1:
        return values
    half_sums = _window_sums(values, width // 2)
    even_sums = half_sums[: -(width // 2)] + half_sums[width // 2 :]
    return even_sums[:-1] + values[width - 1 :] if width % 2 else even_sums


def _cheapest_selectors(ids: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for a word starting at each position, the selector with the fewest bits per id, including escapes."""
    positions = np.arange(len(ids), dtype=np.int32)
    remaining = np.minimum(
        np.minimum(block_size - positions % block_size, len(ids) - positions), 255
    ).astype(np.uint8)
    # Each candidate packs its cost, in sixteenths of a bit, above the selector in the lowest four bits.
    best = np.full(len(ids), 0xFFFF, np.uint16)
    overflows = np.zeros(len(ids) + COUNTS[0], bool)
    for selector, (count, mask) in enumerate(zip(COUNTS.tolist(), _MASKS.tolist())):
        overflows[: len(ids)] = ids >= max(mask, 1)
        n_escapes = _window_sums(overflows.view(np.uint8), count)[: len(ids)]
        invalid = (n_escapes > (MAX_ESCAPES_PER_WORD if mask else 0)) | (
            remaining < count
        )
        word_cost, escape_cost = (
            np.uint16(round(16 * bits / count) << 4) for bits in (64, 8 * ids.itemsize)
        )
        np.minimum(
            best,
            n_escapes * escape_cost + (word_cost + selector)
            | invalid * np.uint16(0xFFFF),
            out=best,
        )
    return best & 0xF


def _word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the positions at which words start. All blocks advance in lockstep, one word per iteration."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1], positions = True, np.arange(0, len(selectors), block_size)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])


def _fields(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and mask of every field in the words with the given selectors."""
    counts = COUNTS[selectors]
    shifts = np.repeat(WIDTHS[selectors], counts)
    shifts *= concat_ranges(0, counts).view(np.uint64)
    return shifts, np.repeat(_MASKS[selectors], counts)


def _encode_blocks(ids: np.ndarray, block_size: int) -> tuple[np.ndarray, ...]:
    """Encode a batch of blocks and return the words, the escapes and the per-block counts of each."""
    cheapest = _cheapest_selectors(ids, block_size)
    starts = _word_starts(cheapest, block_size)
    selectors = cheapest[starts].astype(np.int64)
    shifts, masks = _fields(selectors)
    escaped = np.flatnonzero((ids >= masks) & (ids > 0))
    words = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, starts)
    counts = [
        np.bincount(indices // block_size, minlength=-(-len(ids) // block_size))
        for indices in (starts, escaped)
    ]
    return words | selectors.view(np.uint64) << _SELECTOR_SHIFT, ids[escaped], *counts


def encode(ids: np.ndarray, block_size: int = BLOCK_IDS) -> EncodedBlocks:
    """Encode unsigned ``ids`` of up to 32 bits. Escapes keep the input dtype."""
    step = max(_IDS_PER_PASS // block_size, 1) * block_size
    batches = [
        _encode_blocks(ids[start : start + step], block_size)
        for start in range(0, max(len(ids), 1), step)
    ]
    words, escapes, word_counts, escape_counts = map(np.concatenate, zip(*batches))
    return EncodedBlocks(
        words,
        escapes,
        lengths_to_offsets(word_counts),
        lengths_to_offsets(escape_counts),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ``words`` and ``escapes`` of a range of blocks into little-endian 32-bit ids."""
    selectors = (words >> _SELECTOR_SHIFT).view(np.int64)
    shifts, masks = _fields(selectors)
    fields = np.repeat(words, COUNTS[selectors])
    fields >>= shifts
    fields &= masks
    ids = fields.astype("<u4")
    escaped = np.flatnonzero((fields == masks) & (ids > 0))
    if len(escaped) != len(escapes):
        raise ValueError(
            f"the words have {len(escaped)} escapes, but {len(escapes)} are listed"
        )
    ids[escaped] = escapes
    return ids
