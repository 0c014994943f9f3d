"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of short passages against their reference block.

The block is the concatenation of the distinct passages, indexed by a suffix array of window start positions.
Words are compared by exact value, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gustline.llm.arrays import lengths_to_offsets, flatten_list_array, concat_ranges


class ReferenceBlock:
    """An index over ``passages`` of at least ``window`` single-spaced words; ``copies`` holds their corpus counts."""

    def __init__(self, passages: pa.Array, copies: np.ndarray, window: int):
        words, lengths = flatten_list_array(pc.split_pattern(passages, " "))
        # End each passage with a unique terminator so that matches cannot cross passage boundaries.
        terminators = -1 - np.arange(len(passages))
        symbols = np.insert(
            words.dictionary_encode().indices.to_numpy(),
            np.cumsum(lengths),
            terminators,
        )
        self.window = window
        self.firsts = lengths_to_offsets(lengths + 1)[:-1]
        self.stops = self.firsts + lengths
        self.has_twin = copies > 1

        starts = concat_ranges(self.firsts, lengths - window + 1)
        max_length = lengths.max() + 1
        suffixes = sliding_window_view(np.pad(symbols, (0, max_length)), max_length)
        starts = starts[
            np.argsort(
                suffixes[starts].view(f"S{max_length * symbols.itemsize}").ravel()
            )
        ]
        sorted_suffixes = suffixes[starts]
        lcp = np.pad((sorted_suffixes[1:] == sorted_suffixes[:-1]).argmin(axis=1), 1)
        #: Length of the longest match starting elsewhere: the longest common prefix with a suffix array neighbour.
        self.longest_match = np.zeros(len(symbols), np.int64)
        self.longest_match[starts] = np.maximum(lcp[:-1], lcp[1:])

    def long_factors(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passage indices, starts and lengths of factors that are at least one window long.

        All passages are parsed greedily in lockstep. A window that spans the end of a factor may match elsewhere in
        the block. To avoid missing it, parsing resumes at the first window that crosses the boundary rather than
        after the factor.
        """
        passage_ids = np.arange(len(self.firsts))
        cursors = self.firsts
        while len(passage_ids):
            lengths = np.where(
                self.has_twin[passage_ids],
                self.stops[passage_ids] - cursors,
                self.longest_match[cursors],
            )
            is_long = lengths >= self.window
            yield passage_ids[is_long], (cursors - self.firsts[passage_ids])[
                is_long
            ], lengths[is_long]
            cursors = cursors + np.maximum(lengths - self.window + 1, 1)
            is_active = cursors + self.window <= self.stops[passage_ids]
            passage_ids = passage_ids[is_active]
            cursors = cursors[is_active]
