"""Blocked kernels that group similar units so that ReLU deactivates the same rows of w2 for a whole block.

When a unit is nearly constant over time, w2 A usually has the sign of the w2 row sum, so units are sorted by their
peak-to-sum ratio. Only *active* rows, those with a nonzero ReLU output anywhere in a block and chunk, are used in the
product with w3 and in the backward pass. This skips about half of the rows without changing the result.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np

from gustline.model.lanes import relu

#: Number of samples per chunk.
CHUNK_SAMPLES = 8

#: Approximate number of units per block, chosen to fit in the CPU cache.
BLOCK_UNITS = 96

#: Minimum units per sender, and minimum average reads per position, for sorting to be worth its cost.
MIN_SENDER_UNITS, MIN_READS = 32, 2

#: Number of array elements per CPU cache line.
_CACHE_LINE_ITEMS = 8


def prefix_view(buffer: np.ndarray, *shape: int) -> np.ndarray:
    """Return a view of the leading elements of a contiguous ``buffer`` with the given shape."""
    return np.ndarray(shape, buffer.dtype, buffer)


def empty_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialised, cache-aligned array so that SIMD instructions do not straddle cache lines."""
    buffer = np.empty(math.prod(shape) + _CACHE_LINE_ITEMS)
    return prefix_view(
        buffer[-buffer.ctypes.data // buffer.itemsize % _CACHE_LINE_ITEMS :], *shape
    )


def _sort_units_by_peak_ratio(a: np.ndarray) -> np.ndarray:
    """Return the indices of units with nonzero input, sorted by ascending peak-to-sum ratio."""
    nonzero_units = np.flatnonzero(sums := a @ np.ones(a.shape[1]))
    return nonzero_units[
        np.argsort(a.max(axis=1)[nonzero_units] / sums[nonzero_units], kind="stable")
    ]


def should_use_overlapping_kernel(
    a: np.ndarray, starts: np.ndarray, w1: np.ndarray, w2: np.ndarray
) -> bool:
    """Return whether ``OverlappingKernel`` is likely to be faster than ``SparseLanes``."""
    reads_per_position = len(starts) * w2.shape[1] / a.shape[1]
    return (
        a.dtype == np.float64
        and len(w1) >= MIN_SENDER_UNITS
        and reads_per_position >= MIN_READS
    )


class BlockedKernel(ABC):
    """Blocked equivalent of ``SparseLanes``. Subclasses multiply w2 by blocks of about ``block_size`` units."""

    def __init__(
        self, a: np.ndarray, starts: np.ndarray, w3: np.ndarray, block_size: int
    ):
        self.a = a
        self.starts = starts
        self.w3_rows = w3.T.copy()
        self.busy = _sort_units_by_peak_ratio(a)
        # The last block is zero-padded. The first padding unit represents every unit with all-zero input.
        self.sources = np.full(len(a), pad_start := len(self.busy))
        self.sources[self.busy] = np.arange(pad_start)
        self.width = (
            pad_start // (pad_start // block_size + 1) // _CACHE_LINE_ITEMS + 1
        ) * _CACHE_LINE_ITEMS
        self.units = [
            slice(start, start + self.width)
            for start in range(0, pad_start + 1, self.width)
        ]
        self.owners, self.is_idle = (
            np.zeros(self.units[-1].stop, int),
            (self.sources == pad_start) * 1.0,
        )
        self.owners[:pad_start] = self.busy
        self.spare = empty_aligned(CHUNK_SAMPLES, len(self.w3_rows), self.width)
        self.d_w3_rows, self.d_b2 = np.zeros_like(self.w3_rows), np.zeros(
            len(self.w3_rows)
        )

    @abstractmethod
    def _multiply(self, block: int, preacts: np.ndarray) -> None:
        """Write a block's pre-activations w2 A + b2 for the current chunk to ``preacts``, as (samples, rows, units)."""

    @abstractmethod
    def _multiply_back(
        self, block: int, active_rows: np.ndarray, d_preacts: np.ndarray
    ) -> None:
        """Backpropagate the pre-activation gradients of a block's ``active_rows``."""

    def _padded_blocks(self, num_positions: int) -> Iterator[np.ndarray]:
        """Yield zero-padded blocks of A with shape (units, positions), reusing the same buffer."""
        padded = np.zeros((self.width, num_positions))
        for unit_ids in (self.busy[units] for units in self.units):
            padded[: len(unit_ids), : self.a.shape[1]], padded[len(unit_ids) :] = (
                self.a[unit_ids],
                0,
            )
            yield padded

    def _unsorted(self, d_blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Assemble the gradient of A, in its original unit order, from block gradients of shape (positions, units)."""
        d_a = np.zeros_like(self.a)
        for unit_ids, d_block in zip(
            (self.busy[units] for units in self.units), d_blocks
        ):
            d_a[unit_ids] = d_block[: d_a.shape[1], : len(unit_ids)].T
        return d_a

    def chunks(self, max_lanes_per_sample: int) -> list[slice]:
        num_samples = len(self.starts)
        return [
            slice(start, min(start + CHUNK_SAMPLES, num_samples))
            for start in range(0, num_samples, CHUNK_SAMPLES)
        ]

    def send(self, chunk: slice) -> np.ndarray:
        self.chunk, self.sent, preacts = (
            chunk,
            [],
            self.spare[: chunk.stop - chunk.start],
        )
        messages = np.empty((len(preacts), len(self.owners), self.w3_rows.shape[1]))
        for block, units in enumerate(self.units):
            self._multiply(block, preacts)
            (active_rows,) = (~(preacts <= 0).all(axis=0).all(axis=1)).nonzero()
            b = relu(preacts.take(active_rows, axis=1))
            w3_rows = self.w3_rows.take(active_rows, axis=0)
            np.matmul(b.swapaxes(1, 2), w3_rows, out=messages[:, units])
            self.sent.append((active_rows, b, w3_rows))
        return messages.take(self.sources, axis=1)

    def pass_back(self, d_messages: np.ndarray) -> None:
        d_sorted = d_messages.take(self.owners, axis=1)
        d_sorted[:, len(self.busy)], d_sorted[:, len(self.busy) + 1 :] = (
            self.is_idle @ d_messages,
            0,
        )
        for block, (active_rows, b, w3_rows) in enumerate(self.sent):
            d_block = d_sorted[:, self.units[block]]
            relu_mask = b > 0
            self.d_w3_rows[active_rows] += (b @ d_block).sum(axis=0)
            d_preacts = np.matmul(w3_rows, d_block.swapaxes(1, 2).copy(), out=b)
            d_preacts *= relu_mask
            self._multiply_back(block, active_rows, d_preacts)


class OverlappingKernel(BlockedKernel):
    """Blocked kernel for samples with arbitrary start positions. Windows are multiplied as views, without copying."""

    def __init__(
        self,
        a: np.ndarray,
        starts: np.ndarray,
        w2: np.ndarray,
        b2: np.ndarray,
        w3: np.ndarray,
    ):
        super().__init__(a, starts, w3, BLOCK_UNITS)
        self.w2, self.biases = w2, np.tile(b2[:, None], self.width)
        self.windows = [slice(start, start + w2.shape[1]) for start in starts.tolist()]
        self.values = empty_aligned(len(self.units), a.shape[1], self.width)
        self.d_values = None
        for values, padded in zip(self.values, self._padded_blocks(a.shape[1])):
            values[:] = padded.T

    def _multiply(self, block: int, preacts: np.ndarray) -> None:
        for window, out in zip(self.windows[self.chunk], preacts):
            np.matmul(self.w2, self.values[block, window], out=out)
            out += self.biases

    def _multiply_back(
        self, block: int, active_rows: np.ndarray, d_preacts: np.ndarray
    ) -> None:
        if self.d_values is None:
            self.d_values, self.d_w2 = np.zeros_like(self.values), np.zeros_like(
                self.w2
            )
        w2_rows = self.w2.take(active_rows, axis=0)
        values_by_unit = self.values[block].T.copy()
        d_w2_rows = np.zeros_like(w2_rows)
        for window, d_sample in zip(self.windows[self.chunk], d_preacts):
            d_w2_rows += d_sample @ values_by_unit[:, window]
            self.d_values[block, window] += w2_rows.T @ d_sample
        self.d_w2[active_rows] += d_w2_rows
        self.d_b2[active_rows] += (d_preacts @ np.ones(self.width)).sum(axis=0)

    def slopes(self) -> tuple[np.ndarray, ...]:
        return self._unsorted(self.d_values), self.d_w2, self.d_b2, self.d_w3_rows.T
