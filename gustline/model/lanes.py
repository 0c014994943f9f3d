"""Forward and backward passes for the network's most expensive step: the messages w3 relu(w2 A + b2) per window of A.

A has shape (units, positions + 1), with one *unit* per sender and row of w1, each padded with a trailing zero. A *lane*
is one (sample, unit) pair. Lanes are independent until graph aggregation, and each outputs one value per forecast step.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Maximum number of lanes per block, chosen to fit in the CPU cache.
BLOCK_LANES = 768

#: Approximate number of lanes per chunk of samples.
CHUNK_LANES = 4_096

_ZEROS = {
    np.dtype(dtype): np.zeros(1 << 14, dtype) for dtype in (np.float32, np.float64)
}


@cache
def keep_freed_memory() -> None:
    """Raise glibc's trim threshold so that memory is reused between passes, avoiding repeated page faults.

    glibc returns free memory to the OS once it reaches twice the size of the largest block freed so far, counting only
    blocks under 32 MB. This allocates and frees one block just below that limit, without touching its pages.
    """
    np.empty(30 << 20, np.uint8)


def blocks(length: int, max_size: int) -> list[slice]:
    """Split ``length`` items into the fewest slices of at most ``max_size``, all of roughly equal size."""
    num_blocks = -(-length // max_size)
    return [
        slice(length * index // num_blocks, length * (index + 1) // num_blocks)
        for index in range(num_blocks)
    ]


def relu(values: np.ndarray) -> np.ndarray:
    """Apply ReLU, possibly in place. ``np.maximum`` is much faster against an array of zeros than against a scalar."""
    flat = values.reshape(-1)
    zeros = _ZEROS[values.dtype]
    for start in range(0, len(flat), len(zeros)):
        block = flat[start : start + len(zeros)]
        np.maximum(block, zeros[: len(block)], out=block)
    return flat.reshape(values.shape)


def _sliding_windows(values: np.ndarray, length: int) -> np.ndarray:
    """View a contiguous array as sliding windows of ``length``. Each is a single item, copied in one operation."""
    return np.ndarray(
        values.size - length + 1,
        f"V{length * values.itemsize}",
        values,
        strides=values.itemsize,
    )


def _gather_windows(
    windows: np.ndarray, offsets: np.ndarray, kind: np.dtype
) -> np.ndarray:
    return windows[offsets].view(kind).reshape(len(offsets), -1)


class SparseLanes:
    """Sparse kernel for samples with arbitrary start positions.

    After ReLU, many lanes have all-zero input and therefore produce the same message. Even more have a zero gradient.
    The products with w2 are computed only for the remaining lanes, which does not change the result.
    """

    def __init__(
        self,
        a: np.ndarray,
        starts: np.ndarray,
        w2: np.ndarray,
        b2: np.ndarray,
        w3: np.ndarray,
    ):
        self.a = a
        self.starts = starts
        self.w2 = w2
        self.b2 = b2
        self.w3 = w3
        self.w2_b2 = np.vstack([w2.T, b2])
        self.idle_message = w3 @ np.maximum(b2, 0)
        self.windows = _sliding_windows(a, w2.shape[1] + 1)
        self.has_input = _sliding_windows(a != 0, w2.shape[1])
        self.d_a = None

    def chunks(self, max_lanes_per_sample: int) -> list[slice]:
        """Split the samples into chunks, given the maximum number of lanes a sample has at any stage."""
        return blocks(len(self.starts), max(1, CHUNK_LANES // max_lanes_per_sample))

    def _inputs(self, offsets: np.ndarray) -> np.ndarray:
        """Return one row per lane: its window of A, followed by a 1 that folds the bias into the matrix product."""
        rows = _gather_windows(self.windows, offsets, self.a.dtype)
        rows[:, -1] = 1
        return rows

    def send(self, chunk: slice) -> np.ndarray:
        """Run the forward pass for one chunk and return messages of shape (samples, units, steps)."""
        offsets = (
            self.starts[chunk, None] + np.arange(0, self.a.size, self.a.shape[1])
        ).ravel()
        self.busy = np.flatnonzero(
            _gather_windows(self.has_input, offsets, bool).any(axis=1)
        )
        self.offsets, self.b = offsets[self.busy], np.empty(
            (len(self.busy), len(self.b2)), self.a.dtype
        )
        messages = np.empty((len(self.busy) + 1, len(self.w3)), self.a.dtype)
        for block in blocks(len(self.busy), BLOCK_LANES):
            b = relu(
                np.matmul(
                    self._inputs(self.offsets[block]), self.w2_b2, out=self.b[block]
                )
            )
            np.matmul(b, self.w3.T, out=messages[block])
        messages[-1], message_idx = self.idle_message, np.full(
            len(offsets), len(self.busy)
        )
        message_idx[self.busy] = np.arange(len(self.busy))
        return messages.take(message_idx, axis=0).reshape(-1, len(self.a), len(self.w3))

    def pass_back(self, d_messages: np.ndarray) -> None:
        """Run the backward pass for the most recent ``send`` call and accumulate the gradients."""
        if self.d_a is None:
            self.d_a, self.d_w2_b2, self.d_w3 = map(
                np.zeros_like, (self.a, self.w2_b2, self.w3)
            )
            self.d_idle = np.zeros_like(self.idle_message)
        d_messages = d_messages.reshape(-1, len(self.w3))
        d_windows = _sliding_windows(self.d_a, self.w2.shape[1])
        zero_input_mask = np.ones(len(d_messages), self.a.dtype)
        zero_input_mask[self.busy] = 0
        self.d_idle += zero_input_mask @ d_messages
        nonzero_idx = np.flatnonzero(
            (np.abs(d_messages) @ np.ones_like(self.d_idle))[self.busy] != 0
        )
        for block in blocks(len(nonzero_idx), BLOCK_LANES):
            lanes, offsets, b = (
                rows.take(nonzero_idx[block], axis=0)
                for rows in (self.busy, self.offsets, self.b)
            )
            d_block = d_messages.take(lanes, axis=0)
            self.d_w3 += d_block.T @ b
            d_b = d_block @ self.w3
            d_b *= b > 0
            self.d_w2_b2 += self._inputs(offsets).T @ d_b
            d_inputs = d_b @ self.w2
            # Windows from different samples overlap, so accumulate their gradients one sample at a time.
            bounds = np.searchsorted(
                lanes, np.arange(0, len(d_messages) + 1, len(self.a))
            ).tolist()
            for rows in (
                slice(start, stop)
                for start, stop in zip(bounds, bounds[1:])
                if start < stop
            ):
                d_inputs[rows] += _gather_windows(
                    d_windows, offsets[rows], self.a.dtype
                )
                d_windows[offsets[rows]] = d_inputs[rows].view(d_windows.dtype)[:, 0]

    def slopes(self) -> tuple[np.ndarray, ...]:
        """Return the gradients of A, w2, b2 and w3, accumulated over all backward passes."""
        d_b2 = self.d_w2_b2[-1] + self.d_idle @ self.w3 * (self.b2 > 0)
        return (
            self.d_a,
            self.d_w2_b2[:-1].T,
            d_b2,
            self.d_w3 + np.outer(self.d_idle, np.maximum(self.b2, 0)),
        )
