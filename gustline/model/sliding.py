"""Kernel for consecutive samples, where multiplying by w2 is a convolution over time.

Winograd's minimal filtering (Lavin and Gray, 2016) computes STRIDE outputs of a STRIDE-tap filter with 2 * STRIDE - 1
multiplications instead of STRIDE squared. w2 is split into such filters, and both the filters and A are evaluated at
that many interpolation *points*. Everything is still matrix multiplication, at about a third of the per-sample cost.
"""

from __future__ import annotations

import numpy as np

from gustline.model.blocked import (
    CHUNK_SAMPLES,
    BlockedKernel,
    empty_aligned,
    prefix_view,
)

STRIDE = CHUNK_SAMPLES

#: With fewer samples, the cost of transforming A outweighs the savings.
MIN_SAMPLES = 2 * STRIDE

#: Approximate number of units per multiplication block, sized to fit in the CPU cache.
BLOCK_UNITS = 96

#: Upper bound on the rounding error, relative to the largest possible value of w2 A.
ROUNDING = 1e-13
#: Maximum acceptable rounding error, relative to the largest bias.
TOLERANCE = 1e-6

_POINTS = 2 * STRIDE - 1


def _evaluation_matrix(terms: int) -> np.ndarray:
    """Return the (points, terms) polynomial evaluation matrix. Evenly spaced angles keep rounding error small."""
    angles = np.arange(_POINTS)[:, None] * np.pi / _POINTS
    powers = np.arange(terms)
    return np.sin(angles) ** powers * np.cos(angles) ** powers[::-1]


_EVALUATE = _evaluation_matrix(STRIDE)
_INTERPOLATE = np.linalg.inv(_evaluation_matrix(_POINTS))

#: Maps the bias and the products at all points to the outputs of one stride.
_OUTPUT_TRANSFORM = np.column_stack([np.ones(STRIDE), _EVALUATE.T])


def split_sliding_runs(starts: np.ndarray) -> list[np.ndarray]:
    """Return indices into ``starts``: an array per consecutive run of at least ``MIN_SAMPLES``, then any remainder."""
    run_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) != 1)
    lengths = np.bincount(run_ids)
    is_long = lengths >= MIN_SAMPLES
    long_runs = [
        np.arange(stop - length, stop)
        for stop, length in zip(np.cumsum(lengths)[is_long], lengths[is_long])
    ]
    return [
        indices
        for indices in (*long_runs, np.flatnonzero(~is_long[run_ids]))
        if len(indices)
    ]


def can_use_sliding_kernel(
    a: np.ndarray, starts: np.ndarray, w2: np.ndarray, b2: np.ndarray
) -> bool:
    """Return whether ``SlidingKernel`` is both faster and accurate to within rounding error.

    Samples in the same stride share rounding errors. An extreme input value could therefore affect samples whose
    windows exclude it, and an all-zero window with zero bias would not give exactly 0, where the ReLU gradient is zero.
    """
    if (
        a.dtype != np.float64
        or len(starts) < MIN_SAMPLES
        or (np.diff(starts) != 1).any()
    ):
        return False
    error_bound = ROUNDING * a.max() * np.abs(w2).sum(axis=1).max()
    abs_biases = np.abs(b2)
    return bool(error_bound < min(abs_biases.min(), TOLERANCE * abs_biases.max()))


def _flatten_rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(values), -1)


def _gradient_by_position(d_values: np.ndarray) -> np.ndarray:
    """Convert the gradient of a block of A from the interpolation points to shape (positions, units)."""
    d_block = np.zeros((len(d_values) + 1, STRIDE, d_values.shape[2]))
    np.matmul(_INTERPOLATE[:STRIDE], d_values, out=d_block[:-1])
    d_block[1:, :-1] += _INTERPOLATE[STRIDE:] @ d_values
    return d_block.reshape(-1, d_block.shape[2])


class SlidingKernel(BlockedKernel):
    """Winograd convolution kernel for consecutive ``starts`` beginning at 0.

    ``filters`` has shape (rows, points, reach), and each block of ``values`` has shape (strides, points, units).
    """

    def __init__(
        self,
        a: np.ndarray,
        starts: np.ndarray,
        w2: np.ndarray,
        b2: np.ndarray,
        w3: np.ndarray,
    ):
        super().__init__(a, starts, w3, BLOCK_UNITS)
        self.inputs = w2.shape[1]
        filters = np.pad(w2, [(0, 0), (0, -self.inputs % STRIDE)]).reshape(
            len(w2), -1, STRIDE
        )
        self.filters = _EVALUATE @ filters.swapaxes(1, 2)
        self.reach = filters.shape[1]
        num_strides = -(-len(starts) // STRIDE) + self.reach - 1
        self.values = empty_aligned(len(self.units), num_strides, _POINTS, self.width)
        self.d_values = None
        for values, padded in zip(
            self.values, self._padded_blocks((num_strides + 1) * STRIDE)
        ):
            byte_strides = (STRIDE * padded.itemsize, *padded.T.strides)
            np.matmul(
                _INTERPOLATE.T,
                np.ndarray(values.shape, padded.dtype, padded, strides=byte_strides),
                out=values,
            )
        # Plane 0 always holds the bias. Later planes hold the products, or the gradients of both in the backward pass.
        self.products = empty_aligned(_POINTS + 2, len(w2), self.width)
        self.products[0] = b2[:, None]

    @property
    def _strides(self) -> slice:
        """The slice of strides read by the current chunk."""
        return slice(first := self.chunk.start // STRIDE, first + self.reach)

    def _multiply(self, block: int, sums: np.ndarray) -> None:
        values = self.values[block, self._strides]
        np.matmul(
            self.filters.swapaxes(0, 1), values.swapaxes(0, 1), out=self.products[1:-1]
        )
        np.matmul(
            _OUTPUT_TRANSFORM[: len(sums)],
            _flatten_rows(self.products[:-1]),
            out=_flatten_rows(sums),
        )

    def _multiply_back(self, block: int, live: np.ndarray, d_sums: np.ndarray) -> None:
        if self.d_values is None:
            self.d_values, self.d_filters = np.zeros_like(self.values), np.zeros_like(
                self.filters
            )
            self.terms = empty_aligned(
                self.reach, _POINTS, max(self.width, len(self.filters))
            )
            # Copy because BLAS is slow on small matrix products whose second operand is a transposed view.
            self.by_unit = self.values.transpose(0, 2, 3, 1).copy()
        d_products = prefix_view(self.products[1:], _POINTS + 1, len(live), self.width)
        np.matmul(
            _OUTPUT_TRANSFORM[: len(d_sums)].T,
            _flatten_rows(d_sums),
            out=_flatten_rows(d_products),
        )
        self.d_b2[live] += d_products[0].sum(axis=1)
        terms = prefix_view(self.terms, self.reach, _POINTS, self.width)
        np.matmul(
            self.filters.take(live, axis=0).transpose(1, 2, 0),
            d_products[1:],
            out=terms.swapaxes(0, 1),
        )
        self.d_values[block, self._strides] += terms
        terms = prefix_view(self.terms, len(live), _POINTS, self.reach)
        np.matmul(
            d_products[1:],
            self.by_unit[block, ..., self._strides],
            out=terms.swapaxes(0, 1),
        )
        self.d_filters[live] += terms

    def slopes(self) -> tuple[np.ndarray, ...]:
        d_w2 = _flatten_rows(self.d_filters.swapaxes(1, 2) @ _EVALUATE)[
            :, : self.inputs
        ]
        return (
            self._unsorted(map(_gradient_by_position, self.d_values)),
            d_w2,
            self.d_b2,
            self.d_w3_rows.T,
        )
