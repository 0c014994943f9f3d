"""Forward and backward passes of the forecast network, run by each task on its partition of a farm.

For turbine v with the input window X[v] (slots by measures, unscaled):

    A[v] = relu(X[v] w1' + b1)                        mixes the measures
    B[v] = relu(w2 A[v] + b2)                         mixes the time steps
    M[v] = sum over u != v of weight(u, v) B[u] / (N - 1)
    C[v] = relu(w3 M[v] + b3)                         one row per forecast step
    forecast[v] = C[v] w4' + b4                       one column per target

A turbine's own readings are therefore never used in its forecast. Graph aggregation is linear, so w3 is applied
first, which makes the messages between turbines several times smaller. Linearity also allows the senders to be
partitioned: the other partitions' contribution to w3 M is the *inflow*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from gustline.config import RecordType, Windows
from gustline.model.blocked import (
    BlockedKernel,
    OverlappingKernel,
    should_use_overlapping_kernel,
)
from gustline.model.lanes import SparseLanes, keep_freed_memory, relu
from gustline.model.sliding import SlidingKernel, can_use_sliding_kernel


def layer_shapes(
    record: RecordType, windows: Windows, hidden_dim: int | str, hidden_win: int | str
) -> list[tuple]:
    """Return the (rows, columns) shapes of w1 to w4. Each bias has one element per row."""
    return [
        (hidden_dim, len(record.measures)),
        (hidden_win, windows.inputs),
        (windows.outputs, hidden_win),
        (len(record.targets), hidden_dim),
    ]


class Network(NamedTuple):
    """The network parameters, or any tensors with the same shapes, such as their gradients.

    In all methods, ``series`` has shape (positions, senders, measures), ``starts`` holds each sample's start
    position, and ``adjacency`` holds the edge weights divided by N - 1, with shape (receivers, senders).
    """

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    w3: np.ndarray
    b3: np.ndarray
    w4: np.ndarray
    b4: np.ndarray

    @classmethod
    def random(
        cls, shapes: Sequence[tuple[int, int]], rng: np.random.Generator
    ) -> Network:
        """Initialise weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
        tensors = []
        for fan_out, fan_in in shapes:
            bound = 1 / math.sqrt(fan_in)
            tensors += [
                rng.uniform(-bound, bound, (fan_out, fan_in)),
                rng.uniform(-bound, bound, fan_out),
            ]
        return cls(*tensors)

    def flatten(self) -> np.ndarray:
        return np.concatenate([tensor.ravel() for tensor in self])

    def viewing(self, vector: np.ndarray) -> Network:
        """Return a network with the same shapes whose tensors are views of ``vector``."""
        stops = accumulate(tensor.size for tensor in self)
        return Network(
            *(
                vector[stop - tensor.size : stop].reshape(tensor.shape)
                for tensor, stop in zip(self, stops)
            )
        )

    def _needed(
        self, series: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return X compacted to the positions that the samples read, along with the remapped start positions.

        X has shape (senders, measures + 1, positions + 1): it includes a measure of ones for b1 and trailing padding.
        """
        order = np.argsort(starts)
        sorted_starts = starts[order]
        window_size = self.w2.shape[1]
        lengths = np.concatenate(
            [
                np.minimum(sorted_starts[1:] - sorted_starts[:-1], window_size),
                [window_size],
            ]
        )
        remapped_starts = np.empty_like(order)
        stops = np.cumsum(lengths)
        remapped_starts[order] = stops - lengths
        x = np.empty(
            (series.shape[1], series.shape[2] + 1, stops[-1] + 1),
            np.result_type(series, self.w1),
        )
        x[:, -1], x[..., -1], low = 1, 0, 0
        for last in np.flatnonzero(lengths == window_size):
            high = stops[last]
            stop = sorted_starts[last] + window_size
            x[:, :-1, low:high], low = (
                series[stop - high + low : stop].transpose(1, 2, 0),
                high,
            )
        return x, remapped_starts

    def _lanes(self, x: np.ndarray, starts: np.ndarray) -> SparseLanes | BlockedKernel:
        """Compute A, which overlapping samples share, and return a suitable kernel for it."""
        keep_freed_memory()
        a = relu(np.column_stack([self.w1, self.b1]) @ x).reshape(-1, x.shape[2])
        fallback_cls = (
            OverlappingKernel
            if should_use_overlapping_kernel(a, starts, self.w1, self.w2)
            else SparseLanes
        )
        kernel_cls = (
            SlidingKernel
            if can_use_sliding_kernel(a, starts, self.w2, self.b2)
            else fallback_cls
        )
        return kernel_cls(a, starts, self.w2, self.b2, self.w3)

    def _send(
        self, kernel: SparseLanes | BlockedKernel, adjacency: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's slice of the samples and these senders' contribution to w3 M."""
        for chunk in kernel.chunks(len(self.b1) * max(adjacency.shape)):
            messages = kernel.send(chunk)
            received = adjacency @ messages.reshape(
                len(messages), adjacency.shape[1], -1
            )
            yield chunk, received.reshape(
                len(messages), len(adjacency), len(self.b1), -1
            )

    def _read_out(
        self, chunk: slice, received: np.ndarray, inflow: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the activations C and the forecasts for one chunk."""
        c = relu(
            (received if inflow is None else received + inflow[chunk])
            + self.b3[None].repeat(len(self.b1), 0)
        )
        return c, (self.w4 @ c).transpose(0, 3, 1, 2) + self.b4

    def inflow(
        self, series: np.ndarray, starts: np.ndarray, adjacency: np.ndarray
    ) -> np.ndarray:
        """Return these senders' contribution to w3 M, with shape (samples, receivers, hidden_dim, steps)."""
        chunks = self._send(self._lanes(*self._needed(series, starts)), adjacency)
        return np.concatenate([received for _, received in chunks])

    def forecast(
        self,
        series: np.ndarray,
        starts: np.ndarray,
        adjacency: np.ndarray,
        inflow: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return forecasts of shape (samples, steps, receivers, targets)."""
        chunks = self._send(self._lanes(*self._needed(series, starts)), adjacency)
        return np.concatenate(
            [self._read_out(chunk, received, inflow)[1] for chunk, received in chunks]
        )

    def sender_gradient(
        self,
        series: np.ndarray,
        starts: np.ndarray,
        adjacency: np.ndarray,
        grad_fn: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Return the flattened gradient through these senders, given upstream gradient ``grad_fn(chunk, received)``."""
        x, starts = self._needed(series, starts)
        kernel = self._lanes(x, starts)
        for chunk, received in self._send(kernel, adjacency):
            d_messages = adjacency.T @ grad_fn(chunk, received).reshape(
                len(received), len(adjacency), -1
            )
            kernel.pass_back(d_messages.reshape(len(received), -1, len(self.b3)))
        d_a, d_w2, d_b2, d_w3 = kernel.slopes()
        d_a *= kernel.a > 0
        d_w1_b1 = (d_a.reshape(len(x), len(self.b1), -1) @ x.swapaxes(1, 2)).sum(axis=0)
        return Network(
            d_w1_b1[:, :-1],
            d_w1_b1[:, -1],
            d_w2,
            d_b2,
            d_w3,
            *map(np.zeros_like, self[5:]),
        ).flatten()

    def error_gradient(
        self,
        series: np.ndarray,
        starts: np.ndarray,
        adjacency: np.ndarray,
        labels: np.ndarray,
        inflow: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors against ``labels`` and its flattened gradient, taking relu'(0) = 0.

        If given, ``inflow`` is treated as a constant and overwritten with the upstream gradient for its senders.
        """
        flat_grads = np.zeros(sum(tensor.size for tensor in self))
        readout_grads = self.viewing(flat_grads)
        squared_errors = []

        def backprop_readout(chunk: slice, received: np.ndarray) -> np.ndarray:
            c, forecasts = self._read_out(chunk, received, inflow)
            errors = forecasts - labels[chunk]
            squared_errors.append(np.square(errors).sum())
            d_forecasts = np.ascontiguousarray(
                2 * errors.transpose(0, 2, 3, 1), c.dtype
            )
            d_c = np.einsum("th,srtk->srhk", self.w4, d_forecasts)
            d_c *= c > 0
            readout_grads.w4[:] += (d_forecasts @ c.swapaxes(2, 3)).sum(axis=(0, 1))
            readout_grads.b4[:] += d_forecasts.sum(axis=(0, 1, 3))
            readout_grads.b3[:] += d_c.sum(axis=(0, 1)).sum(axis=0)
            if inflow is not None:
                inflow[chunk] = d_c
            return d_c

        sender_grads = self.sender_gradient(series, starts, adjacency, backprop_readout)
        return float(sum(squared_errors)), flat_grads + sender_grads


@dataclass
class Adam:
    """Adam (Kingma and Ba, 2015). ``state`` has three rows: flattened weights, first moments and second moments."""

    DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-8

    state: np.ndarray
    steps: int = 0

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> Adam:
        return cls(np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]))

    @property
    def weights(self) -> np.ndarray:
        return self.state[0]

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        """Update the state in place."""
        weights, first_moment, second_moment = self.state
        self.steps += 1
        first_moment += (1 - self.DECAY) * (gradient - first_moment)
        second_moment += (1 - self.SQUARE_DECAY) * (
            np.square(gradient, dtype=np.float64) - second_moment
        )
        scale = (
            np.sqrt(second_moment / (1 - self.SQUARE_DECAY**self.steps)) + self.EPSILON
        )
        weights -= learning_rate / (1 - self.DECAY**self.steps) * first_moment / scale
