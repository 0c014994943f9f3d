"""Linear baseline: one ridge regression per forecast step on the turbine's own lagged target values.

A single pass aggregates the second moments of the windows. Their size is quadratic in the window length and
independent of the data volume, and they are sufficient both to fit the model and to evaluate it on any file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gustline.model.patches import Patch, Patches


def window_moments(patches: Patches) -> dict[int, np.ndarray]:
    """Return the sum of z z' over all examples, keyed by file number, where z = [1, inputs, labels]."""
    size = patches.windows.span + 1

    def compute_gram_matrices(
        partition: Iterator[Patch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for patch in partition:
            examples = sliding_window_view(
                patch.targets[:, :, 0].T, size - 1, axis=1
            ).reshape(-1, size - 1)
            z = np.column_stack([np.ones(len(examples)), examples])
            yield patch["file_no"], (z.T @ z).ravel()

    return {
        file_no: sums.reshape(size, size)
        for file_no, sums in patches.sum(compute_gram_matrices).items()
    }


def fit_ridge(moments: np.ndarray, num_lags: int, penalty: float = 1.0) -> np.ndarray:
    """Fit ridge coefficients of shape (1 + num_lags, steps). The first row holds the unpenalised intercepts."""
    mean = moments[0, 1:] / moments[0, 0]
    scatter = moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)
    weights = np.linalg.solve(
        scatter[:num_lags, :num_lags] + penalty * np.eye(num_lags),
        scatter[:num_lags, num_lags:],
    )
    return np.vstack([mean[num_lags:] - mean[:num_lags] @ weights, weights])


def step_errors(moments: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the mean squared error per forecast step on the examples summarised by ``moments``."""
    residual = np.vstack([coefficients, -np.eye(coefficients.shape[1])])
    return np.maximum((residual * (moments @ residual)).sum(axis=0), 0) / moments[0, 0]
