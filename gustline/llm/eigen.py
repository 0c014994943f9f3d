"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, "Matrix Computations", chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts finds only the requested
eigenvalues, and inverse iteration finds their eigenvectors. Vectors for a *cluster* of close eigenvalues would be
nearly parallel, so they are reorthogonalized after every iteration.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Consecutive eigenvalues belong to one cluster if their gap is below this fraction of the matrix norm.
CLUSTER_GAP = 1e-3
INVERSE_ITERATIONS = 4

_EPSILON = np.finfo(float).eps


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the spectral radius, or 1 for the zero matrix."""
        return (
            float(np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0))
            or 1.0
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        min_pivot = self.norm * _EPSILON**2
        for diag, off_diag_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = diag - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def leading_values(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorized bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        midpoints, radius = np.zeros(count), self.norm
        while radius > self.norm * _EPSILON / 8:
            radius /= 2
            midpoints += np.where(self.count_below(midpoints) > ranks, -radius, radius)
        return midpoints

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - ``shift``) x = ``rhs`` by elimination with partial pivoting. Near-zero pivots are clamped."""
        size, min_pivot = len(rhs), self.norm * _EPSILON
        diag = [*(self.diagonal - shift), 0]
        off_diag = [*self.beside, 0, 0]
        rhs = [*rhs, 0]
        # Each row holds three coefficients starting at the pivot column, followed by the right-hand side.
        upper, row = [], (diag[0], off_diag[0], 0, rhs[0])
        for next_idx in range(1, size + 1):
            next_row = (
                off_diag[next_idx - 1],
                diag[next_idx],
                off_diag[next_idx],
                rhs[next_idx],
            )
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            pivot = row[0] if abs(row[0]) >= min_pivot else min_pivot
            upper.append((pivot, *row[1:]))
            factor = next_row[0] / pivot
            row = (
                next_row[1] - factor * row[1],
                next_row[2] - factor * row[2],
                0,
                next_row[3] - factor * row[3],
            )
        x = np.zeros(size + 2)
        for i, (pivot, superdiag1, superdiag2, rhs_value) in reversed(
            list(enumerate(upper))
        ):
            x[i] = (rhs_value - superdiag1 * x[i + 1] - superdiag2 * x[i + 2]) / pivot
        return x[:size]

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return one unit eigenvector per row for ``eigenvalues``, which must be in descending order."""
        eigenvectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, (value, vector) in enumerate(zip(eigenvalues, eigenvectors)):
            if shift - value > CLUSTER_GAP * self.norm:
                cluster_start = i
            # Keep shifts distinct, or the previously computed eigenvectors would dominate the iteration.
            shift = min(value, shift - 4 * _EPSILON * self.norm)
            cluster_basis = eigenvectors[cluster_start:i]
            for _ in range(INVERSE_ITERATIONS):
                vector[:] = self.solve(shift, vector)
                for _ in range(2):
                    vector -= cluster_basis.T @ (cluster_basis @ vector)
                vector /= np.linalg.norm(vector)
        return eigenvectors


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return the tridiagonal form and the unit Householder vectors. Reflector k acts on indices greater than k."""
    reduced, reflectors = matrix.astype(float), []
    for k in range(len(reduced) - 2):
        column = reduced[k + 1 :, k]
        submatrix = reduced[k + 1 :, k + 1 :]
        reflector = column.copy()
        column[0] = -np.copysign(np.linalg.norm(column), column[0])
        reflector[0] -= column[0]
        reflector /= np.abs(reflector).max() or 1
        reflector /= np.linalg.norm(reflector) or 1
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= np.column_stack([reflector, update]) @ np.stack(
            [2 * update, 2 * reflector]
        )
        reflectors.append(reflector)
    return (
        Tridiagonal(reduced.diagonal().copy(), reduced.diagonal(-1).copy()),
        reflectors,
    )


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = tridiagonal.leading_values(min(count, len(matrix)))
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for k, reflector in reversed(list(enumerate(reflectors))):
        eigenvectors[:, k + 1 :] -= np.outer(
            eigenvectors[:, k + 1 :] @ reflector, 2 * reflector
        )
    largest_entries = eigenvectors[
        np.arange(len(eigenvectors)), np.abs(eigenvectors).argmax(axis=1)
    ]
    return eigenvalues * scale, eigenvectors * np.sign(largest_entries)[:, None]
