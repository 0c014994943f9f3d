"""SQL expressions for distances between turbines and distance-based edge weights."""

import math


def distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two structs with ``x`` and ``y`` fields."""
    return (
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def gaussian_weight(dist: str, sigma: str) -> str:
    """Return exp(-(dist / sigma)^2), or 0 if ``sigma`` is 0 (all distances in the farm are equal)."""
    return f"if({sigma} > 0, exp(-({dist} / {sigma}) * ({dist} / {sigma})), 0D)"


def apply_threshold(weight: str, threshold: float) -> str:
    """Return ``weight`` if it is strictly above the threshold, otherwise 0."""
    return f"if({weight} > {threshold}D, {weight}, 0D)"


def reach(sigma: str, threshold: float) -> str:
    """Return the cutoff distance below which an edge's weight exceeds the threshold."""
    return (
        f"({sigma} * {math.sqrt(-math.log(threshold))}D)"
        if threshold > 0
        else "double('inf')"
    )
