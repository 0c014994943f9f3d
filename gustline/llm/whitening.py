"""PCA whitening for embeddings: project onto the top principal components and scale to unit variance.

The covariance is computed in two passes, one for the mean and one for the products of the *centred* vectors, so it is
numerically stable even when the mean is large. Tasks compute the products per batch and Spark sums their lower
triangles. Only the resulting matrix is collected and decomposed on the driver, and the projection is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.arrays import to_list_array, to_matrix
from gustline.llm.eigen import leading_eigenpairs
from gustline.llm.frames import map_batches, vector_sum
from gustline.runtime import aggregate, quoted, create_local_df

#: Vectors with more dimensions are rejected. This caps the covariance and projection matrices at 128 MiB each.
MAX_DIMENSIONS = 4_096

#: Components with a lower explained variance ratio are rounding noise and cannot be whitened.
MIN_EXPLAINED_VARIANCE = 1e-12

_IS_FINITE_VECTOR = "forall(vector, x -> abs(double(x)) < double('inf'))"
_MODEL_SCHEMA = "component int, count bigint, variance double, vector array<double>"


class Moments(NamedTuple):
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, max_dimensions: int = MAX_DIMENSIONS) -> Moments:
    """Compute the moments of the ``vector`` column. Return one-dimensional zeros if there are no valid vectors."""
    valid_df = df.selectExpr("CAST(vector AS array<double>) AS vector").where(
        _IS_FINITE_VECTOR
    )
    count, dim = valid_df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    if dim > max_dimensions:
        raise ValueError(
            f"vectors have {dim} dimensions, more than max_dimensions = {max_dimensions}"
        )
    mean = vector_sum(
        valid_df, dim, lambda batch: to_matrix(batch["vector"], dim).sum(axis=0)
    ) / max(count, 1)

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch["vector"], dim) - mean
        return np.append(
            (centred.T @ centred)[np.tri(dim, dtype=bool)], centred.sum(axis=0)
        )

    sums = vector_sum(valid_df, dim * (dim + 3) // 2, compute_partial_sums) / max(
        count, 1
    )
    lower = np.zeros((dim, dim))
    residual = sums[-dim:]
    lower[np.tri(dim, dtype=bool)] = sums[:-dim]
    # The residual corrects for rounding error in the first-pass mean.
    return Moments(
        count,
        mean + residual,
        lower + np.tril(lower, -1).T - np.outer(residual, residual),
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA model fitted on ``count`` vectors. ``components`` are unit-norm rows sorted by descending ``variances``."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame, num_components: int, max_dimensions: int = MAX_DIMENSIONS
) -> WhiteningModel:
    """Fit up to ``num_components`` principal components on the ``vector`` column, without sampling.

    Null vectors and vectors with null or non-finite elements are skipped. Short vectors are zero-padded, and
    duplicates are kept. Zero-variance components are dropped, so an empty table or a table of identical vectors
    yields no components. Components with equal variance are still orthogonal. Other columns are ignored.
    """
    if num_components < 1:
        raise ValueError("whitening needs at least one component")
    count, mean, covariance = compute_moments(df, max_dimensions)
    if not np.isfinite(total := np.trace(covariance)):
        raise OverflowError("the variance of the vectors does not fit a double")
    variances, eigenvectors = leading_eigenpairs(covariance, num_components)
    has_variance = (variances > MIN_EXPLAINED_VARIANCE * total) & (
        total > np.square(np.spacing(mean)).sum()
    )
    return WhiteningModel(
        count, mean, eigenvectors[has_variance], variances[has_variance], float(total)
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model as a new Parquet table so that future vectors can be projected into the same space.

    The table has one row per ``component``, numbered from 1. Row 0 holds the mean and the total variance.
    """
    pairs = zip(
        [model.total_variance, *model.variances], [model.mean, *model.components]
    )
    rows = [
        {
            "component": index,
            "count": model.count,
            "variance": variance,
            "vector": vector.tolist(),
        }
        for index, (variance, vector) in enumerate(pairs)
    ]
    create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by ``save_whitening``, bit for bit. Raise ``ValueError`` on missing or duplicate rows."""
    columns = (
        spark.read.schema(_MODEL_SCHEMA)
        .parquet(path)
        .toArrow()
        .sort_by("component")
        .to_pydict()
    )
    if columns["component"] != list(range(max(len(columns["component"]), 1))):
        raise ValueError(f"{path} does not hold one whole whitening")
    vectors, (total, *variances) = np.array(columns["vector"]), columns["variance"]
    return WhiteningModel(
        columns["count"][0], vectors[0], vectors[1:], np.array(variances), total
    )


def _project(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    mean, projection = shared.value
    whitened = (to_matrix(batch["vector"], len(mean)) - mean) @ projection
    return {
        "whitened": to_list_array(
            whitened.ravel(), np.arange(len(batch) + 1) * projection.shape[1]
        )
    }


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Replace each ``vector`` with its whitened coordinates, or with null if the vector is invalid.

    Elements beyond the fitted dimension are ignored. All other columns pass through, regardless of their names.
    """
    projection = model.components.T / np.sqrt(model.variances)
    shared = df.sparkSession.sparkContext.broadcast((model.mean, projection))
    other_cols = [name for name in df.columns if name.lower() != "vector"]
    aliases = [f"column_{index}" for index in range(len(other_cols))]
    input_df = df.select(*map(quoted, other_cols), "vector").toDF(*aliases, "vector")
    vector_expr = "if(usable, CAST(vector AS array<double>), NULL) AS vector"
    input_df = input_df.selectExpr(
        *aliases, f"{_IS_FINITE_VECTOR} AS usable", vector_expr
    )
    result_df = map_batches(
        input_df,
        partial(_project, shared),
        "whitened array<double>",
        carry=[*aliases, "usable"],
    )
    return result_df.select(*aliases, F.expr("if(usable, whitened, NULL)")).toDF(
        *other_cols, "vector"
    )


def identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    dim = len(model.components)
    covariance = compute_moments(
        whiten(df.select("vector"), model), max(dim, 1)
    ).covariance
    return float(np.abs(covariance[:dim, :dim] - np.eye(dim)).max(initial=0))


def integer_sums(df: DataFrame) -> list[int]:
    """Return the exact per-dimension sums of the integer ``vector`` column."""
    exploded_df = df.selectExpr("posexplode(vector) AS (dimension, entry)")
    sums_df = aggregate(exploded_df, ["dimension"], "sum(CAST(entry AS decimal(28)))")
    return [int(total) for _, total in sorted(sums_df.collect())]


def _deviations(count: int, sums: Sequence[int], batch: pa.RecordBatch) -> dict:
    vectors = to_matrix(batch["vector"], len(sums))
    # Fall back to arbitrary-precision Python integers if int64 could overflow.
    bound = (
        np.square(count * np.abs(vectors.astype(float)) + np.abs(np.array(sums, float)))
        .sum(axis=1)
        .max()
    )
    dtype = np.int64 if bound < 2**62 else object
    deviations = np.square(count * vectors.astype(dtype) - np.array(sums, dtype)).sum(
        axis=1
    )
    overflows = deviations > np.iinfo(np.int64).max
    return {
        "deviation": pa.array(
            np.where(overflows, 0, deviations).astype(np.int64), mask=overflows
        )
    }


def with_deviations(df: DataFrame, count: int, sums: Sequence[int]) -> DataFrame:
    """Return ``vec_id``, the integer ``vector`` x, and its exact ``deviation``, |``count`` x - ``sums``|^2.

    The deviation is the squared distance from the mean, scaled by the squared count. It is null on int64 overflow.
    """
    vectors_df = df.select("vec_id", "vector")
    return map_batches(
        vectors_df,
        partial(_deviations, count, sums),
        "deviation bigint",
        carry=vectors_df.columns,
    )
