"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

The index has two tables: the exact vectors, and shards of *approximations*, which quantize each component to a
one-byte cell index. A search scans only the quantized vectors, pairing each shard with each block of queries. This
gives lower and upper bounds on every score, which prune all but a few candidates per query and shard. Exact vectors
are then fetched in growing batches, in descending order of their upper bounds across all shards, until no remaining
candidate can beat the k-th result.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import to_matrix, flatten_list_array, concat_ranges
from gustline.llm.frames import bloom_filter_join, map_batches, one_by_one, stage
from gustline.runtime import aggregate, create_empty_df, spread

#: Target number of vector components per shard or query block.
SHARD_COMPONENTS = 1 << 19
CELL_BITS = 8

_QUERIES_PER_SCAN = 64
_FETCH_GROWTH = 16
_PAIR_KEY = ["query_id", "vec_id"]


class VectorIndex(NamedTuple):
    """A VA-file index: ``approximations`` has one row per ``shard``, and ``vectors`` has one row per ``vec_id``."""

    approximations: DataFrame
    vectors: DataFrame


def to_fixed_point(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Return ``vec_id`` and a fixed-point ``vector`` with floor(``scale`` * x) for each component x of ``column``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    finite_df = vectors.where(f"forall({column}, x -> abs(double(x)) < double('inf'))")
    return finite_df.selectExpr(
        "vec_id", f"transform({column}, x -> floor({scale} * double(x))) AS vector"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return stage(
        aggregate(
            valid_df,
            ["bigint(vec_id) AS vec_id"],
            "max(CAST(vector AS array<bigint>)) AS vector",
        )
    )


def _group_vectors_by_hash(
    vectors: DataFrame, components_per_group: int
) -> tuple[DataFrame, int]:
    """Bucket vectors by id hash. Return one row per group (``group_no``, ``ids``, ``vectors``) and the bucket count."""
    n_groups = vectors.selectExpr(
        f"count(*) * greatest(max(size(vector)), 1) div {components_per_group} + 1"
    ).first()[0]
    partitioned = spread(
        vectors.selectExpr("*", f"int(pmod(xxhash64(vec_id), {n_groups})) AS group_no"),
        "group_no",
    )
    groups = aggregate(
        partitioned, ["group_no"], "collect_list(struct(vec_id, vector)) AS members"
    )
    return (
        groups.selectExpr(
            "group_no", "members.vec_id AS ids", "members.vector AS vectors"
        ),
        n_groups,
    )


def _quantize_shard(bits: int, shard: pa.RecordBatch) -> dict:
    """Quantize a shard to cell indices. ``copies`` counts each vector's duplicates that have a smaller id."""
    vectors = shard["vectors"].flatten()
    ids = shard["ids"].flatten().to_numpy()
    matrix = to_matrix(vectors, max(flatten_list_array(vectors)[1].max(), 1))
    if np.abs(matrix.astype(float)).max() >= 2**62:
        raise OverflowError("components must lie within 62 bits")
    mins = matrix.min(axis=0)
    widths = (matrix.max(axis=0) - mins >> bits) + 1
    _, inverse, counts = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    copies = np.empty_like(ids)
    copies[np.lexsort((ids, inverse))] = concat_ranges(0, counts)
    arrays = {
        "lows": mins,
        "widths": widths,
        "copies": copies,
        "cells": ((matrix - mins) // widths).astype(np.uint8),
    }
    return {name: [array.tobytes()] for name, array in arrays.items()}


def build_index(
    vectors: DataFrame, bits: int = CELL_BITS, shard_components: int = SHARD_COMPONENTS
) -> VectorIndex:
    """Build a VA-file index over the integer ``vectors`` (``vec_id``, ``vector``).

    Each dimension of a shard is quantized into 2 ** ``bits`` equal-width cells. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the lexicographically greatest vector. Short vectors
    are zero-padded. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    shards = _group_vectors_by_hash(
        valid_df := _clean_vectors(vectors), shard_components
    )[0].withColumnRenamed("group_no", "shard")
    schema = "lows binary, widths binary, copies binary, cells binary"
    approximations = map_batches(
        shards,
        partial(_quantize_shard, bits),
        schema,
        carry=["shard", "ids"],
        cut=one_by_one,
    )
    return VectorIndex(stage(approximations), valid_df)


def _scan_cells(k: int, skip_self: bool, pair: pa.RecordBatch) -> dict:
    """Return a shard's top-k candidates for each query in a block, with upper bounds on their scores (``at_most``)."""
    ids, query_ids = (pair[name].flatten().to_numpy() for name in ("ids", "query_ids"))
    mins, widths, copies = (
        np.frombuffer(pair[name][0].as_buffer(), np.int64)
        for name in ("lows", "widths", "copies")
    )
    # Ties are broken by smallest id, so only a vector's first k duplicates can qualify, or k + 1 if one is the query.
    cells = (
        np.frombuffer(pair["cells"][0].as_buffer(), np.uint8)
        .reshape(len(ids), -1)[copies <= k]
        .T.astype(float)
    )
    ids = ids[copies <= k]
    queries = to_matrix(pair["queries"].flatten(), len(mins))
    candidates = []
    for offset in range(0, len(queries), _QUERIES_PER_SCAN):
        batch = queries[offset:][:_QUERIES_PER_SCAN].astype(float)
        batch_ids = query_ids[offset:][:_QUERIES_PER_SCAN]
        max_abs_score = np.abs(batch) @ (
            np.abs(mins) + (cells.max(axis=1) + 1) * widths
        )
        if max_abs_score.max() >= 2**63:
            raise OverflowError("scores must lie within 63 bits")
        # The margin covers floating-point rounding error in very large bounds.
        margin = max_abs_score * len(mins) * 2.0**-50
        upper_bounds = (batch * widths) @ cells
        upper_bounds += (batch @ mins + np.maximum(batch, 0) @ (widths - 1) + margin)[
            :, None
        ]
        if skip_self:
            upper_bounds[batch_ids[:, None] == ids] = -np.inf
        kth = max(len(ids) - k, 0)
        kth_lower_bound = (
            np.partition(upper_bounds, kth)[:, kth]
            - np.abs(batch) @ (widths - 1)
            - 2 * margin
        )
        query_idx, vector_idx = np.nonzero(
            upper_bounds >= np.maximum(kth_lower_bound, np.finfo(float).min)[:, None]
        )
        candidates.append(
            (batch_ids[query_idx], ids[vector_idx], upper_bounds[query_idx, vector_idx])
        )
    return dict(zip([*_PAIR_KEY, "at_most"], map(np.concatenate, zip(*candidates))))


def _top_k_per_query(df: DataFrame, order_col: str, k: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY query_id ORDER BY {order_col} DESC, vec_id) AS rank"
    return df.selectExpr("query_id", rank_expr, "vec_id", order_col).where(
        f"rank <= {k}"
    )


def _exact_scores(
    pairs: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute the exact ``score`` of the staged ``pairs``, shuffling only the ``vectors`` they reference."""
    joined = bloom_filter_join(vectors, pairs, "vec_id").join(
        queries.toDF("query_id", "query"), "query_id"
    )
    dot_product = "aggregate(zip_with(vector, query, (x, y) -> coalesce(x * y, 0L)), 0L, (total, term) -> total + term)"
    return joined.selectExpr(*_PAIR_KEY, f"{dot_product} AS score")


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_self: bool = False,
    block_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the schema and cleaning rules of ``build_index``. Ties are broken by smallest ``vec_id``, and
    a query returns fewer than ``k`` rows if the index is too small. ``skip_self`` excludes the vector with the query's
    own id. Scores that could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    blocks, block_count = _group_vectors_by_hash(
        queries := _clean_vectors(queries), block_components
    )
    last_shard = index.approximations.selectExpr("coalesce(max(shard), 0)").first()[0]
    blocks = blocks.selectExpr(
        "group_no AS block",
        "ids AS query_ids",
        "vectors AS queries",
        f"explode(sequence(0, {last_shard})) AS shard",
    )
    shards = index.approximations.selectExpr(
        "*", f"explode(sequence(0, {block_count - 1})) AS block"
    )
    join_keys = ["shard", "block"]
    pairs = spread(shards, *join_keys).join(
        spread(blocks, *join_keys).hint("merge"), join_keys
    )
    scan = partial(_scan_cells, k, skip_self)
    fetch_size = 2 * k
    candidates = stage(
        map_batches(
            pairs,
            scan,
            "query_id bigint, vec_id bigint, at_most double",
            cut=one_by_one,
        )
    )
    results = create_empty_df(
        queries.sparkSession, "query_id bigint, rank int, vec_id bigint, score bigint"
    )
    while not candidates.isEmpty():
        top_candidates = stage(
            _top_k_per_query(candidates, "at_most", fetch_size).select(*_PAIR_KEY)
        )
        scored = _exact_scores(top_candidates, index.vectors, queries).unionByName(
            results.drop("rank")
        )
        results = stage(_top_k_per_query(scored, "score", k))
        fetch_size = fetch_size * _FETCH_GROWTH
        kth_scores = results.where(f"rank = {k}").select("query_id", "score")
        viable_candidates = (
            candidates.join(kth_scores, "query_id")
            .where("at_most >= score")
            .drop("score")
        )
        candidates = stage(
            viable_candidates.join(top_candidates, _PAIR_KEY, "left_anti")
        )
    return results
