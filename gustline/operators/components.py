"""Connected components of a graph represented as an edge list.

Each task first merges the nodes connected by edges in its own partition, which resolves most components in one
pass. Components that span partitions are resolved by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The iteration count grows only slowly with path length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.runtime import aggregate, prepare_for_skew_join
from gustline.sources.workspace import materialize

#: Number of edges a task buffers before merging them.
EDGES_PER_MERGE = 1_000_000


def _merge_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each non-root node in ``edges`` to the smallest node reachable through those edges."""
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], node_ids).to_numpy()
        for endpoint in ("node", "root")
    )
    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": node_ids, "root": node_ids.take(root)}).filter(
        root != np.arange(len(node_ids))
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_MERGE:
            yield _merge_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _merge_components(pa.Table.from_batches(buffer))


def _large_star(pointers_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_df = pointers_df.unionByName(
        pointers_df.selectExpr("root AS node", "node AS root")
    )
    min_nodes_df = prepare_for_skew_join(
        aggregate(symmetric_df, ["node"], "least(node, min(root)) AS least_node"),
        "node",
    )
    return (
        symmetric_df.where("root > node")
        .join(min_nodes_df, "node")
        .selectExpr("root AS node", "least_node AS root")
    )


def _small_star(pointers_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes_df = aggregate(pointers_df, ["node"], "min(root) AS least_node")
    joined_df = pointers_df.join(min_nodes_df, "node")
    return joined_df.selectExpr(
        "if(root = least_node, node, root) AS node", "least_node AS root"
    ).distinct()


def _has_converged(pointers_df: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root points to another node."""
    with_self_loops_df = pointers_df.unionByName(
        pointers_df.selectExpr("root AS node", "root")
    )
    return (
        aggregate(with_self_loops_df, ["node"], "min(root) < max(root) AS open")
        .where("open")
        .isEmpty()
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``src``, ``dst``) edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Node ids may be numeric, string or binary.
    """
    pointers_df = edges_df.selectExpr("src AS node", "dst AS root")
    while True:
        pointers_df = materialize(
            pointers_df.mapInArrow(_merge_partition, pointers_df.schema)
        )
        if _has_converged(pointers_df):
            return pointers_df.distinct()
        pointers_df = materialize(_small_star(_large_star(pointers_df)))


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes_df``: the smallest ``turb_id`` reachable through the symmetric ``edges_df``."""
    roots_df = find_component_roots(edges_df.where("src > dst"))
    joined_df = nodes_df.join(
        roots_df.withColumnRenamed("node", "turb_id"), "turb_id", "left"
    )
    return joined_df.selectExpr(
        *nodes_df.columns, "coalesce(root, turb_id) AS component"
    )
