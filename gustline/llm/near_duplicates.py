"""Near-duplicate document detection using MinHash LSH buckets and star-graph candidate pairs.

1. Documents with the same shingle set are collapsed into a single *node*.
2. Nodes that share a signature band share a bucket. The node with the most bucket collisions, usually the original
   of a group of variants, is the bucket's *hub*. Only the edges from each hub to its *leaves* are candidate pairs,
   so a node has at most one per band. Candidates are verified against the full shingle sets.
3. An *unmatched* leaf is below the similarity threshold with its hub, but may still match another leaf. Counting
   each leaf's shared shingles prunes most leaves, and shows that many more cannot be the smaller set of a similar
   pair. Every missing edge involves an unmatched leaf, and also a leaf that can be the smaller set. Whichever kind
   is less common is used as the centres of new stars. Each task compares two blocks of shingle sets and returns no
   more edges than it has nodes.
4. The connected components of the verified edges are the duplicate groups.

Bucket sizes are not capped: the result is the same as comparing every pair in every bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    segment_sums,
    mix64,
)
from gustline.llm.frames import (
    nest_doc_columns,
    doc_id_from_key,
    bloom_filter_join,
    map_batches,
    split_by_bloom_filter,
    stage,
    unnest_doc_columns,
)
from gustline.llm.minhash import BANDS, MinHasher, shingle_sets
from gustline.operators.components import find_component_roots
from gustline.runtime import aggregate, prepare_for_skew_join, spread

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80

#: Approximate number of shingles per block. Each task compares one block of centres with one block of leaves.
BLOCK_SHINGLES = 1 << 18


def _compute_signatures(
    signer: MinHasher, shingle_words: int, batch: pa.RecordBatch
) -> dict:
    hashes, offsets = shingle_sets(batch["text"], shingle_words)
    digests = np.column_stack(
        [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
    )
    row_offsets = np.arange(len(batch) + 1)
    return {
        "n_shingles": np.diff(offsets),
        "digest": to_binary_array(digests.ravel(), row_offsets * 2),
        "buckets": to_list_array(
            signer.buckets(hashes, offsets).view(np.int64).ravel(), row_offsets * BANDS
        ),
    }


def _extract_shingles(shingle_words: int, batch: pa.RecordBatch) -> dict:
    hashes, offsets = shingle_sets(batch["text"], shingle_words)
    return {
        "size": np.diff(offsets),
        "shingles": to_list_array(hashes.view(np.int64), offsets),
    }


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its shared ``buckets`` and collision count (``mates``)."""
    entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = stage(
        aggregate(entries, ["bucket"], "count(*) - 1 AS mates").where("mates > 0")
    )
    entries = bloom_filter_join(entries, shared_buckets, "bucket")
    return stage(
        aggregate(
            entries, ["node"], "sum(mates) AS mates", "collect_list(bucket) AS buckets"
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's ``hub`` to every other ``node`` in that bucket."""
    members = members.selectExpr("node", "mates", "explode(buckets) AS bucket")
    hubs = prepare_for_skew_join(
        aggregate(members, ["bucket"], "min(struct(-mates, node)).node AS hub"),
        "bucket",
    )
    return (
        members.join(hubs, "bucket")
        .where("node != hub")
        .select("hub", "node")
        .distinct()
    )


def _check_edges(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``linked`` to ``stars``: whether the exact Jaccard similarity of the pair meets the threshold."""
    pairs = stars.join(sets, "node").join(
        sets.toDF("hub", "hub_size", "hub_shingles"), "hub"
    )
    is_similar = f"{100 + percent}L * size(array_intersect(shingles, hub_shingles)) >= {percent} * (size + hub_size)"
    return stage(pairs.selectExpr("hub", "node", f"{is_similar} AS linked"))


def _find_candidate_leaves(
    edges: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the leaves that may match another leaf of their star to which they are not yet connected.

    Nodes with the same ``side`` are known to be connected. A node can match another side only if enough of its
    shingles occur there. ``may_be_smaller`` marks nodes that can be the smaller set of a pair, which requires
    enough overlap to match a set of their own size.
    """
    unresolved = aggregate(
        edges, ["hub"], "count(*) > 1 AND NOT bool_and(linked) AS open"
    ).where("open")
    components = aggregate(
        edges, ["node"], "coalesce(min(if(linked, hub, NULL)), node) AS side"
    )
    leaves = stage(
        edges.join(prepare_for_skew_join(unresolved, "hub"), "hub", "left_semi").join(
            components, "node"
        )
    )
    leaf_sets = sets.join(leaves.select("node", "side").distinct(), "node")
    # Use compact surrogate keys, since the original keys would dominate the data shuffled per shingle.
    leaf_sets = stage(
        leaf_sets.selectExpr(
            "*", "monotonically_increasing_id() AS row_no", "xxhash64(side) AS side_no"
        )
    )
    shingles = leaf_sets.selectExpr("row_no", "side_no", "explode(shingles) AS shingle")
    shared_shingles = aggregate(
        shingles, ["shingle"], "min(side_no) < max(side_no) AS shared"
    ).where("shared")
    overlapping = shingles.join(
        prepare_for_skew_join(shared_shingles, "shingle"), "shingle", "left_semi"
    )
    overlap_counts = aggregate(overlapping, ["row_no"], "count(*) AS shared")
    may_be_smaller = (
        f"{100 + percent} * shared >= {2 * percent} * size AS may_be_smaller"
    )
    candidates = leaf_sets.join(overlap_counts, "row_no").where(
        f"100 * shared >= {percent} * size"
    )
    leaves = leaves.join(candidates.selectExpr("node", "size", may_be_smaller), "node")
    return stage(leaves.selectExpr("* EXCEPT (side)", "if(linked, hub, side) AS side"))


def _link_block(percent: int, block: pa.Table) -> pa.Table:
    """Link each ``centre`` to one similar leaf in every component (``side``) it is not yet connected to."""
    block = block.sort_by("centre").combine_chunks()
    shingles, sizes = flatten_list_array(block["shingles"].chunk(0))
    encoded = shingles.dictionary_encode()
    offsets = lengths_to_offsets(sizes)
    shingles = encoded.indices.to_numpy().astype(np.intp)
    sizes = sizes.astype(np.int64)
    components = block["side"].chunk(0).dictionary_encode().indices.to_numpy().copy()
    n_leaves = len(block) - block["centre"].chunk(0).true_count
    in_centre = np.zeros(len(encoded.dictionary), np.int32)
    edges = []
    for centre in range(n_leaves, len(block)):
        disconnected = components[:n_leaves] != components[centre]
        if not disconnected.any():
            continue
        centre_shingles = shingles[offsets[centre] : offsets[centre + 1]]
        in_centre[centre_shingles] = 1
        overlaps = np.add.reduceat(
            in_centre.take(shingles[: offsets[n_leaves]]),
            offsets[:n_leaves],
            dtype=np.int32,
        )
        in_centre[centre_shingles] = 0
        thresholds = percent * (sizes[:n_leaves] + sizes[centre])
        matches = np.flatnonzero(
            disconnected & ((100 + percent) * overlaps.astype(np.int64) >= thresholds)
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [(centre, leaf) for leaf in matches[first_indices]]
            components[np.isin(components, matched_components)] = components[centre]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": block["node"].take(src), "dst": block["node"].take(dst)})


def _find_leaf_edges(
    leaves: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect every unmatched leaf to all similar leaves of its star."""

    def block_count_expr(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, size, 0)) / {block_shingles}), count_if({condition}))"

    stars = aggregate(
        leaves,
        ["hub"],
        "min(side) < max(side) AS open",
        f"{block_count_expr('true')} AS leaf_blocks",
        "count_if(may_be_smaller) < count_if(NOT linked) AS by_size",
        f"if(by_size, {block_count_expr('may_be_smaller')}, {block_count_expr('NOT linked')}) AS centre_blocks",
    )
    leaves = leaves.join(
        prepare_for_skew_join(stars.where("open AND centre_blocks > 0"), "hub"), "hub"
    )

    def assign_blocks(df: DataFrame, role: str, other_role: str) -> DataFrame:
        return df.selectExpr(
            "hub",
            "node",
            "side",
            f"{role == 'centre'} AS centre",
            f"pmod(xxhash64(node), {role}_blocks) AS {role}_block",
            f"explode(sequence(0L, {other_role}_blocks - 1)) AS {other_role}_block",
        )

    centres = leaves.where("if(by_size, may_be_smaller, NOT linked)")
    assignments = assign_blocks(centres, "centre", "leaf").unionByName(
        assign_blocks(leaves, "leaf", "centre")
    )
    block_keys = ["hub", "centre_block", "leaf_block"]
    block_count_expr = spread(assignments.join(sets, "node"), *block_keys).groupBy(
        *block_keys
    )
    return block_count_expr.applyInArrow(
        lambda block: _link_block(percent, block), "src binary, dst binary"
    )


def _assign_group_keys(
    texts: DataFrame, percent: int, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first``, the minimum key in its duplicate group."""
    sign_fn = partial(_compute_signatures, MinHasher(percent / 100), shingle_words)
    sigs = stage(
        map_batches(
            texts,
            sign_fn,
            "n_shingles bigint, digest binary, buckets array<bigint>",
            carry=["key"],
        )
    )
    nodes = stage(
        aggregate(
            sigs.where("n_shingles > 0"),
            ["digest"],
            "min(key) AS node",
            "first(buckets) AS buckets",
        )
    )
    members = _find_bucket_members(nodes)
    candidate_texts = bloom_filter_join(texts, members.selectExpr("node AS key"), "key")
    shingle_fn = partial(_extract_shingles, shingle_words)
    sets = map_batches(
        candidate_texts,
        shingle_fn,
        "size bigint, shingles array<bigint>",
        carry=["key"],
    )
    sets = stage(sets.dropDuplicates(["key"]).withColumnRenamed("key", "node")).hint(
        "merge"
    )

    edges = _check_edges(_build_star_edges(members), sets, percent)
    leaf_edges = stage(
        _find_leaf_edges(
            _find_candidate_leaves(edges, sets, percent), sets, percent, block_shingles
        )
    )
    roots = find_component_roots(
        edges.where("linked")
        .selectExpr("node AS src", "hub AS dst")
        .unionByName(leaf_edges)
    )
    group_keys = nodes.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS first"
    )
    return sigs.join(group_keys, "digest", "left").selectExpr(
        "key", "n_shingles", "coalesce(first, key) AS first"
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity_pct: int = SIMILARITY_PCT,
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row, dropping other columns.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least ``similarity_pct``
    percent. ``component_id`` is the minimum id in the connected component, and ``kept`` is true if it equals the
    row's id, so duplicate rows get the same result. Null ids sort last. A text that is null or has no words is
    never linked.
    """
    groups = _assign_group_keys(
        nest_doc_columns(docs).drop("doc"),
        similarity_pct,
        shingle_words,
        block_shingles,
    )
    return groups.selectExpr(
        f"{doc_id_from_key('key')} AS doc_id",
        "n_shingles",
        f"{doc_id_from_key('first')} AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity_pct: int = SIMILARITY_PCT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the lowest-id row in each of the ``near_duplicate_groups``."""
    nested = nest_doc_columns(docs)
    groups = _assign_group_keys(
        nested.drop("doc"), similarity_pct, shingle_words, BLOCK_SHINGLES
    )
    duplicate_keys = aggregate(
        groups, ["key"], "bool_and(key = first) AS stays", "count(*) AS copies"
    )
    duplicate_keys = stage(duplicate_keys.where("NOT stays OR copies > 1"))
    candidates, unaffected = split_by_bloom_filter(nested, duplicate_keys, "key")
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.where("NOT stays"), "key", "left_anti"
    )
    return unnest_doc_columns(unaffected.unionByName(deduplicated), docs)
