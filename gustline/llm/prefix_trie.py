"""Build a prefix trie of conversations to measure the savings from prefix caching.

1. Each turn is encoded as a *step*: a 128-bit digest of its role and text, plus the text length. Full texts are
   never shuffled.
2. A conversation's steps are split into *bands* of bounded length. Each band is a *path* that starts with an *anchor*,
   a digest of all earlier bands, so no row or task holds an entire long conversation.
3. Paths are range-partitioned, sorted and split into *shards* of bounded size, however many share a prefix. Each task
   dictionary-encodes a shard's steps and packs its paths into a double-array trie.
4. Only the boundary nodes on a shard's first and last path (``rim``) can also occur in other shards. Spark finds those
   that do. Traversing each double array then gives final results for all other nodes, and partial aggregates that
   can be summed for these ``upper`` nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_binary_array,
    owners,
    concat_ranges,
)
from gustline.llm.double_array import DoubleArray
from gustline.llm.frames import (
    Batches,
    map_batches,
    map_arrow_partitions,
    one_by_one,
    stage,
    with_sum_before,
)
from gustline.runtime import aggregate, prepare_for_skew_join

#: Number of turns per band, and the step count at which a shard is flushed.
BAND_TURNS, SHARD_STEPS = 256, 1 << 16

#: Anchors store their band number in the ``size`` field.
STEP_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])

_TIEBREAK_CHARS = 16
_SUBTREE_COLUMNS = ("leaves_below", "saved_below")
_SHARD_SCHEMA = (
    "steps binary, base array<int>, check array<int>, ends array<int>, conv_ids array<bigint>, "
    "leaves_below array<bigint>, saved_below array<bigint>, rim array<struct<slot int, prefix binary, least bigint>>"
)
_PARTIAL_NODE_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ended array<bigint>, upper boolean"
)


def turn_steps(turns: DataFrame) -> DataFrame:
    """Convert ``turns`` (conv_id, turn, role, text) to ``conv_id``, zero-based ``place`` and hex-encoded ``step``.

    Each conversation is ordered by ``turn``, nulls first. Ties are broken by role, text prefix and digest, and a
    duplicate row counts as another turn. A null role or text is treated as empty, and texts are always hashed in
    full. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *[f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")],
    )
    digest = "left(sha2(concat(octet_length(role), ':', role, text), 256), 32)"
    steps = normalized.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "role",
        f"left(text, {_TIEBREAK_CHARS}) AS opening",
        f"concat({digest}, lpad(hex(length(text)), 8, '0')) AS step",
    )
    steps = stage(steps.selectExpr("*", "monotonically_increasing_id() AS row_no"))
    ranked = with_sum_before(steps, steps.columns, "1", "rank")
    first_ranks = prepare_for_skew_join(
        aggregate(ranked, ["conv_id"], "min(rank) AS first_rank"), "conv_id"
    )
    return stage(
        ranked.join(first_ranks, "conv_id").selectExpr(
            "conv_id", "rank - first_rank AS place", "step"
        )
    )


def _shard_batches(shard_steps: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted paths into shards, flushing each once it has at least ``shard_steps`` steps."""
    buffer, buffered_steps = [], 0
    for batch in batches:
        while len(batch):
            totals = (
                buffered_steps + flatten_binary_array(batch["path"], STEP_DTYPE)[1][1:]
            )
            count = min(int(np.searchsorted(totals, shard_steps)) + 1, len(batch))
            buffer.append(batch[:count])
            buffered_steps = totals[count - 1]
            batch = batch[count:]
            if buffered_steps >= shard_steps:
                yield pa.concat_batches(buffer)
                buffer, buffered_steps = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _subtree_min_conv_ids(
    trie: DoubleArray, ends: np.ndarray, conv_ids: np.ndarray
) -> np.ndarray:
    min_ids = np.full(len(trie.check), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ends, conv_ids)
    return trie.over_subtrees(np.minimum, min_ids)


def _pack_shard(paths: pa.RecordBatch) -> dict:
    steps, offsets = flatten_binary_array(paths["path"], STEP_DTYPE)
    # Assign ids in level order so that most siblings get consecutive ids and pack without gaps.
    level_order = np.argsort(concat_ranges(0, np.diff(offsets)), kind="stable")
    encoded = to_binary_array(
        steps[level_order], np.arange(len(steps) + 1)
    ).dictionary_encode()
    distinct = flatten_binary_array(encoded.dictionary, STEP_DTYPE)[0]
    dense_ids = np.empty(len(steps), np.int64)
    dense_ids[level_order] = encoded.indices.to_numpy()

    trie = DoubleArray.pack(dense_ids, offsets)
    ends = trie.walk(dense_ids, offsets)
    conv_ids = paths["conv_id"].to_numpy()
    min_ids = _subtree_min_conv_ids(trie, ends, conv_ids)
    boundary = {}
    for path in map(trie.path_to, ends[[0, -1]]):
        prefix_hash = hashlib.blake2b(digest_size=16)
        for slot, step in zip(path.tolist(), distinct[trie.labels_of(path)]):
            prefix_hash.update(step.tobytes())
            boundary[slot] = {
                "slot": slot,
                "prefix": prefix_hash.digest(),
                "least": int(min_ids[slot]),
            }
    shard = {
        "steps": distinct.tobytes(),
        "base": trie.base,
        "check": trie.check,
        "ends": ends.astype(np.int32),
    }
    shard |= {"conv_ids": conv_ids, "rim": list(boundary.values())} | {
        name: paths[name].to_numpy() for name in _SUBTREE_COLUMNS
    }
    return {name: [value] for name, value in shard.items()}


def _traverse_shard(band_turns: int, shard: pa.RecordBatch) -> dict:
    """Return one row per node. A shared node counts as a child only in its first shard, as a leaf only in its last."""
    base, check, ends, conv_ids, leaves_below, saved_below = (
        shard[name].flatten().to_numpy()
        for name in ("base", "check", "ends", "conv_ids", *_SUBTREE_COLUMNS)
    )
    trie = DoubleArray(base, check)
    slots = np.concatenate(trie.levels)
    level = owners([len(level) for level in trie.levels])
    is_anchor = level == 0
    is_band_end = np.zeros(len(check), bool)
    is_band_end[slots] = level == band_turns

    sizes, depths = np.zeros((2, len(check)), np.int64)
    sizes[slots] = flatten_binary_array(shard["steps"], STEP_DTYPE)[0]["size"][
        trie.labels_of(slots)
    ]
    depths[trie.levels[0]], sizes[trie.levels[0]] = (
        sizes[trie.levels[0]] * band_turns,
        0,
    )
    for nodes in trie.levels[1:]:
        depths[nodes] = depths[check[nodes]] + 1

    min_ids, (is_first, is_last) = _subtree_min_conv_ids(trie, ends, conv_ids), np.ones(
        (2, len(check)), bool
    )
    for node in shard["shared"][0].as_py() or []:
        min_ids[node["slot"]], is_first[node["slot"]], is_last[node["slot"]] = (
            node["least"],
            node["opens"],
            node["closes"],
        )

    def sum_by_slot(indices: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        totals = np.zeros(len(check), np.int64)
        np.add.at(totals, indices, values)
        return totals

    n_convs = trie.over_subtrees(np.add, sum_by_slot(ends))
    is_leaf = (sum_by_slot(check[slots]) == 0) & is_last & ~is_band_end
    final_paths = np.flatnonzero(~is_band_end[ends])
    end_rows = sum_by_slot(slots, np.arange(len(slots)))[ends[final_paths]]
    return {
        "row": np.zeros(len(slots), int),
        "conv_id": min_ids[slots],
        "depth": depths[slots],
        "parent_conv_id": pa.array(min_ids[check[slots]], mask=is_anchor),
        "n_convs": n_convs[slots],
        "n_children": sum_by_slot(check[slots[is_first[slots]]])[slots],
        "n_leaves": trie.over_subtrees(
            np.add, is_leaf + sum_by_slot(ends, leaves_below)
        )[slots],
        "saved_tokens": trie.over_subtrees(
            np.add, (n_convs - is_first) * sizes + sum_by_slot(ends, saved_below)
        )[slots],
        "ended": to_list_array(
            conv_ids[final_paths[np.argsort(end_rows, kind="stable")]],
            lengths_to_offsets(np.bincount(end_rows, None, len(slots))),
        ),
        "upper": is_anchor | (is_band_end | ~is_first | ~is_last)[slots],
    }


@dataclass(frozen=True)
class PrefixTrie:
    """Prefix trie over the conversations in ``steps``, which has the schema returned by ``turn_steps``.

    Every distinct prefix of turns is a node, with the empty prefix as the root, and the conversations that start with
    it are its *members*. A node is keyed by ``conv_id``, its minimum member id, and ``depth``. A row with a null
    ``step`` at ``place`` 0 is a placeholder that represents a conversation with no turns. An empty table has no
    nodes, not even a root. The result is independent of ``band_turns`` and ``shard_steps``.
    """

    steps: DataFrame
    band_turns: int = BAND_TURNS
    shard_steps: int = SHARD_STEPS

    def __post_init__(self) -> None:
        if min(self.band_turns, self.shard_steps) < 1:
            raise ValueError("bands and shards need at least one turn")

    def _pack(self, paths: DataFrame) -> DataFrame:
        ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
            "path", "conv_id"
        )
        shards = map_batches(
            ordered,
            _pack_shard,
            _SHARD_SCHEMA,
            cut=partial(_shard_batches, self.shard_steps),
        )
        return stage(shards.selectExpr("monotonically_increasing_id() AS shard", "*"))

    def _traverse(self, shards: DataFrame) -> DataFrame:
        boundaries = shards.selectExpr("shard", "inline(rim)")
        spans = aggregate(
            boundaries,
            ["prefix"],
            "min(least) AS least",
            "min(shard) AS low",
            "max(shard) AS high",
        )
        shared = aggregate(
            boundaries.drop("least").join(
                prepare_for_skew_join(spans.where("low < high"), "prefix"), "prefix"
            ),
            ["shard"],
            "collect_list(struct(slot, least, shard = low AS opens, shard = high AS closes)) AS shared",
        )
        joined = shards.drop("rim").join(shared, "shard", "left")
        traverse = partial(_traverse_shard, self.band_turns)
        return stage(
            map_batches(
                joined, traverse, _PARTIAL_NODE_SCHEMA, carry=["shard"], cut=one_by_one
            )
        )

    def _paths(self) -> DataFrame:
        """Return one ``path`` per conversation and band, with the subtree totals contributed by its later bands.

        A full band is always followed by another, which may be empty. An anchor's subtree totals are attributed to
        its minimum member id, so that every ancestor counts them exactly once.
        """
        keys = ["conv_id", "band"]
        concat_steps = "unhex(array_join(sort_array(collect_list(struct(place, step))).step, '')) AS steps"
        bands = stage(
            aggregate(
                self.steps,
                ["conv_id", f"place div {self.band_turns} AS band"],
                concat_steps,
            )
        )
        zero_totals = [f"0L AS {name}" for name in _SUBTREE_COLUMNS]
        first = bands.where("band = 0").selectExpr(
            *keys, f"concat(X'{'00' * STEP_DTYPE.itemsize}', steps) AS path"
        )
        full = bands.where(f"length(steps) = {self.band_turns * STEP_DTYPE.itemsize}")
        if full.isEmpty():
            return first.selectExpr("*", *zero_totals)

        window = "OVER (PARTITION BY conv_id ORDER BY band)"
        hash_parts = [
            f"lpad(hex(bit_xor(xxhash64({seed}, band, steps)) {window}), 16, '0')"
            for seed in (0, 1)
        ]
        anchor = f"unhex(concat({', '.join(hash_parts)}, lpad(hex(band + 1), 8, '0'))) AS anchor"
        later = full.selectExpr("conv_id", anchor, "band + 1 AS band").join(
            bands.where("band > 0"), keys, "left"
        )
        later = stage(
            later.selectExpr(*keys, "concat(anchor, coalesce(steps, X'')) AS path")
        )
        anchors = self._traverse(self._pack(later.selectExpr("*", *zero_totals))).where(
            "parent_conv_id IS NULL"
        )
        totals = aggregate(
            anchors,
            ["conv_id", f"depth div {self.band_turns} AS band"],
            "sum(n_leaves) AS leaves_below",
            "sum(saved_tokens) AS saved_below",
        )
        suffix_sums = [
            f"sum({name}) OVER (PARTITION BY conv_id ORDER BY band DESC) AS {name}"
            for name in _SUBTREE_COLUMNS
        ]
        below = (
            later.select(*keys)
            .join(totals, keys, "left")
            .selectExpr("conv_id", *suffix_sums, "band - 1 AS band")
        )
        return stage(
            first.unionByName(later)
            .join(below, keys, "left")
            .fillna(0, list(_SUBTREE_COLUMNS))
        )

    @cached_property
    def shards(self) -> DataFrame:
        """The packed tries in prefix order: ``base``, ``check``, the ``steps`` by dense id, and the paths' ``ends``."""
        return self._pack(self._paths())

    @cached_property
    def _parts(self) -> DataFrame:
        return self._traverse(self.shards)

    def nodes(self) -> DataFrame:
        """Return ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root) and four counts for each node.

        ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the leaves of its subtree, which
        includes the node itself. ``saved_tokens`` is the sum, over that subtree, of each node's last text length in
        code points times ``n_convs - 1``.
        """
        # A node between two bands is both the end of one and the anchor of the next. The anchor only adds children.
        dedup_filter = "FILTER (WHERE parent_conv_id IS NOT NULL OR depth = 0)"
        merged = aggregate(
            self._parts.where("upper"),
            ["conv_id", "depth"],
            "max(parent_conv_id) AS parent_conv_id",
            f"sum(n_convs) {dedup_filter} AS n_convs",
            "sum(n_children) AS n_children",
            f"sum(n_leaves) {dedup_filter} AS n_leaves",
            f"sum(saved_tokens) {dedup_filter} AS saved_tokens",
        )
        return (
            self._parts.where("NOT upper").select(*merged.columns).unionByName(merged)
        )

    def endings(self) -> DataFrame:
        """Return the conversation ids that ``ended`` at each node, in bounded lists that ascend by ``shard``."""
        return self._parts.where("size(ended) > 0").select(
            "conv_id", "depth", "shard", "ended"
        )

    def reuse(self) -> DataFrame:
        """Return each conversation's prefix cache reuse, assuming conversations run in id order.

        Of its ``n_turns``, the first ``reused_turns`` are also a prefix of an earlier conversation. ``donor_conv_id``
        is the earliest such conversation, or null if nothing is reused. A conversation's id keys the nodes below the
        point where it diverges from all earlier ones, so the parent of its topmost node is the reused prefix.
        """
        ended = self.endings().selectExpr(
            "conv_id AS least", "depth AS n_turns", "explode(ended) AS member"
        )
        branches = self.nodes().where("conv_id != parent_conv_id")
        branches = branches.selectExpr(
            "conv_id AS member", "parent_conv_id", "depth - 1 AS shared_turns"
        )
        return ended.join(branches, "member", "left").selectExpr(
            "member AS conv_id",
            "n_turns",
            "if(least < member, n_turns, coalesce(shared_turns, 0)) AS reused_turns",
            "if(reused_turns > 0, coalesce(parent_conv_id, least), NULL) AS donor_conv_id",
        )


def _hash_id_lists(batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer = []
    for (conv_id, depth), parts in groupby(rows, itemgetter(0, 1)):
        digest = hashlib.sha256(next(parts)[2])
        for _, _, id_list in parts:
            digest.update(b"," + id_list)
        buffer.append(
            {"conv_id": conv_id, "depth": depth, "ends_sha256": digest.hexdigest()}
        )
        if len(buffer) == SHARD_STEPS:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end there.

    SHA-256 is sequential, so a node's per-shard id lists are streamed through a single task, one list at a time.
    """
    keys = ["conv_id", "depth"]
    id_lists = trie.endings().selectExpr(
        *keys, "shard", "binary(array_join(CAST(ended AS array<string>), ',')) AS ids"
    )
    ordered = (
        id_lists.repartition(*keys).sortWithinPartitions(*keys, "shard").drop("shard")
    )
    digests = map_arrow_partitions(
        ordered, _hash_id_lists, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return (
        trie.nodes()
        .join(digests, keys, "left")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )
