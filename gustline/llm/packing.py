"""Pack documents into fixed-capacity training sequences, without splitting documents that fit.

Chunks are ranked by length and assigned round-robin to groups of bounded size, so that every group has the same
length distribution. Each task packs a group with best-fit decreasing and then refines it by local search:
underfull bins move or swap up to two chunks at a time, so that the fuller bin gains. Every such exchange increases
the sum of squared bin loads, which drains the emptiest bins until they can be removed (Loh et al., 2008, use the
same objective). Only lengths are ranked and packed; token ids are joined to their placements once at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from gustline.llm.frames import map_batches, stage, with_sum_before
from gustline.llm.subwords import SubwordTokenizer
from gustline.runtime import aggregate, spread

CAPACITY = 2_048

#: Number of chunks packed together. Packing groups independently wastes about one sequence per group.
GROUP_SIZE = 16_384

type Bin = list[int]


def _chunk_batch(
    subwords: SubwordTokenizer, capacity: int, end_id: int, batch: pa.RecordBatch
) -> dict:
    ids, offsets = subwords.encode(batch["text"])
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    row_idx = owners(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    stops = (token_counts - (chunk_counts - 1) * capacity)[
        row_idx
    ] + chunk_idx * capacity
    lengths = np.minimum(stops, capacity)
    ids = to_binary_array(
        np.insert(ids.astype("<u4"), offsets[1:], end_id), lengths_to_offsets(lengths)
    )
    return {
        "row": row_idx,
        "piece": chunk_idx,
        "start": stops - lengths,
        "length": lengths,
        "ids": ids,
    }


def chunk_documents(
    docs: DataFrame,
    subwords: SubwordTokenizer,
    capacity: int = CAPACITY,
    end_id: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` and the ``carry`` columns. Only documents longer
    than ``capacity`` are split, and every chunk except the first is full. ``ids`` are little-endian 32-bit integers.
    A null or empty text yields only the end id.
    """
    schema = "piece int, start bigint, length bigint, ids binary"
    texts = docs.selectExpr("doc_id", *carry, "string(text) AS text")
    chunk_fn = partial(
        _chunk_batch, subwords.per_worker(docs.sparkSession), capacity, end_id
    )
    return map_batches(texts, chunk_fn, schema, carry=["doc_id", *carry])


class _BinIndex:
    """Index of bins by size. Bit s of the ``sizes`` bitmask is set if any bin is indexed under s."""

    def __init__(self) -> None:
        self.sizes = 0
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self.sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self.sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))


def pack_best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in order, to the bin with the least free space that can hold it."""
    bins: list[Bin] = []
    by_free_space = _BinIndex()
    for length in lengths:
        if fit_mask := by_free_space.sizes >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = by_free_space.latest(free_space)
            by_free_space.remove(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        by_free_space.add(free_space - length, bin_id)
    return bins


def _combinations_by_total(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible total of one or two chunks to a combination of lengths with that total."""
    distinct = sorted(set(lengths))
    equal_pairs = [(length, length) for length in distinct if lengths.count(length) > 1]
    return {
        sum(combo): combo
        for combo in chain(combinations(distinct, 2), equal_pairs, zip(distinct))
    }


def _move_chunks(lengths: tuple[int, ...], source: Bin, destination: Bin) -> None:
    for length in lengths:
        source.remove(length)
        destination.append(length)


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply each underfull bin's best swaps with emptier bins, fullest first. Return whether anything changed."""
    underfull = sorted(
        (lengths for lengths in bins if sum(lengths) < capacity), key=sum, reverse=True
    )
    combos = [_combinations_by_total(lengths) for lengths in underfull]
    by_total = _BinIndex()
    changed = False
    for bin_id, bin_combos in enumerate(combos):
        for size in bin_combos:
            by_total.add(size, bin_id)
    for bin_id, target in enumerate(underfull):
        for size in combos[bin_id]:
            by_total.remove(size, bin_id)
        while target:
            fit_mask = (1 << capacity - sum(target)) - 1
            outgoing_combos = {0: ()} | _combinations_by_total(target)
            gains = {
                size: (by_total.sizes >> size + 1 & fit_mask).bit_length()
                for size in outgoing_combos
            }
            outgoing_size = max(gains, key=gains.get)
            if not gains[outgoing_size]:
                break
            incoming_size = outgoing_size + gains[outgoing_size]
            source_id = by_total.latest(incoming_size)
            source = underfull[source_id]
            _move_chunks(combos[source_id][incoming_size], source, target)
            _move_chunks(outgoing_combos[outgoing_size], target, source)
            for size in combos[source_id]:
                by_total.remove(size, source_id)
            combos[source_id], changed = _combinations_by_total(source), True
            for size in combos[source_id]:
                by_total.add(size, source_id)
    return changed


def refine_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Refine a packing until no swap improves it or the bin count reaches its lower bound."""
    lengths = list(chain.from_iterable(bins))
    min_bins = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    bins = [list(lengths) for lengths in bins]
    while len(bins) > min_bins and _run_swap_pass(bins, capacity):
        bins = [lengths for lengths in bins if lengths]
    return bins


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("rank", "ascending")])
    bins = refine_packing(
        pack_best_fit(group["length"].to_numpy().tolist(), capacity), capacity
    )
    lengths, counts = np.concatenate(bins), [len(lengths) for lengths in bins]
    bin_ids = owners(counts)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(counts)[:-1]][bin_ids]
    # Equal-length chunks are interchangeable, so sorting placements longest first aligns them with the ranked rows.
    order = np.argsort(-lengths, kind="stable")
    sequence_ids = group["rank"].take(bin_ids[order])
    return pa.table(
        {
            "row_no": group["row_no"],
            "sequence_id": sequence_ids,
            "offset": offsets[order],
        }
    )


def pack_groups(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``group_no`` separately. Return ``sequence_id`` (one of its ranks) and ``offset`` per ``row_no``."""
    groups = spread(
        chunks.select("row_no", "length", "rank", "group_no"), "group_no"
    ).groupBy("group_no")
    schema = "row_no bigint, sequence_id bigint, offset bigint"
    return groups.applyInArrow(lambda group: _pack_group(capacity, group), schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, which is filled contiguously from 0.

    Every row is placed exactly once, including duplicates. Length ties are broken by ``doc_id`` and ``piece``.
    Sequence ids are unique but not consecutive. Raises ``ValueError`` if a ``length`` is null or not between 1 and
    ``capacity``.
    """
    items = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS item", "length", "doc_id", "piece"
    )
    items = stage(items.selectExpr("*", "monotonically_increasing_id() AS row_no"))
    n_rows, n_valid = items.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces do not have 1 to {capacity} tokens"
        )
    ranked = with_sum_before(
        items.drop("item"),
        [items["length"].desc(), "doc_id", "piece", "row_no"],
        "1",
        "rank",
    )
    placements = pack_groups(
        ranked.selectExpr(
            "*", f"rank % {max(1, -(-n_rows // group_size))} AS group_no"
        ),
        capacity,
    )
    return items.join(placements, "row_no").select("item.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    parts = aggregate(
        packed,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts",
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
