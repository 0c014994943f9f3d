"""Substring deduplication: remove repeated word sequences using relative Lempel-Ziv parsing.

Parsing every document against every block of the corpus would take quadratic time, so blocks are partitioned by
content instead of position. A window's *anchor* is its minimizer, the smallest of its n-gram hashes (Schleimer
et al., 2003), and a *passage* is a run of windows anchored on the same n-gram. Equal windows have equal anchors,
so routing passages to reference blocks by anchor parses a document against exactly those blocks that could
yield a long LZ factor.

1. Hash the passages and drop those whose anchor occurs only once, since they cannot match.
2. Fetch the words of the remaining passages, once per distinct passage.
3. Index each block and parse its passages with ``lz_parsing``.
4. Join the long factors back to every occurrence and remove them from the texts.

Duplicates are aggregated before the shuffle. An anchor shared by many *distinct* passages is a hot key
(``crowded``): to avoid skew, its passages are split into single windows, which are partitioned by their own hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    to_binary_array,
    to_list_array,
    change_mask,
    coverage_mask,
    flatten_list_array,
    owners,
    prefix_sums,
    concat_ranges,
    segment_sums,
)
from gustline.llm.frames import (
    nest_doc_columns,
    map_batches,
    stage,
    unnest_doc_columns,
    whole_groups,
)
from gustline.llm.lz_parsing import ReferenceBlock
from gustline.llm.words import Words
from gustline.runtime import aggregate

WINDOW = 35

#: Maximum n-grams per window, and therefore windows per passage. A 32-bit mask flags the repeated windows.
PHRASES_PER_WINDOW = 24

_PASSAGE_KEY = ["anchor", "passage"]
_PIECE_KEY = ["anchor", "route", "piece"]
_SPAN_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start bigint, stop bigint>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(window: int, batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    ngrams_per_window = min(PHRASES_PER_WINDOW, window - window // 4)
    hashes = words.sequence_hashes(
        np.arange(len(words) - window + ngrams_per_window),
        window - ngrams_per_window + 1,
    )
    starts = words.windows(window)
    anchors = _sliding_minimum(hashes, ngrams_per_window)[starts]
    # A passage also ends when an equal n-gram replaces its anchor, so a passage never contains a repeated window.
    is_passage_start = change_mask(anchors) | change_mask(words.text_of[starts])
    is_passage_start[1:] |= (hashes[starts] == anchors)[:-1]
    lengths = np.diff(np.flatnonzero(is_passage_start), append=len(starts)) + window - 1
    starts = starts[is_passage_start]
    row = words.text_of[starts]
    return {
        "row": row,
        "anchor": anchors[is_passage_start],
        "passage": words.sequence_hashes(starts, lengths),
        "start": starts - words.bounds[row],
        "length": lengths,
    }


def _fields(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten ``lists`` and return each struct's parent row index, followed by the named fields."""
    structs, counts = flatten_list_array(lists)
    return [
        owners(counts),
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in names),
    ]


def _extract_reference_pieces(window: int, batch: pa.RecordBatch) -> dict:
    """Extract reference block *pieces*: one per ``wanted`` passage, or one per window if its anchor is a hot key."""
    words = Words(batch["text"])
    *fields, is_hot = _fields(
        batch["wanted"], "anchor", "passage", "copies", "start", "length", "crowded"
    )
    counts = np.where(is_hot, fields[-1] - window + 1, 1)
    row, anchor, passage, copies, start, length, is_hot = (
        np.repeat(field, counts) for field in (*fields, is_hot)
    )
    shift = concat_ranges(0, counts)
    piece_starts = words.bounds[row] + start + shift
    piece_lengths = np.where(is_hot, window, length)
    piece_hashes = words.sequence_hashes(piece_starts, piece_lengths).view(np.int64)
    location_columns = {"anchor": anchor, "passage": passage, "shift": shift}
    return location_columns | {
        "route": np.where(is_hot, piece_hashes, anchor),
        "piece": piece_hashes,
        "copies": copies,
        "words": words.joined(piece_starts, piece_lengths),
    }


def _parse_block(window: int, batch: pa.RecordBatch) -> dict:
    masks = np.zeros(len(batch), np.int64)
    for pieces, starts, lengths in ReferenceBlock(
        batch["words"], batch["copies"].to_numpy(), window
    ).long_factors():
        masks[pieces] |= (1 << lengths - window + 1) - 1 << starts
    return {"row": np.flatnonzero(masks), "repeats": masks[masks != 0]}


def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of each passage whose anchor occurs more than once."""
    schema = "anchor bigint, passage bigint, start int, length int"
    passages = stage(
        map_batches(texts, partial(_extract_passages, window), schema, carry=["key"])
    )
    # Detect hot keys with a bitmap: setting all 64 bits takes a few hundred distinct passages, a few thousand at most.
    hot_key_expr = "bit_or(shiftleft(1L, int(passage & 63))) = -1 AS crowded"
    anchors = (
        aggregate(passages, ["anchor"], "count(*) AS uses", hot_key_expr)
        .where("uses > 1")
        .drop("uses")
    )
    return stage(passages.join(stage(anchors), "anchor"))


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``found`` for each ``key`` with repeats: each passage's ``start`` and bitmask of repeated windows."""
    passages = _find_shared_passages(texts, window)
    distinct_passages = aggregate(
        passages,
        [*_PASSAGE_KEY, "length", "crowded"],
        "count(*) AS copies",
        "min(struct(key, start)) AS first",
    )
    to_fetch = "collect_list(struct(anchor, passage, copies, first.start, length, crowded)) AS wanted"
    to_fetch = aggregate(distinct_passages, ["first.key AS key"], to_fetch)
    schema = "anchor bigint, passage bigint, shift int, route bigint, piece bigint, copies bigint, words binary"
    pieces = stage(
        map_batches(
            texts.join(stage(to_fetch), "key"),
            partial(_extract_reference_pieces, window),
            schema,
        )
    )

    # Duplicate rows emit their pieces again. The overcount is harmless, as those pieces already have multiple copies.
    distinct_pieces = aggregate(pieces, [*_PIECE_KEY, "words"], "sum(copies) AS copies")
    blocks = distinct_pieces.repartition("route").sortWithinPartitions("route")
    parse = partial(_parse_block, window)
    batch_by_route = partial(whole_groups, "route")
    factors = stage(
        map_batches(blocks, parse, "repeats int", carry=_PIECE_KEY, cut=batch_by_route)
    )

    masks = aggregate(
        pieces.join(factors, _PIECE_KEY),
        _PASSAGE_KEY,
        "bit_or(shiftleft(repeats, shift)) AS repeats",
    )
    return stage(
        aggregate(
            passages.join(stage(masks), _PASSAGE_KEY),
            ["key"],
            "collect_set(struct(start, repeats)) AS found",
        )
    )


def _remove_spans(window: int, batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    row, start, repeats = _fields(batch["found"], "start", "repeats")
    passage_idx, shift = np.nonzero(
        repeats[:, None] >> np.arange(PHRASES_PER_WINDOW, dtype=np.int32) & 1
    )
    window_starts = (words.bounds[row] + start)[passage_idx] + shift
    is_removed = coverage_mask(window_starts, window_starts + window, len(words))

    run_bounds = np.append(
        np.flatnonzero(change_mask(is_removed) | change_mask(words.text_of)), len(words)
    )
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    stops = run_bounds[1:][is_removed[run_bounds[:-1]]]
    text_idx = words.text_of[starts]
    span_offsets = np.searchsorted(starts, words.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_idx], stops - words.bounds[text_idx]],
        ["start", "stop"],
    )

    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops],
        words.text_bounds[text_idx + 1] - 1,
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_stops - byte_starts)] = keep_mask[
        words.text_bounds[1:] - 1
    ] = False
    text_offsets = (
        words.text_bounds
        - np.arange(len(batch) + 1)
        - prefix_sums(byte_stops - byte_starts)[span_offsets]
    )
    return {
        "text": pc.if_else(
            batch["text"].is_valid(),
            to_binary_array(words.data[keep_mask], text_offsets),
            None,
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(stops - starts, span_offsets),
        "spans": to_list_array(spans, span_offsets),
    }


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across ``docs``.

    Matches are computed on the input, and all occurrences are removed, including the first. Duplicate rows count
    as occurrences. A span is removed with its trailing whitespace; the rest of ``text`` is unchanged, and null
    stays null. ``n_words`` is the input word count, ``n_removed`` is the number of words removed, and ``spans``
    lists them as zero-based word index ranges with an exclusive ``stop``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    nested = nest_doc_columns(docs)
    annotated = nested.join(
        _find_repeated_windows(nested.select("key", "text"), window), "key", "left"
    ).drop("key")
    deduplicated = map_batches(
        annotated, partial(_remove_spans, window), _SPAN_REMOVAL_SCHEMA, carry=["doc"]
    )
    return unnest_doc_columns(deduplicated, docs, "n_words", "n_removed", "spans")
