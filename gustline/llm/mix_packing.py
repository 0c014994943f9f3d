"""Sequence packing that preserves a mixture's order and keeps copies of a document in separate sequences.

A DataFrame is unordered, but the order of a ``SourceMixture`` can be reconstructed from its rows: each source cycles
through its documents in seeded hash order, and all sources finish together. A row's relative position (``turn``, from
0 to 1) is therefore its fractional epoch divided by the highest one its source reached. Only chunks with nearby
positions are packed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.llm.frames import nest_doc_columns, stage, with_sum_before
from gustline.llm.mixing import SourceMixture
from gustline.llm.packing import CAPACITY, GROUP_SIZE, chunk_documents, pack_groups
from gustline.llm.subwords import SubwordTokenizer
from gustline.runtime import aggregate, prepare_for_skew_join


def _assign_mix_order(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's ``row_no``, ``length``, ``copy`` index and relative position in the mixture (``turn``)."""
    keyed_df = chunks_df.selectExpr(
        "row_no", "length", "draw", "queue", "struct(doc_id, piece) AS name"
    )
    ranked_df = with_sum_before(keyed_df, ["name", "draw", "row_no"], "1", "place")
    min_ranks_df = prepare_for_skew_join(
        aggregate(ranked_df, ["name"], "min(place) AS first_place"), "name"
    )
    epoch_exprs = [
        "place - first_place AS copy",
        f"copy + draw / {2**64}D + 0.5D AS laps",
    ]
    copies_df = stage(
        ranked_df.join(min_ranks_df, "name").selectExpr(
            "row_no", "length", "queue", *epoch_exprs
        )
    )
    last_epochs_df = prepare_for_skew_join(
        aggregate(copies_df, ["queue"], "max(laps) AS last_laps"), "queue"
    )
    return copies_df.join(last_epochs_df, "queue").selectExpr(
        "row_no", "length", "copy", "try_divide(laps, last_laps) AS turn"
    )


def pack_mix(
    docs: DataFrame,
    subwords: SubwordTokenizer,
    capacity: int = CAPACITY,
    group_size: int = GROUP_SIZE,
    max_epochs: int = SourceMixture.max_epochs,
    seed: int = SourceMixture.seed,
) -> DataFrame:
    """Pack the chunks from ``chunk_documents``, adding a zero-based ``copy`` index, ``sequence_id`` and ``offset``.

    ``doc_id``, ``piece`` and ``copy`` form a unique key, even with null or duplicate ids. Sequence ids follow the
    mixture order, so any prefix of the sequences has roughly the overall source proportions. No sequence contains the
    same chunk twice, unless its row occurs more than ``max_epochs`` times. Null is treated as a separate source.
    """
    hashed_df = nest_doc_columns(docs, "source").selectExpr(
        "doc.doc_id",
        "text",
        "xxhash64(source) AS queue",
        f"xxhash64(key, {seed}) AS draw",
    )
    chunks_df = chunk_documents(hashed_df, subwords, capacity, carry=["queue", "draw"])
    chunks_df = stage(
        chunks_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    ranked_df = with_sum_before(
        _assign_mix_order(chunks_df), ["turn", "row_no"], "1", "rank"
    )
    # Copies of a chunk are at least 1 / max_epochs apart in `turn`, so they fall into different buckets.
    bucket_expr = f"least(floor(turn * {max_epochs}), {max_epochs - 1})"
    placements_df = pack_groups(
        ranked_df.selectExpr("*", f"rank div {group_size} + {bucket_expr} AS group_no"),
        capacity,
    )
    packed_df = chunks_df.join(
        placements_df.join(ranked_df.select("row_no", "copy"), "row_no"), "row_no"
    )
    return packed_df.select(
        "doc_id", "piece", "copy", "start", "length", "ids", "sequence_id", "offset"
    )
