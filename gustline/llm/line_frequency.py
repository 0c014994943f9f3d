"""Boilerplate removal by cross-document line frequency.

Menus, footers and licence notices show up as lines shared by many documents from one host. Lines are normalised
and hashed, distinct documents are counted per host and line, lines above the thresholds are removed, and documents
with too little remaining text are rejected. Counts are keyed by host *and line* and pre-aggregated before the shuffle,
so neither a large host nor a very common line causes skew. Computing the removal stats does not shuffle the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    concat_ranges,
)
from gustline.llm.frames import nest_doc_columns, map_batches, stage, unnest_doc_columns
from gustline.llm.words import Words
from gustline.runtime import aggregate

_DIGITS_AS_ZERO = np.frombuffer(bytes.maketrans(b"123456789", b"000000000"), np.uint8)
_LINES_SCHEMA = (
    "n_words bigint, lines array<struct<line_no int, line bigint, words int>>"
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and rejecting the affected documents.

    A line is removed if it occurs in more than ``max_documents`` and more than ``max_share`` of a host's documents.
    A document with removed lines is rejected if fewer than ``min_words`` words, or less than the fraction ``min_left``
    of its words, remain. With ``copies_count_once``, identical texts within a host count as one document, so exact
    duplicates are left for deduplication instead of all being emptied.
    """

    max_documents: int = 10
    max_share: float = 0.001
    min_words: int = 20
    min_left: float = 0.5
    copies_count_once: bool = False


def _hash_lines(batch: pa.RecordBatch) -> dict:
    """Hash each non-blank line after normalising case, digits and whitespace."""
    data, text_offsets = flatten_binary_array(
        pc.utf8_lower(batch["text"].fill_null(""))
    )
    words = Words(to_binary_array(_DIGITS_AS_ZERO.take(data), text_offsets))
    line_offsets = words.line_bounds()
    first_word_idx = np.searchsorted(words.starts, line_offsets)
    first_line_idx = np.searchsorted(line_offsets, words.text_bounds)
    word_counts = np.diff(first_word_idx)
    non_blank = np.flatnonzero(word_counts)
    fields = {
        "line_no": concat_ranges(0, np.diff(first_line_idx))[non_blank],
        "line": words.sequence_hashes(
            first_word_idx[non_blank], word_counts[non_blank]
        ).view(np.int64),
        "words": word_counts[non_blank],
    }
    lines = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "n_words": words.counts,
        "lines": to_list_array(lines, np.searchsorted(non_blank, first_line_idx)),
    }


def compute_line_removal_stats(
    docs: DataFrame, thresholds: LineThresholds = LineThresholds()
) -> DataFrame:
    """Return ``removed_lines``, ``removed_words`` and ``kept`` for each distinct document ``key``.

    Keys come from ``nest_doc_columns(docs, "source")``. A document's host is its ``source``, with null treated as a
    separate host. Lines are split on line feeds and numbered from 0. Rows with the same id and text count as one
    document. A document with no removed lines is always kept, even if its text is null or empty.
    """
    document_expr = (
        f"xxhash64({'text' if thresholds.copies_count_once else 'key'}) AS document"
    )
    keyed_df = nest_doc_columns(docs, "source").selectExpr(
        "key", "xxhash64(source) AS host", document_expr, "text"
    )
    hashed_df = stage(
        map_batches(
            keyed_df, _hash_lines, _LINES_SCHEMA, carry=["key", "host", "document"]
        )
    )
    lines_df = hashed_df.selectExpr("key", "host", "document", "inline(lines)")
    line_counts_df = aggregate(
        lines_df, ["host", "line"], "count(DISTINCT document) AS documents"
    )
    host_counts_df = stage(
        aggregate(hashed_df, ["host"], "count(DISTINCT document) AS host_documents")
    )
    frequent_df = line_counts_df.where(f"documents > {thresholds.max_documents}").join(
        host_counts_df, "host"
    )
    frequent_df = stage(
        frequent_df.where(
            f"documents > {thresholds.max_share} * host_documents"
        ).select("host", "line")
    )
    removed_df = aggregate(
        lines_df.join(frequent_df, ["host", "line"]),
        ["key"],
        "collect_set(struct(line_no, words)) AS lost",
    )
    min_words_expr = (
        f"greatest({thresholds.min_words}, {thresholds.min_left} * n_words)"
    )
    return (
        aggregate(hashed_df, ["key"], "max(n_words) AS n_words")
        .join(removed_df, "key", "left")
        .selectExpr(
            "key",
            "coalesce(sort_array(lost.line_no), array()) AS removed_lines",
            "coalesce(aggregate(lost.words, 0L, (total, words) -> total + words), 0L) AS removed_words",
            f"removed_words = 0 OR n_words - removed_words >= {min_words_expr} AS kept",
        )
    )


def remove_frequent_lines(
    docs: DataFrame, thresholds: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove frequent lines from ``text`` and add the columns from ``compute_line_removal_stats`` to ``docs``.

    All other lines are unchanged, and null texts stay null.
    """
    joined_df = nest_doc_columns(docs, "source").join(
        compute_line_removal_stats(docs, thresholds), "key"
    )
    joined_df = joined_df.selectExpr("*", r"split(text, '\n') AS lines")
    remaining_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    cleaned_df = joined_df.withColumn(
        "text",
        F.expr(rf"if(removed_words = 0, text, array_join({remaining_expr}, '\n'))"),
    )
    return unnest_doc_columns(
        cleaned_df, docs, "removed_lines", "removed_words", "kept"
    )
