"""Per-document text statistics used by quality rules."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm.arrays import (
    to_binary_array,
    change_mask,
    coverage_mask,
    duplicate_mask,
    segment_sums,
)
from gustline.llm.frames import map_batches
from gustline.llm.words import Words

#: The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = words.line_bounds()
    line_codes = (
        to_binary_array(words.data, line_offsets).dictionary_encode().indices.to_numpy()
    )
    text_idx = np.searchsorted(words.text_bounds, line_offsets[:-1], "right") - 1
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_keys = np.sort((text_idx << 32 | line_codes)[has_word])
    return np.bincount(
        line_keys[~change_mask(line_keys)] >> 32, minlength=len(words.counts)
    )


def in_repeated_window(words: Words, length: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``length`` words that repeats within the same text."""
    starts = words.windows(length)
    starts = starts[
        duplicate_mask(
            words.sequence_hashes(starts, length)
            + words.text_of[starts].view(np.uint64)
        )
    ]
    return coverage_mask(starts, starts + length, len(words))


def _compute_batch_statistics(window: int, batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds))

    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.stops - words.starts, words.bounds)
        - count_per_text(words.data & 0xC0 == 0x80),
        "n_symbols": count_per_text(_IS_SYMBOL.take(words.data)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": segment_sums(in_repeated_window(words, window), words.bounds),
    }


def text_statistics(df: DataFrame, key: str, window: int = 8) -> DataFrame:
    """Return each row's ``key`` column with the following statistics of its ``text`` (all 0 if it is null):

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    * ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    * ``n_repeat_words``: the number of words in repeated n-grams of ``window`` words, including first occurrences.
    """
    return map_batches(
        df.select(key, "text"),
        partial(_compute_batch_statistics, window),
        _SCHEMA,
        carry=[key],
    )
