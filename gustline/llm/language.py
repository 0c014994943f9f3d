"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and are
stored together, one bit per language in each slot, so AND-ing the slots of an n-gram gives a bitmask of the
languages that contain it. Hits are counted per text and language, then corrected for each filter's false positive
rate. The language with the highest corrected count is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import flatten_binary_array, owners, mix64
from gustline.llm.frames import nest_doc_columns, map_batches, stage, unnest_doc_columns
from gustline.llm.words import sliding_uint64, add_prefix_and_suffix
from gustline.runtime import aggregate, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1_024

#: N-gram lengths in bytes, at most eight.
ORDERS = (3, 5)
SLOT_BITS, PROBES = 20, 2

#: Minimum relative frequency for an n-gram to enter a language's filter. Caps each filter at 100,000 entries.
MIN_RATE = 1e-5
#: An n-gram is excluded if another language uses it more than this many times as often.
MAX_RATE_RATIO = 4

_SPACE_BYTE = 0x20
_LETTERS_ONLY = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the text index of each n-gram start position, and an iterator with one n-gram array per order.

    Texts are lowercased, and non-letter ASCII characters are replaced with spaces.
    """
    data, offsets = flatten_binary_array(
        add_prefix_and_suffix(pc.utf8_lower(texts), " ", " " * max(ORDERS))
    )
    data = _LETTERS_ONLY.take(data)
    starts = np.flatnonzero((data[:-1] != _SPACE_BYTE) | (data[1:] != _SPACE_BYTE))
    windows = sliding_uint64(data)[starts]
    return owners(np.diff(np.searchsorted(starts, offsets))), (
        windows & (1 << 8 * order) - 1 for order in ORDERS
    )


def _slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return (
        (hashes >> SLOT_BITS * probe) & (1 << SLOT_BITS) - 1 for probe in range(PROBES)
    )


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    language_ids = batch["language_no"].to_numpy()
    parts = []
    for language_id in np.unique(language_ids):
        for ngrams in _extract_ngrams(
            batch["text"].filter(language_ids == language_id)
        )[1]:
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            parts.append(
                (np.full(len(unique_ngrams), language_id), unique_ngrams, counts)
            )
    return dict(zip(("language_no", "ngram", "uses"), map(np.concatenate, zip(*parts))))


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i of ``slices[j, slot]`` belongs to the filter for ``languages[8 * j + i]``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The probability that each language's filter matches an n-gram that was never inserted."""
        set_bits = [
            np.bincount(masks, minlength=256) @ _BITS_OF_BYTE for masks in self.slices
        ]
        return (
            np.ravel(set_bits)[: len(self.languages)] / self.slices.shape[1]
        ) ** PROBES


def fit_language_filters(
    labelled_df: DataFrame, sample_size: int = 5_000, max_languages: int = MAX_LANGUAGES
) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang``, using a hash-based sample of about ``sample_size`` rows per language.

    Rows with a null language are ignored. The filters are broadcast and take 1 MiB per eight languages, so
    exceeding ``max_languages`` raises ``ValueError``. Increase the limit as far as executor memory allows.
    """
    labelled_df = labelled_df.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    ).where("lang IS NOT NULL")
    row_counts = dict(
        sorted(aggregate(labelled_df, ["lang"], "count(*)").take(max_languages + 1))
    )
    if len(row_counts) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages = {max_languages} languages"
        )
    lookup = [
        {"lang": lang, "language_no": i, "size": size}
        for i, (lang, size) in enumerate(row_counts.items())
    ]
    lookup = create_local_df(
        labelled_df.sparkSession, lookup, "lang string, language_no int, size bigint"
    )
    sample_df = labelled_df.join(F.broadcast(lookup), "lang").where(
        f"pmod(xxhash64(doc_id, text), size) < {sample_size}"
    )
    counts_df = map_batches(
        sample_df.select("language_no", "text"),
        _count_ngrams,
        "language_no int, ngram bigint, uses bigint",
    )
    counts_df = stage(
        aggregate(counts_df, ["language_no", "ngram"], "sum(uses) AS uses")
    )
    totals_df = F.broadcast(aggregate(counts_df, ["language_no"], "sum(uses) AS total"))
    frequent_df = (
        counts_df.join(totals_df, "language_no")
        .selectExpr("*", "uses / total AS rate")
        .where(f"rate >= {MIN_RATE}")
    )
    flagged_df = frequent_df.selectExpr(
        "*",
        f"rate * {MAX_RATE_RATIO} >= max(rate) OVER (PARTITION BY ngram) AS typical",
    )
    entries = flagged_df.where("typical").select("language_no", "ngram").toArrow()

    slices = np.zeros((-(-len(row_counts) // 8), 1 << SLOT_BITS), np.uint8)
    slice_idx, bit_idx = np.divmod(entries["language_no"].to_numpy(), 8)
    for slots in _slots(entries["ngram"].to_numpy().view(np.uint64)):
        np.bitwise_or.at(slices, (slice_idx, slots), (1 << bit_idx).astype(np.uint8))
    return LanguageFilters(tuple(row_counts), slices)


def _predict_languages(
    languages: tuple[str, ...],
    chance: np.ndarray,
    slices: Broadcast,
    batch: pa.RecordBatch,
) -> dict:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(batch), "score": np.zeros(len(batch))}
    text_indices, ngrams_by_order = _extract_ngrams(batch["text"])
    hits = np.zeros((len(batch), len(slices.value), 8))
    for ngrams in ngrams_by_order:
        probes = list(_slots(ngrams))
        for slice_idx, table in enumerate(slices.value):
            masks = np.bitwise_and.reduce([table.take(slots) for slots in probes])
            mask_counts = np.bincount(
                text_indices * 256 + masks, minlength=len(batch) * 256
            )
            hits[:, slice_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    ngram_counts = (
        len(ORDERS) * np.bincount(text_indices, minlength=len(batch))[:, None]
    )
    true_hits = np.maximum(
        hits.reshape(len(batch), -1)[:, : len(languages)] - ngram_counts * chance, 0
    ) / (1 - chance)
    has_letter = (
        pc.match_substring_regex(batch["text"], r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return {
        "lang_pred": pc.if_else(
            has_letter, pa.array(languages).take(true_hits.argmax(axis=1)), UNDETERMINED
        ),
        "score": has_letter * true_hits.max(axis=1) / (true_hits.sum(axis=1) + 1),
    }


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its share of all corrected hits (0 to 1), to ``docs`` without a shuffle.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the filters have no languages. Ties
    are broken by language name in code point order.
    """
    slices = docs.sparkSession.sparkContext.broadcast(filters.slices)
    predict = partial(
        _predict_languages, filters.languages, filters.false_positive_rates, slices
    )
    predictions_df = map_batches(
        nest_doc_columns(docs).drop("key"),
        predict,
        "lang_pred string, score double",
        carry=["doc", "text"],
    )
    return unnest_doc_columns(predictions_df, docs, "lang_pred", "score")
