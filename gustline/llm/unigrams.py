"""A unigram model with additive smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Frequent words, whose number is bounded, are
broadcast for a map-side lookup. Rare words are resolved with a join, which therefore excludes the hot keys of the
training texts.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gustline.llm.arrays import to_list_array, prefix_sums
from gustline.llm.frames import map_batches, row_key, stage
from gustline.llm.words import Words
from gustline.runtime import aggregate

#: A word is frequent if it exceeds one in this many tokens, which caps the broadcast at this many words (64 MiB).
MAX_FREQUENT_WORDS = 1 << 22


def _count_words(batch: pa.RecordBatch) -> dict:
    hashes, counts = np.unique(
        Words(pc.ascii_lower(batch["text"])).hashes, return_counts=True
    )
    return {"word": hashes, "uses": counts}


def _lookup_frequent_words(frequent: Broadcast, batch: pa.RecordBatch) -> dict:
    frequent_hashes, gains = frequent.value
    words = Words(pc.ascii_lower(batch["text"]))
    hashes = words.hashes.view(np.int64)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    left, right = (
        np.searchsorted(frequent_hashes, unique_hashes, side)
        for side in ("left", "right")
    )
    is_frequent = (right > left)[inverse]
    return {
        "n_words": words.counts,
        "gain": np.bincount(
            words.text_of[is_frequent], gains[left[inverse[is_frequent]]], len(batch)
        ),
        "rare": to_list_array(
            hashes[~is_frequent], prefix_sums(~is_frequent)[words.bounds]
        ),
    }


def unigram_scores(
    docs: DataFrame,
    train_where: str = "true",
    smoothing: float = 0.5,
    max_frequent: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each row, returning its ``key``, ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``.

    Tokens are the ASCII-lowercased words plus one end-of-text token, which is the only token of a null or empty text.
    ``base_score`` is the sum of log10((c + s) / (N + s (V + 1))), where s is ``smoothing``, c is the token's training
    count, and N and V are the total and distinct token counts in the rows matching the SQL predicate ``train_where``.
    A token is known if c > 0. Words are identified by 64-bit hashes. Other columns are dropped.
    """
    train_df = docs.where(train_where).selectExpr("string(text) AS text")
    counts = stage(
        aggregate(
            map_batches(train_df, _count_words, "word bigint, uses bigint"),
            ["word"],
            "sum(uses) AS uses",
        )
    )
    n_docs, (n_words, vocab_size) = (
        train_df.count(),
        counts.selectExpr("coalesce(sum(uses), 0)", "count(*)").first(),
    )
    oov_log_prob = math.log10(
        smoothing / (n_words + n_docs + smoothing * (vocab_size + bool(n_docs) + 1))
    )
    gains = counts.selectExpr(
        "word",
        f"log10(1 + uses / {smoothing}D) AS gain",
        f"uses > {n_words // max_frequent} AS frequent",
    )

    frequent = gains.where("frequent").select("word", "gain").toArrow().sort_by("word")
    frequent = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )
    df = docs.selectExpr(f"{row_key('text')} AS key", "doc_id", "string(text) AS text")
    schema = "n_words bigint, gain double, rare array<bigint>"
    df = map_batches(
        df, partial(_lookup_frequent_words, frequent), schema, carry=["key", "doc_id"]
    )
    df = stage(
        df.selectExpr(
            "*", "size(rare) AS n_rare", "monotonically_increasing_id() AS row_no"
        )
    )

    rare_gains = df.selectExpr("row_no", "explode(rare) AS word").join(
        gains.where("NOT frequent"), "word"
    )
    rare_gains = stage(
        aggregate(
            rare_gains, ["row_no"], "count(*) AS rare_known", "sum(gain) AS rare_gain"
        )
    )
    end_token_gain = math.log10(1 + n_docs / smoothing)
    return df.join(rare_gains, "row_no", "left").selectExpr(
        "key",
        "doc_id",
        "n_words + 1 AS n_tokens",
        f"n_words - n_rare + coalesce(rare_known, 0) + {int(n_docs > 0)} AS n_known",
        f"{n_words + n_docs}L AS train_tokens",
        f"n_tokens * {oov_log_prob!r}D + gain + coalesce(rare_gain, 0D) + {end_token_gain!r}D AS base_score",
    )
