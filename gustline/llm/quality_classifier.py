"""A k-nearest-neighbour quality classifier in a latent semantic space (Deerwester et al., 1990).

Each text is represented as a tf-idf vector. Each word yields five terms: its hash, first character, last character,
length and repetition flags. A truncated SVD of a bounded sample of labelled texts defines the latent space. The
sample is broadcast, every document is compared with all of it using blocked matrix products, and the nearest
neighbours vote, weighted by cosine similarity. The documents are never shuffled.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import to_binary_array, change_mask, flatten_binary_array
from gustline.llm.frames import (
    nest_doc_columns,
    sample_by_hash,
    map_batches,
    stage,
    unnest_doc_columns,
)
from gustline.llm.text_statistics import in_repeated_window
from gustline.llm.words import Words
from gustline.runtime import aggregate

#: Number of terms per feature family: word hash, first character, last character, length and repetition flags.
FAMILY_SIZES = (256, 128, 128, 8, 4)
TERMS = sum(FAMILY_SIZES)

#: A word is repeated if it equals the previous word, or is part of an n-gram of this length that recurs in the text.
PHRASE_WORDS = 4

#: Number of similarity values a task holds in memory at a time.
BLOCK_PRODUCTS = 1 << 20

# Character classes: lowercase and non-ASCII bytes map to "a", uppercase to "A", digits to "0"; others are unchanged.
_KINDS = np.arange(256)
_KINDS[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_KINDS[list(string.ascii_uppercase.encode())] = ord("A")
_KINDS[list(string.digits.encode())] = ord("0")


class QualityModel(NamedTuple):
    """A ``projection`` from term weights to the latent space, with L2-normalized ``examples`` and their ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency in each text. Texts with no words get all zeros."""
    words = Words(texts)
    families = (
        words.hashes.astype(np.uint8),
        _KINDS.take(words.data.take(words.starts)),
        _KINDS.take(words.data.take(words.stops - 1)),
        np.frexp(np.minimum(words.stops - words.starts, 64))[1],
        2 * in_repeated_window(words, PHRASE_WORDS)
        + ~(change_mask(words.hashes) | change_mask(words.text_of)),
    )
    counts = [
        np.bincount(words.text_of * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for size, terms in zip(FAMILY_SIZES, families)
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _pack_term_weights(batch: pa.RecordBatch) -> dict:
    weights = term_weights(batch["text"]).astype(np.float16)
    return {
        "terms": to_binary_array(weights.ravel(), np.arange(len(batch) + 1) * TERMS)
    }


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 12_000, dimensions: int = 48
) -> QualityModel:
    """Fit a model on at most ``sample_size`` of the ``docs`` whose ``doc_id`` has a ``quality`` in ``labels``.

    Documents are sampled by a hash of their id. Labels other than 0 and 1 are ignored; the rest are averaged per id.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    labels = aggregate(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        ["doc_id"],
        "avg(quality) AS label",
    )
    labels = stage(labels.withColumn("draw", F.xxhash64("doc_id")))
    sampled_labels = sample_by_hash(labels, labels.count(), sample_size)
    sample = (
        nest_doc_columns(docs)
        .select("doc.doc_id", "key", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = map_batches(
        sample, _pack_term_weights, "terms binary", carry=["doc_id", "key", "label"]
    )
    sample = (
        aggregate(sample, ["doc_id", "label"], "min_by(terms, key) AS terms")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return QualityModel(
            np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0)
        )

    terms = (
        flatten_binary_array(sample["terms"].combine_chunks(), np.float16)[0]
        .reshape(-1, TERMS)
        .astype(np.float32)
    )
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    tfidf = _l2_normalize(terms * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[
        :, -min(dimensions, len(terms)) :
    ]
    projection = idf[:, None] * components
    return QualityModel(
        projection, _l2_normalize(terms @ projection), sample["label"].to_numpy()
    )


def _predict_knn(model: Broadcast, neighbours: int, batch: pa.RecordBatch) -> dict:
    projection, examples, labels = model.value
    terms = term_weights(batch["text"])
    nonempty_rows = np.flatnonzero(terms.any(axis=1))
    scores = np.zeros(len(batch))
    scores[nonempty_rows] = labels.mean() if len(labels) else 0.5
    if len(labels):
        block_size = max(1, BLOCK_PRODUCTS // len(labels))
        kth = max(len(labels) - neighbours, 0)
        for block in np.split(
            nonempty_rows, range(block_size, len(nonempty_rows), block_size)
        ):
            cosines = _l2_normalize(terms[block] @ projection) @ examples.T
            thresholds = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth, None], 1e-6
            )
            row, example = np.nonzero(cosines >= thresholds)
            positive_weight, total_weight = (
                np.bincount(row, cosines[row, example] * votes, len(block))
                for votes in (labels[example], 1)
            )
            scores[block[total_weight > 0]] = (
                positive_weight[total_weight > 0] / total_weight[total_weight > 0]
            )
    return {"score": scores}


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to ``docs``: the similarity-weighted mean label of the nearest ``neighbours``.

    Examples tied with the last neighbour also vote. A text that is null or has no words scores 0. A text with no
    similar examples gets the mean of all labels, or 0.5 if there are no labels.
    """
    predict = partial(
        _predict_knn, docs.sparkSession.sparkContext.broadcast(tuple(model)), neighbours
    )
    return unnest_doc_columns(
        map_batches(
            nest_doc_columns(docs).drop("key"),
            predict,
            "score double",
            carry=["doc", "text"],
        ),
        docs,
        "score",
    )
