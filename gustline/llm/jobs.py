"""Corpus jobs over a data directory containing ``documents``, ``labels``, ``embeddings`` and ``conversations``.

Jobs that train a model hold out a fixed fraction of the documents, selected by a checksum of the id, and flag them as
``held_out`` so that results can be evaluated on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.coded_tokens import read_tokens, write_tokens
from gustline.llm.frames import (
    nest_doc_columns,
    doc_id_from_key,
    ensure_min_partitions,
    stage,
)
from gustline.llm.language import (
    MAX_LANGUAGES,
    fit_language_filters,
    identify_languages,
)
from gustline.llm.line_frequency import LineThresholds, compute_line_removal_stats
from gustline.llm.lm_scoring import attention_scores
from gustline.llm.mixing import SourceMixture, cyclic_weights
from gustline.llm.near_duplicates import near_duplicate_groups
from gustline.llm.packing import (
    CAPACITY,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from gustline.llm.prefix_trie import PrefixTrie, turn_steps, with_ending_digests
from gustline.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from gustline.llm.substrings import WINDOW, remove_repeated_spans
from gustline.llm.subwords import SubwordTokenizer
from gustline.llm.text_statistics import text_statistics
from gustline.llm.token_counts import count_tokens, list_token_files
from gustline.llm.unigrams import unigram_scores
from gustline.llm.vector_search import build_index, to_fixed_point, search
from gustline.llm.whitening import (
    fit_whitening,
    identity_error,
    integer_sums,
    whiten,
    with_deviations,
)
from gustline.sources.tables import read_with_inferred_schema
from gustline.sources.workspace import Workspace

__all__ = [
    "mix_sources",
    "predict_languages",
    "apply_quality_rules",
    "pack_documents",
    "build_sequences",
    "score_likelihood",
    "classify_quality",
    "count_file_tokens",
    "search_embeddings",
    "remove_substrings",
    "group_near_duplicates",
    "build_conversation_trie",
    "write_token_files",
    "whiten_embeddings",
]

#: Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (1, 2, 3)

#: Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.3


def _in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate for membership in one of ``n_folds`` equal folds. Null ids belong to no fold."""
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"


LANGUAGE_HELD_OUT = _in_fold(1, 3)
MODEL_HELD_OUT = _in_fold(1, 5)
QUALITY_HELD_OUT = _in_fold(0, 5)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    cycle: Sequence[float] = WEIGHT_CYCLE,
    seed: int = 0,
) -> DataFrame:
    """Report each document's sampled word count in a corpus-sized mixture, along with its source's target."""
    weights = cyclic_weights(
        read_with_inferred_schema(spark, data_dir, "documents"), cycle
    )
    return SourceMixture(read_documents(spark, data_dir), weights, seed=seed).report()


def predict_languages(
    spark: SparkSession, data_dir: str, max_languages: int = MAX_LANGUAGES
) -> DataFrame:
    """Predict each document's language after training on the ``lang`` labels of two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    filters = fit_language_filters(
        docs.where(f"NOT {LANGUAGE_HELD_OUT}"), max_languages=max_languages
    )
    predictions = identify_languages(docs.select("doc_id", "text"), filters)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 20,
    max_repeat_pct: int = 30,
    limits: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Return text statistics and a ``kept`` flag for each document.

    ``base_failed`` flags documents that are too short or too repetitive. Other documents are kept unless removing
    their source's boilerplate lines leaves too little content.
    """
    docs = read_documents(spark, data_dir)
    stats = text_statistics(nest_doc_columns(docs, "source"), "key")
    return stats.join(compute_line_removal_stats(docs, limits), "key").selectExpr(
        f"{doc_id_from_key('key')} AS doc_id",
        *stats.columns[1:],
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_pct} * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_words AS n_removed_words",
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Return the sequence assignment of each document chunk, with its token ids replaced by a checksum."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), SubwordTokenizer(tokenizer_path), capacity
    )
    return pack_chunks(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), capacity
    )


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Build the training sequences planned by ``pack_documents``, with token ids and document start offsets."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), SubwordTokenizer(tokenizer_path), capacity
    )
    return assemble_sequences(pack_chunks(chunks, capacity))


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the unigram baseline and the attention model."""
    docs = read_documents(spark, data_dir)
    train_filter = f"NOT {MODEL_HELD_OUT}"
    baseline = unigram_scores(docs, train_filter)
    scores = (
        attention_scores(docs, SubwordTokenizer(tokenizer_path), train_filter)
        .drop("doc_id")
        .dropDuplicates(["key"])
    )
    return baseline.join(scores, "key").selectExpr(
        "doc_id",
        f"{MODEL_HELD_OUT} AS held_out",
        *baseline.columns[2:],
        "score",
        "n_subwords",
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels of four fifths of the documents."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").where(
        f"NOT {QUALITY_HELD_OUT}"
    )
    return fit_quality_model(
        read_with_inferred_schema(spark, data_dir, "documents"), labels
    )


def classify_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label."""
    scored = score_quality(
        read_documents(spark, data_dir).select("doc_id", "text"),
        train_quality_classifier(spark, data_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {min_score}D) AS predicted",
    )


def count_file_tokens(
    spark: SparkSession, data_dir: str, separator: int = 50_256, dtype: str = "<u2"
) -> DataFrame:
    """Count the tokens per document in the directory's flat ``*.bin`` token files."""
    return count_tokens(list_token_files(spark, data_dir), separator, dtype)


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    scale: int = 1_024,
    query_where: str = "vec_id % 100 = 0",
) -> DataFrame:
    """Find the top ``k`` neighbors of each query embedding by fixed-point inner product, excluding self-matches."""
    vectors = to_fixed_point(
        read_with_inferred_schema(spark, data_dir, "embeddings"), "embedding", scale
    )
    return search(build_index(vectors), vectors.where(query_where), k, skip_self=True)


def remove_substrings(
    spark: SparkSession, data_dir: str, window: int = WINDOW
) -> DataFrame:
    """Remove repeated spans and report each document's removed word count and whitespace-normalized SHA-256."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), r'[ \x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, similarity_pct: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_documents(spark, data_dir), similarity_pct)


def build_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its member conversations and the text saved by caching it."""
    return with_ending_digests(
        PrefixTrie(
            turn_steps(read_with_inferred_schema(spark, data_dir, "conversations"))
        )
    )


def write_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as Simple-8b token files and read back each document's offset, length and checksum."""
    folder = Workspace(spark, out_dir).folder
    write_tokens(
        read_with_inferred_schema(spark, data_dir, "documents"),
        SubwordTokenizer(tokenizer_path),
        folder,
        end_id,
    )
    return read_tokens(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4, scale: int = 256
) -> DataFrame:
    """Return each embedding's ``whitened`` coordinate on each leading ``component``, in fixed point.

    The fit uses the ``n`` distinct vectors so that duplicates do not bias it. ``explained`` is the explained variance
    ratio, and ``identity_error`` measures how far their whitened covariance is from the identity matrix.
    """
    vectors = to_fixed_point(
        ensure_min_partitions(read_with_inferred_schema(spark, data_dir, "embeddings")),
        "embedding",
        scale,
    )
    distinct_vectors = stage(vectors.select("vector").distinct())
    whitening = fit_whitening(distinct_vectors, components)
    whitened = whiten(
        with_deviations(vectors, whitening.count, integer_sums(distinct_vectors)),
        whitening,
    )
    return whitened.selectExpr("*", "posexplode(vector) AS (place, whitened)").select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(distinct_vectors, whitening)).alias("identity_error"),
    )
