"""Corpus preparation pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` schema and drop any extra columns, regardless of name. Nulls pass through unless a stage
documents otherwise, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import jobs
from gustline.llm.frames import ensure_min_partitions, write_table
from gustline.llm.mix_packing import pack_mix
from gustline.llm.mixing import SourceMixture, cyclic_weights
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.quality_classifier import score_quality
from gustline.llm.substrings import remove_repeated_spans
from gustline.llm.subwords import SubwordTokenizer
from gustline.sources.tables import read_with_inferred_schema
from gustline.sources.workspace import Workspace, scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(*COLUMNS))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents and those with no words, using a classifier trained on the labels in ``sf_dir``."""
    scored_df = score_quality(
        _select_documents(docs), jobs.train_quality_classifier(spark, sf_dir)
    )
    return scored_df.where(F.col("score") >= jobs.MIN_QUALITY).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster and one copy of identical rows."""
    return drop_near_duplicates(_select_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated spans, update ``n_chars`` for changed texts, and drop those that lose all words."""
    cleaned_df = remove_repeated_spans(_select_documents(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned_df.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled n times yields n rows with its original id."""
    return (
        SourceMixture(_select_documents(docs), cyclic_weights(docs, jobs.WEIGHT_CYCLE))
        .documents()
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into training sequences in mixture order, keeping copies of a document apart."""
    return pack_mix(_select_documents(docs), SubwordTokenizer()).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _write_stage(function: Callable, docs: DataFrame, sf_dir: str, path: str) -> None:
    with scratch(docs.sparkSession):
        write_table(function(docs.sparkSession, docs, sf_dir), path)


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    Outputs go to ``out_dir``, which defaults to a new subdirectory of the shared directory. Intermediate tables are
    deleted after each stage. A rerun with the same ``out_dir`` and unchanged input files skips completed stages.
    """
    workspace = Workspace(spark, out_dir)
    version = _input_fingerprint(spark, sf_dir)
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = spark.read.parquet(
            workspace.once(
                f"{name}/{version}", partial(_write_stage, function, docs, sf_dir)
            )
        )
    return docs
