"""Per-document token counts from flat token files, in which documents are delimited only by a separator id.

Files are split into fixed-size blocks. A task reads a block, finds its separators with one vectorized comparison
and emits the fragments between them. A prefix sum over the per-block separator counts then assigns each fragment
to a document, and the fragments of documents that span blocks are aggregated.

Blocks are fetched with range reads through Arrow filesystems, so files can be of any size and stored on a shared
disk, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline.llm.frames import map_batches, one_by_one, stage, with_sum_before
from gustline.runtime import aggregate, spread
from gustline.sources.files import resolve_filesystem

BLOCK_TOKENS = 1 << 23

_FRAGMENT_SCHEMA = "fragment_no bigint, start bigint, n_tokens bigint, terminated boolean, ends boolean"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` in bytes of the files under ``folder`` that match ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def _scan_token_block(separator: int, dtype: np.dtype, batch: pa.RecordBatch) -> dict:
    (block,) = batch.to_pylist()
    filesystem, path = resolve_filesystem(block["path"])
    with filesystem.open_input_file(path) as file:
        data = file.read_at(
            block["size"] * dtype.itemsize, block["block_start"] * dtype.itemsize
        )
    is_separator = np.frombuffer(data, dtype, block["size"]) == separator
    last_idx = np.append(np.flatnonzero(is_separator[:-1]), block["size"] - 1)
    first_idx = np.append(0, last_idx[:-1] + 1)
    terminated = is_separator[last_idx]
    return {
        "row": np.zeros(len(last_idx), int),
        "fragment_no": np.arange(len(last_idx)),
        "start": block["block_start"] + first_idx,
        "n_tokens": last_idx + 1 - first_idx - terminated,
        "terminated": terminated,
        "ends": terminated | block["last"],
    }


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in ``files`` (``path``, ``length``), whose ids have the NumPy type ``dtype``.

    ``doc_no`` is zero-based and runs across files in path order. ``start`` is the document's token offset within
    its ``path``. ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Tokens
    after a file's last separator form a document with ``terminated`` set to false. Empty files and rows with nulls
    are skipped, duplicate file entries are read once, and a file that ends mid-token raises an error.
    """
    itemsize = np.dtype(dtype).itemsize
    error_expr = "raise_error(concat(path, ' ends within a token'))"
    token_count_expr = (
        f"if(length % {itemsize} = 0, length div {itemsize}, {error_expr}) AS tokens"
    )
    files = (
        files.where("path IS NOT NULL AND length > 0")
        .selectExpr("path", token_count_expr)
        .distinct()
    )
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, tokens - 1, {block_tokens}L)) AS block_start"
    ).selectExpr(
        "*",
        f"least({block_tokens}, tokens - block_start) AS size",
        "block_start + size = tokens AS last",
    )
    keys = ["path", "block_start"]
    scan = partial(_scan_token_block, separator, np.dtype(dtype))
    fragments = stage(
        map_batches(
            spread(blocks, *keys), scan, _FRAGMENT_SCHEMA, carry=keys, cut=one_by_one
        )
    )
    doc_offsets = with_sum_before(
        aggregate(fragments, keys, "count_if(ends) AS ended"),
        keys,
        "ended",
        "ended_before",
    )
    numbered_fragments = fragments.join(doc_offsets, keys).selectExpr(
        "ended_before + fragment_no AS doc_no",
        "path",
        "start",
        "n_tokens",
        "terminated",
        "fragment_no > 0 AND ends AS whole",
    )
    merged_docs = aggregate(
        numbered_fragments.where("NOT whole"),
        ["doc_no", "path"],
        "min(start) AS start",
        "sum(n_tokens) AS n_tokens",
        "bool_or(terminated) AS terminated",
    )
    return numbered_fragments.where("whole").drop("whole").unionByName(merged_docs)
