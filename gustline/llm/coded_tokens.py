"""Store a tokenized corpus as Simple-8b encoded binary files, ordered by ``doc_id``.

Documents are range-partitioned and sorted, and each task tokenizes its partition into files of bounded size. Each file
is self-contained: a ``HEADER`` followed by the arrays listed in ``_file_layout``, all little-endian. The accompanying
``index`` table lists the files in order with their global token offsets. The index is written last and each task
attempt uses unique file names, so files from failed attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import simple8b
from gustline.llm.arrays import to_binary_array, lengths_to_offsets, change_mask
from gustline.llm.frames import (
    Batches,
    bounded,
    map_arrow_partitions,
    stage,
    with_sum_before,
    write_table,
)
from gustline.llm.subwords import SubwordTokenizer
from gustline.runtime import spread
from gustline.sources.files import Folder, resolve_filesystem

MAGIC = b"SIMPLE8B"
HEADER = np.dtype(
    [
        ("magic", "S8"),
        *[
            (n, "<i8")
            for n in (
                "block_ids",
                "escape_bytes",
                "documents",
                "blocks",
                "words",
                "escapes",
            )
        ],
    ]
)

#: Roll over to a new file after this many tokens. Documents are never split across files.
FILE_IDS = 1 << 23

_IDS_PER_READ = 1 << 17
_FILES_SCHEMA = "file string, documents bigint, n_tokens bigint, bytes bigint"
_INDEX_SCHEMA = f"{_FILES_SCHEMA}, file_no bigint, start bigint"


def _file_layout(header: np.void) -> dict[str, tuple[np.dtype, int]]:
    """Return the dtype and length of each array in a token file, in storage order."""
    arrays = {
        "doc_ids": ("<i8", header["documents"]),
        "doc_bounds": ("<i8", header["documents"] + 1),
        "word_offsets": ("<u4", header["blocks"] + 1),
        "escape_offsets": ("<u4", header["blocks"] + 1),
        "words": ("<u8", header["words"]),
        "escapes": (f"<u{header['escape_bytes']}", header["escapes"]),
        "lacks_id": ("?", header["documents"]),
    }
    return {
        name: (np.dtype(dtype), int(length)) for name, (dtype, length) in arrays.items()
    }


def write_token_file(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    block_ids: int,
) -> None:
    """Write one token file from concatenated token ``ids`` and per-document ``lengths``."""
    encoded = simple8b.encode(ids, block_ids)
    sizes = (
        len(doc_ids),
        len(encoded.word_offsets) - 1,
        len(encoded.words),
        len(encoded.escapes),
    )
    header = np.array([(MAGIC, block_ids, ids.itemsize, *sizes)], HEADER)
    arrays = encoded._asdict() | {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "doc_bounds": lengths_to_offsets(lengths),
        "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
    }
    sink.write(header.tobytes())
    for name, (dtype, _) in _file_layout(header[0]).items():
        sink.write(arrays[name].astype(dtype, copy=False).tobytes())


class TokenFile:
    """Random-access token file reader. Raises ``ValueError`` if the file is truncated or in another format."""

    def __init__(self, source: pa.NativeFile):
        header_bytes = source.read_at(HEADER.itemsize, 0)
        if len(header_bytes) < HEADER.itemsize or not header_bytes.startswith(MAGIC):
            raise ValueError("this is no token file")
        self._source = source
        self._header = np.frombuffer(header_bytes, HEADER)[0]
        self._arrays = _file_layout(self._header)
        *starts, size = HEADER.itemsize + lengths_to_offsets(
            [dtype.itemsize * length for dtype, length in self._arrays.values()]
        )
        if size != source.size():
            raise ValueError(
                f"the token file has {source.size()} bytes instead of {size}"
            )
        self._starts = dict(zip(self._arrays, starts))

    def _read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        dtype, length = self._arrays[name]
        count = (length if stop is None else stop) - start
        data = self._source.read_at(
            count * dtype.itemsize, self._starts[name] + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token offsets of the document boundaries."""
        return pa.array(self._read("doc_ids"), mask=self._read("lacks_id")), self._read(
            "doc_bounds"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        block_ids = int(self._header["block_ids"])
        start_block = start // block_ids
        stop_block = -(-stop // block_ids)
        words, escapes = (
            self._read(
                name,
                *self._read(offsets, start_block, stop_block + 1)[[0, -1]].tolist(),
            )
            for name, offsets in [
                ("words", "word_offsets"),
                ("escapes", "escape_offsets"),
            ]
        )
        return simple8b.decode(words, escapes)[
            start - start_block * block_ids : stop - start_block * block_ids
        ]


def _tokenize_into_file_chunks(
    tokenizer: SubwordTokenizer, end_id: int, file_ids: int, batches: Batches
) -> Iterator[list[tuple]]:
    """Tokenize the batches and yield one list of ``(doc_ids, lengths, ids)`` chunks per output file."""
    chunks, buffered_tokens = [], 0
    for batch in bounded(batches):
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + file_ids - buffered_tokens
                    )
                ),
                len(batch),
            )
            # Copy the document ids, since a slice would keep the batch's text in memory.
            doc_ids = batch["doc_id"].take(np.arange(start, stop))
            chunks.append(
                (
                    doc_ids,
                    np.diff(offsets[start : stop + 1]),
                    ids[offsets[start] : offsets[stop]],
                )
            )
            buffered_tokens = buffered_tokens + offsets[stop] - offsets[start]
            start = stop
            if buffered_tokens >= file_ids:
                yield chunks
                chunks, buffered_tokens = [], 0
    if chunks:
        yield chunks


def write_tokens(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    folder: str,
    end_id: int,
    file_ids: int = FILE_IDS,
    block_ids: int = simple8b.BLOCK_IDS,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to ``folder`` and return the file ``index``.

    Null or empty text produces only ``end_id``, and documents are never split. Output is sorted by ``doc_id``
    ascending, nulls last, with ties broken by a hash of the text. Duplicate rows are preserved. Document boundaries
    are stored explicitly, so ``end_id`` may also occur within a document. Empty input produces an empty index, and
    other columns are dropped. Raises ``FileExistsError`` if the folder already has an index.
    """
    if not 0 <= end_id <= np.iinfo(tokenizer.dtype).max or min(file_ids, block_ids) < 1:
        raise ValueError(
            "the end id must fit the vocabulary's type, and files and blocks need at least one id"
        )
    if Folder(docs.sparkSession, folder).has("index"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = tokenizer.per_worker(docs.sparkSession)

    def write_partition(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(f"{folder}/tokens")
        fs.create_dir(path)
        for chunks in _tokenize_into_file_chunks(tokenizer, end_id, file_ids, batches):
            doc_ids, lengths, ids = zip(*chunks)
            name = f"{uuid.uuid4().hex}.s8b"
            doc_ids = pa.concat_arrays(doc_ids)
            ids = np.concatenate(ids)
            with fs.open_output_stream(f"{path}/{name}") as sink:
                write_token_file(sink, doc_ids, np.concatenate(lengths), ids, block_ids)
                entry = {
                    "file": name,
                    "documents": len(doc_ids),
                    "n_tokens": len(ids),
                    "bytes": sink.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry])

    # The last sort key lets range partitioning split a large group of identical rows.
    df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "spark_partition_id() AS split",
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "split"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = stage(
        map_arrow_partitions(sorted_df, write_partition, _FILES_SCHEMA).selectExpr(
            "*", "monotonically_increasing_id() AS file_no"
        )
    )
    write_table(
        with_sum_before(files, ["file_no"], "n_tokens", "start"), f"{folder}/index"
    )
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``documents``, ``n_tokens``, ``bytes`` and the global token offset ``start`` per ``file``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_documents(folder: str, batches: Batches) -> Batches:
    fs, path = resolve_filesystem(f"{folder}/tokens")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            token_file = TokenFile(source)
            doc_ids, doc_offsets = token_file.documents()
            for start, stop in pairwise(
                [
                    *np.flatnonzero(change_mask(doc_offsets[:-1] // _IDS_PER_READ)),
                    len(doc_ids),
                ]
            ):
                offsets = doc_offsets[start : stop + 1]
                ids = to_binary_array(
                    token_file.ids(int(offsets[0]), int(offsets[-1])),
                    offsets - offsets[0],
                ).cast(pa.binary())
                columns = [
                    doc_ids[start:stop],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files in ``folder`` as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` holds little-endian 32-bit token ids, including the end token.
    """
    files = spread(read_index(spark, folder).select("file", "start"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return files.mapInArrow(partial(_read_documents, folder), schema)
