"""Random access to arbitrary spans of token ids, such as training sequences, in a corpus of token files.

The ids of all files form one stream, which is divided into fixed-size *range bins* (the ``stretch`` column). Spans are
equi-joined to files on the bin, which splits each span into one *slice* per file and bin. Slices are range-partitioned,
so a heavily read file is spread across tasks. A task decodes adjacent slices together, reading only the blocks in
their combined range. Ids are shuffled only for spans with multiple slices.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline.llm.coded_tokens import TokenFile, read_index
from gustline.llm.frames import Batches, stage
from gustline.runtime import aggregate, ddl_to_arrow_schema, spread
from gustline.sources.files import resolve_filesystem

IDS_PER_RANGE_BIN = 1 << 17

#: Longer spans raise an error, because a span's ids are stored in a single binary value.
MAX_SPAN_IDS = 1 << 26

_SLICES_PER_READ = 64
_SPAN_KEY = ["start", "length"]
_DECODED_SLICE_SCHEMA = "start bigint, length bigint, place bigint, ids binary"


def count_ids(spark: SparkSession, folder: str) -> int:
    """Return the total number of ids in the token files in ``folder``."""
    return read_index(spark, folder).selectExpr("coalesce(sum(n_tokens), 0)").first()[0]


def _explode_range_bins(
    df: DataFrame, start_col: str, stop_col: str, bin_size: int
) -> DataFrame:
    bins_expr = f"sequence({start_col} div {bin_size}, ({stop_col} - 1) div {bin_size})"
    return df.selectExpr("*", f"explode({bins_expr}) AS stretch")


def _split_spans_into_slices(spans: DataFrame, folder: str, bin_size: int) -> DataFrame:
    """Return each slice's stream offset (``place``), range in its ``file``, and whether it is the ``whole`` span."""
    spark = spans.sparkSession
    total = count_ids(spark, folder)
    requests = spans.selectExpr(*[f"bigint({name}) AS {name}" for name in _SPAN_KEY])
    requests = requests.where(
        f"start >= 0 AND start < {total} AND length > 0"
    ).distinct()
    size = f"least(length, {total} - start)"
    error_expr = f"raise_error('a span has more than {MAX_SPAN_IDS} ids')"
    requests = requests.selectExpr(
        "*", f"start + if({size} > {MAX_SPAN_IDS}, {error_expr}, {size}) AS stop"
    )
    files = read_index(spark, folder).selectExpr(
        "file", "start AS file_start", "start + n_tokens AS file_stop"
    )
    files = _explode_range_bins(
        spread(files, "file"), "file_start", "file_stop", bin_size
    )
    slices = (
        _explode_range_bins(requests, "start", "stop", bin_size)
        .join(files.hint("merge"), "stretch")
        .selectExpr(
            *_SPAN_KEY,
            "file",
            "stretch",
            f"greatest(start, file_start, stretch * {bin_size}) AS place",
            "place - file_start AS low",
            f"least(stop, file_stop, (stretch + 1) * {bin_size}) - file_start AS high",
            "high - low = stop - start AS whole",
        )
    )
    return stage(slices.where("low < high"))


def _decode_slices(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    filesystem, path = resolve_filesystem(f"{folder}/tokens")
    for name, file_slices in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with filesystem.open_input_file(f"{path}/{name}") as source:
            token_file = TokenFile(source)
            for _, bin_slices in groupby(file_slices, itemgetter("stretch")):
                for slices in batched(bin_slices, _SLICES_PER_READ):
                    ids = token_file.ids(
                        offset := slices[0]["low"], max(row["high"] for row in slices)
                    )
                    rows = [
                        row
                        | {
                            "ids": ids[
                                row["low"] - offset : row["high"] - offset
                            ].tobytes()
                        }
                        for row in slices
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_slices(slices: DataFrame, folder: str) -> DataFrame:
    # Slices are small until decoded, so set the partition count explicitly to prevent AQE from coalescing them.
    num_partitions = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = slices.repartitionByRange(
        num_partitions, "place", *_SPAN_KEY
    ).sortWithinPartitions("place")
    return ordered.mapInArrow(
        partial(_decode_slices, folder, ddl_to_arrow_schema(_DECODED_SLICE_SCHEMA)),
        _DECODED_SLICE_SCHEMA,
    )


def read_spans(
    spans: DataFrame, folder: str, bin_size: int = IDS_PER_RANGE_BIN
) -> DataFrame:
    """Read each distinct span from the token files in ``folder``, returning ``start``, ``length`` and ``ids``.

    ``ids`` holds ``length`` little-endian 32-bit ids from stream offset ``start``, crossing document and file
    boundaries and truncated at the end of the stream. Spans may overlap, and duplicates produce one row. Spans that
    contain a null, are empty or start outside the stream are dropped. Other columns are ignored.
    """
    slices = _split_spans_into_slices(spans, folder, bin_size)
    ids_expr = "aggregate(sort_array(collect_list(struct(place, ids))).ids, X'', (run, more) -> concat(run, more)) AS ids"
    merged_spans = aggregate(
        _read_slices(slices.where("NOT whole"), folder), _SPAN_KEY, ids_expr
    )
    return (
        _read_slices(slices.where("whole"), folder)
        .drop("place")
        .unionByName(merged_spans)
    )


def read_sequences(
    spark: SparkSession, folder: str, length: int, overlap: int = 0
) -> DataFrame:
    """Read the whole stream as sequences (``sequence_no``, ``start``, ``ids``) of ``length``; the last may be shorter.

    Each sequence starts with the last ``overlap`` ids of the previous one. An overlap of 1 makes every id but the
    first a next-token label exactly once. An empty corpus yields no sequences.
    """
    if not 0 <= overlap < length:
        raise ValueError("the overlap must be at least 0 and less than the length")
    total = count_ids(spark, folder)
    stride = length - overlap
    starts = spark.range(0, min(max(total - overlap, 1), total), stride)
    spans = read_spans(starts.selectExpr("id AS start", f"{length} AS length"), folder)
    return spans.selectExpr(f"start div {stride} AS sequence_no", "start", "ids")
