"""Spark utilities for the corpus operators: row keys, bounded Arrow batches, staging tables and prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.operators import prefix_sums
from gustline.runtime import aggregate, ddl_to_arrow_schema, quoted
from gustline.sources.workspace import new_stage_path

type Batches = Iterable[pa.RecordBatch]

#: Maximum number of bytes a task processes at a time, unless a single row is larger.
BATCH_BYTES = 2 << 20

#: Bloom filter size in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` to a new Parquet table tuned for large values, with shuffle file cleanup enabled."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.options(**_STAGE_OPTIONS).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a new staging table in shared storage and read it back.

    The table survives executor loss. Staging an aggregate before joining it also enables Spark's skew join
    optimization, which applies only when both sides are shuffled for the join itself.
    """
    write_table(rows, path := new_stage_path(rows.sparkSession), *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


with_sum_before = partial(prefix_sums.with_sum_before, keep=stage)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scanned table if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def sample_by_hash(rows: DataFrame, row_count: int, size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest 64-bit hash ``draw``. Very rarely, slightly fewer are returned.

    A pre-filter keeps about ``2 * size`` of the ``row_count`` rows, so the final sort does not grow with the input.
    """
    fraction = min(2 * (size + 10) / max(row_count, 1), 1)
    return (
        rows.where(f"draw <= {int(fraction * 2**64) - 2**63 - 1}")
        .orderBy("draw")
        .limit(size)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible ``key`` matches in ``lookup_df`` and definite non-matches.

    The Bloom filter is a broadcast bitmap of hashed keys with at most ``BLOOM_FILTER_WORDS`` rows. Its false positive
    rate grows with the number of keys, so the possible matches still need an exact join.
    """
    word = f"pmod(shiftright(xxhash64({key}), 6), {BLOOM_FILTER_WORDS})"
    bit = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bloom_filter = F.broadcast(
        aggregate(lookup_df, [f"{word} AS sieve_word"], f"bit_or({bit}) AS sieve_bits")
    )
    might_contain = F.expr(f"{word} = sieve_word AND sieve_bits & {bit} != 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_filter_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a staged table that matches a small fraction of ``rows``, pre-filtering to reduce the shuffle."""
    return split_by_bloom_filter(rows, lookup_df, key)[0].join(lookup_df, key)


def row_key(*columns: str) -> str:
    """Return SQL for a 17-byte key that sorts by ``doc_id``, nulls last, and breaks ties by a hash of ``columns``."""
    sign = "CASE WHEN doc_id < 0 THEN '00' WHEN doc_id >= 0 THEN '01' ELSE '02' END"
    digest = f"xxhash64({', '.join(f'string({column}), isnull({column})' for column in columns)})"
    hex_parts = [
        f"lpad(hex({expr}), 16, '0')"
        for expr in ("coalesce(bigint(doc_id), 0)", digest)
    ]
    return f"unhex(concat({sign}, {', '.join(hex_parts)}))"


def doc_id_from_key(key: str) -> str:
    """Return SQL that extracts the ``doc_id`` from a row key."""
    return (
        f"if({key} < X'02', bigint(conv(hex(substring({key}, 2, 8)), 16, -10)), NULL)"
    )


def nest_doc_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select a row ``key``, ``text`` and ``columns`` cast to strings, and a ``doc`` struct of all but ``text``.

    Nesting prevents name collisions between the caller's columns and an operator's intermediate columns.
    """
    nested_cols = [
        F.col(quoted(name)) for name in docs.columns if name.lower() != "text"
    ]
    string_cols = [F.expr(f"string({name}) AS {name}") for name in ("text", *columns)]
    return docs.select(
        F.expr(f"{row_key('text', *columns)} AS key"),
        *string_cols,
        F.struct(*nested_cols).alias("doc"),
    )


def unnest_doc_columns(
    rows: DataFrame, docs: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the columns of ``docs`` from nested ``rows`` and append ``result_cols``, replacing same-named columns."""
    names = [name for name in docs.columns if name.lower() not in result_cols]
    doc_cols = [
        "text" if name.lower() == "text" else rows["doc"][name].alias(name)
        for name in names
    ]
    return rows.select(*doc_cols, *result_cols)


def bounded(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``BATCH_BYTES`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            yield from bounded([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
        elif len(batch):
            yield batch


def one_by_one(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def whole_groups(key: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield small batches without splitting any group. The input must be sorted by the numeric column ``key``."""
    pending = []
    for batch in bounded(batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending, batch = [], batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _to_arrow_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _apply_to_batches(
    work: Callable,
    schema: pa.Schema,
    carry: Sequence[str],
    cut: Callable,
    batches: Batches,
) -> Batches:
    for batch in cut(batches):
        columns = work(batch)
        passthrough_cols = [
            batch[name].take(columns["row"]) if "row" in columns else batch[name]
            for name in carry
        ]
        result_cols = [
            _to_arrow_array(columns[field.name], field.type) for field in schema
        ]
        yield pa.record_batch(
            passthrough_cols + result_cols, names=[*carry, *schema.names]
        )


def map_arrow_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with small batches.

    Sets a small Arrow batch size on the session unless one is already configured, because both the JVM and Python
    hold entire batches in off-heap memory.
    """
    conf = rows.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF,
        conf.get(_ARROW_BATCH_BYTES_CONF, None) or 3 * BATCH_BYTES // 4,
    )
    return rows.mapInArrow(work, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    *,
    carry: Sequence[str] = (),
    cut: Callable[[Batches], Batches] = bounded,
) -> DataFrame:
    """Apply ``work`` to each batch and return the passthrough columns ``carry`` followed by the ``schema`` columns.

    ``work`` returns a dict of columns by name. If its output rows are not one-to-one with the input, it must also
    return ``row``, the index of each source row in the batch. Unsigned 64-bit hashes are reinterpreted as signed.
    """
    fields = [rows.schema[name] for name in carry] + StructType.fromDDL(schema).fields
    return map_arrow_partitions(
        rows,
        partial(_apply_to_batches, work, ddl_to_arrow_schema(schema), carry, cut),
        StructType(fields),
    )


def vector_sum(
    rows: DataFrame,
    size: int,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    cut: Callable = bounded,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``measure`` returns for each batch of ``rows``.

    Partial sums are computed per partition and aggregated in Spark, so only one vector is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(measure, cut(batches)), np.zeros(size))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "part": total[total != 0]}
        )

    partial_sums = map_arrow_partitions(
        rows, sum_partition, "place bigint, part double"
    )
    sums = aggregate(partial_sums, ["place"], "sum(part) AS total").toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["total"].to_numpy(), size).astype(
        float
    )
