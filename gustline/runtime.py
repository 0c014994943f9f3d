"""Spark execution helpers: local DataFrames, parallelism, retries and concurrent actions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
NUM_SALTS = 64

#: Maximum size in bytes of an Arrow batch sent to Python workers, unless the session overrides it.
ARROW_BATCH_BYTES = 3 << 19


def aggregate(rows: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it may contain dots or spaces."""
    return f"`{name.replace('`', '``')}`"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(from_json('[]', 'array<struct<{schema}>>')) LIMIT 0"
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted weights. Keys not in ``schema`` are ignored."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema))
    ).coalesce(1)


def set_default_conf(spark: SparkSession, key: str, value: int) -> None:
    """Set a session config value unless it is already set."""
    spark.conf.set(key, spark.conf.get(key, None) or value)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size, unless already configured, and return ``rows`` unchanged.

    Python workers hold several full batches in memory, and wide rows produce huge batches by default.
    """
    set_default_conf(
        rows.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        ARROW_BATCH_BYTES,
    )
    return rows


def replicate_rows(rows: DataFrame, name: str, values: Iterable[int]) -> DataFrame:
    """Replicate ``rows`` once for each of a short list of ``values``, added as column ``name``."""
    return rows.selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(str, values))}) AS array<bigint>)) AS {name}",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small DataFrame before a fan-out, using the larger of the shuffle partition and core counts.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce these rows into a few tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def prepare_for_skew_join(agg_df: DataFrame, join_key: str) -> DataFrame:
    """Hide an aggregate's partitioning by ``join_key`` so Spark can split hot keys on the other side of a join.

    Skew join optimization applies only if both sides are shuffled, so Spark must not reuse the existing partitioning.
    """
    return agg_df.withColumn(join_key, F.greatest(join_key, join_key))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    salt_by: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner-join to a lookup table unique on ``join_key``, spreading each hot key across ``num_salts`` tasks."""
    salted_df = rows.selectExpr("*", f"pmod(hash({salt_by}), {num_salts}) AS salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small ones use the cores a large one leaves idle.

    Each action inherits the caller's job group and scratch directory.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def with_retries[T](
    name: str, stage: Callable[[], T], attempts: int = MAX_ATTEMPTS
) -> T:
    """Run an idempotent stage up to ``attempts`` times. The last failure is raised."""
    for attempt in range(1, attempts):
        try:
            return stage()
        except Exception:
            log.warning(
                "%s failed on attempt %d of %d", name, attempt, attempts, exc_info=True
            )
    return stage()
