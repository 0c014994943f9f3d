"""Working directory for a job's stores, reports and streaming checkpoints."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gustline.functions.time import utc_date
from gustline.runtime import create_empty_df
from gustline.sources.files import Folder

log = logging.getLogger(__name__)

# Staging tables are short-lived and may have large rows, so disable dictionary encoding and check page sizes from
# the first row.
_STAGE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

_stage_prefix = ContextVar("stage_prefix", default="")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return sc.getCheckpointDir()


def new_stage_path(spark: SparkSession) -> str:
    """Return a unique staging table path under the shared directory."""
    return f"{shared_folder(spark)}/{_stage_prefix.get()}stage-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's staging tables to a temporary directory that is deleted on exit.

    This also applies to actions run through ``run_concurrently``. Results needed after the block must be written
    elsewhere before it exits.
    """
    shared_dir = Folder(spark, shared_folder(spark))
    name = f"scratch-{uuid.uuid4().hex}"
    token = _stage_prefix.set(f"{name}/")
    try:
        yield
    finally:
        _stage_prefix.reset(token)
        shared_dir.remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a staging table in the shared directory and read them back, so they survive executor loss.

    Unlike ``checkpoint()``, this allows column pruning on subsequent reads.
    """
    path = new_stage_path(rows.sparkSession)
    rows.write.options(**_STAGE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A collection of named tables under one directory.

    Each job needs its own directory. Rerunning a job with the same directory resumes or overwrites its output. If
    ``folder`` is omitted, a new directory under the cluster's shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.lasting = spark, bool(folder)
        self.folder = (
            str(folder) if folder else f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"
        )
        log.info("working in %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def load(self, name: str, schema: str) -> DataFrame:
        """Read a workspace table, or return an empty DataFrame if it does not exist."""
        if not Folder(self.spark, self.folder).has(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(self, name: str, writer: DataFrameWriter) -> str:
        """Overwrite the named output using ``writer`` and return its path."""
        writer.option("partitionOverwriteMode", "static").save(
            self.path(name), mode="overwrite"
        )
        return self.path(name)

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return the path of a committed output for ``name``, calling ``write_fn(path)`` only if none exists.

        Each attempt writes to its own directory, so a failed attempt is never read and does not block a retry.
        """
        if success_markers := Folder(self.spark, self.path(name)).matching(
            "*/_SUCCESS"
        ):
            return self.path(f"{name}/{min(success_markers).partition('/')[0]}")
        write_fn(path := self.path(f"{name}/{uuid.uuid4().hex}"))
        return path

    def versions(self, name: str) -> list[str]:
        """Return the paths of a table's committed versions, oldest first. ``name`` may be a glob."""
        success_markers = Folder(self.spark, self.folder).matching(f"{name}/*/_SUCCESS")
        return [
            self.path(marker.removesuffix("/_SUCCESS"))
            for marker in sorted(success_markers)
        ]

    def add_version(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next table version and read them back. The version is visible only once committed."""
        version_numbers = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in self.versions(name)
        ]
        rows.write.parquet(
            path := self.path(
                f"{name}/{max(version_numbers, default=0) + 1:08}-{uuid.uuid4().hex}"
            )
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        path = self.write(name, rows.write.format("parquet").partitionBy(*partition_by))
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def save_by_date(
        self, name: str, rows: DataFrame, time_col: str = "ts"
    ) -> DataFrame:
        """Like ``save``, but partition by the UTC date of ``time_col``."""
        return self.save(
            name, rows.selectExpr("*", f"{utc_date(time_col)} AS date"), ["date"]
        ).drop("date")

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.parquet(self.path(name), mode="append")
