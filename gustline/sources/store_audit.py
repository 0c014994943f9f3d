"""Reconcile the files in a store's folder against its manifest.

The library only deletes files written by the current process, so a long-lived store accumulates orphaned folders:
expired ones, and uncommitted writes from interrupted processes. The audit detects both, as well as live folders whose
files are missing. It is read-only and does not scan any rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DEFAULT_MAINTENANCE
from gustline.runtime import aggregate, create_empty_df, create_local_df
from gustline.sources.files import Folder
from gustline.sources.manifest import Contents
from gustline.sources.stores import Store

FOLDER_REPORT_SCHEMA = "folder string, store_date date, state string, files bigint, bytes bigint, modified_at timestamp, removable boolean"

# Output file locations after job commit, after task commit, and while the task is running.
_ATTEMPT_GLOBS = (
    "attempt=*",
    "attempt=*/_temporary/*/task_*",
    "attempt=*/_temporary/*/_temporary/*",
)
_FOLDER_NAME_EXPR = "regexp_extract(path, '.*/(attempt=[^/]+/(?:_temporary|batch=[^/]+/date=[^/]+/hour=[^/]+))') AS name"


def _on_disk(spark: SparkSession, root: Folder) -> DataFrame:
    """Return the data file count, total size and latest modification time for each folder ``name``."""
    globs = [f"{prefix}/batch=*/date=*/hour=*" for prefix in _ATTEMPT_GLOBS]
    if paths := [f"{root.root}/{glob}" for glob in globs if root.has_any(glob)]:
        files = spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
    else:
        files = create_empty_df(
            spark, "path string, length bigint, modificationTime timestamp"
        )
    agg_exprs = [
        "count(*) AS files",
        "sum(length) AS bytes",
        "max(modificationTime) AS modified_at",
    ]
    return aggregate(files, [_FOLDER_NAME_EXPR], *agg_exprs)


def _expired(spark: SparkSession, root: Folder) -> DataFrame:
    glob = "_expired/*.txt"
    paths = (
        spark.read.text(f"{root.root}/{glob}")
        if root.has_any(glob)
        else create_empty_df(spark, "value string")
    )
    return (
        paths.toDF("path").selectExpr(_FOLDER_NAME_EXPR, "true AS expired").distinct()
    )


def _get_manifest_folders(
    spark: SparkSession, before: Contents, after: Contents
) -> DataFrame:
    """Return folders in the manifest ``before`` or ``after`` a file listing. Those live in both are ``expected``."""
    live_before, live_after = (
        {segment.folder() for segment in manifest.segments}
        for manifest in (before, after)
    )
    rows = [
        {
            "name": name,
            "live": name in live_after,
            "expected": name in live_before and name in live_after,
        }
        for name in live_before.union(live_after, before.retired, after.retired)
    ]
    return create_local_df(spark, rows, "name string, live boolean, expected boolean")


def build_folder_report(
    store: Store, lease_seconds: int = DEFAULT_MAINTENANCE.lease_seconds
) -> DataFrame:
    """Return a ``FOLDER_REPORT_SCHEMA`` row per folder that has or should have data files. ``state`` is one of:

    - ``live``: visible to readers.
    - ``missing``: live in the manifest, but has no files.
    - ``retired``: replaced, and retained until its grace period ends.
    - ``expired``: past its grace period, but not deleted because an earlier process wrote it.
    - ``unfinished``: not in the manifest, but its write may still be in progress.
    - ``abandoned``: not in the manifest, and its write has not modified a file for ``lease_seconds``.

    Expired and abandoned folders are ``removable``. Safe to run concurrently with writes and maintenance.
    """
    spark = store.spark
    root = Folder(store.spark, store.path)
    before = store.contents()
    folders = _on_disk(spark, root)
    folders = folders.join(
        _get_manifest_folders(spark, before, store.contents()), "name", "full"
    ).where("expected OR files > 0")
    last_modified_expr = (
        "max(modified_at) OVER (PARTITION BY substring_index(name, '/', 1))"
    )
    state_expr = f"""CASE WHEN files IS NULL THEN 'missing'
                     WHEN live THEN 'live'
                     WHEN NOT live THEN 'retired'
                     WHEN expired THEN 'expired'
                     WHEN {last_modified_expr} > timestamp_seconds({time.time() - lease_seconds}D) THEN 'unfinished'
                     ELSE 'abandoned' END"""
    classified_df = folders.join(_expired(spark, root), "name", "left").withColumn(
        "state", F.expr(state_expr)
    )
    return classified_df.withColumn(
        "folder", F.concat(F.lit(f"{store.path}/"), "name")
    ).selectExpr(
        "folder",
        "try_cast(regexp_extract(name, '/date=([^/]+)') AS date) AS store_date",
        "state",
        "coalesce(files, 0) AS files",
        "coalesce(bytes, 0) AS bytes",
        "modified_at",
        "state IN ('expired', 'abandoned') AS removable",
    )
