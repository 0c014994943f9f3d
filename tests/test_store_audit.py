"""Tests for the store folder audit, checked against a filesystem listing."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from gustline.config import Upkeep
from gustline.operators.quality import DataQualityError
from gustline.plans import operation
from gustline.plans.service import ServiceConfig
from gustline.sources import store_audit
from gustline.sources.store_audit import build_folder_report
from gustline.sources.stores import Store, open_forecast_store
from gustline.sources.tables import read_table
from tests.compare import collect_sorted_rows


@pytest.fixture
def store(spark, made_up_dir, tmp_path) -> Store:
    """Return a forecast store, copied so it is treated as written by an earlier process."""
    source_store = open_forecast_store(spark, f"{tmp_path}/first")
    source_store.take_over(read_table(spark, made_up_dir, "forecast_log"))
    return open_forecast_store(
        spark, shutil.copytree(source_store.path, f"{tmp_path}/a copy")
    )


def _get_folder_states(store: Store, **kwargs) -> set[str]:
    return {
        state
        for (state,) in collect_sorted_rows(
            build_folder_report(store, **kwargs), "state"
        )
    }


def _bytes_by_folder(store: Store) -> Counter:
    sizes = Counter()
    for file in Path(store.path).rglob("*.parquet"):
        sizes[str(file.parent)] += file.stat().st_size
    return sizes


def test_deleting_removable_folders_frees_space_and_preserves_current_rows(store):
    rows_before = collect_sorted_rows(store.current(), "seq")
    size_before = _bytes_by_folder(store).total()
    store.compact()
    assert _get_folder_states(store, lease_seconds=0) == {"live", "retired"}
    expired = store.expire(grace_seconds=0)
    report = build_folder_report(store).collect()
    assert {row.folder: row.bytes for row in report} == _bytes_by_folder(store)
    assert sorted((row.folder, row.state) for row in report if row.removable) == [
        (path, "expired") for path in expired
    ]
    for path in expired:
        shutil.rmtree(path)
    assert _get_folder_states(store) == {"live"}
    assert (
        collect_sorted_rows(store.current(), "seq") == rows_before
        and _bytes_by_folder(store).total() < size_before
    )


def test_uncommitted_writes_are_removable_only_after_lease_expires(store, monkeypatch):
    monkeypatch.setattr(Store, "_swap", lambda *args: None)
    store.write(store.last_day(), "stopped")
    # Simulate temporary task files left by a process that was killed mid-write.
    for task in ("task_1", "_temporary/attempt_2"):
        partition_dir = Path(
            store.path,
            "attempt=0/_temporary/0",
            task,
            "batch=killed/date=2025-03-10/hour=all",
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert _get_folder_states(store) == {"live", "unfinished"}
    killed, stopped = (
        build_folder_report(store, lease_seconds=0)
        .where("removable")
        .orderBy("folder")
        .collect()
    )
    assert (killed.folder, killed.files, killed.bytes) == (
        f"{store.path}/attempt=0/_temporary",
        2,
        8,
    )
    assert (
        "/batch=stopped/" in stopped.folder
        and killed.state == stopped.state == "abandoned"
    )


def test_compaction_during_listing_reports_no_missing_or_removable_folders(
    store, monkeypatch
):
    original_on_disk = store_audit._on_disk

    def list_then_compact(*args):
        listing = original_on_disk(*args)
        store.compact()
        return listing

    monkeypatch.setattr(store_audit, "_on_disk", list_then_compact)
    assert _get_folder_states(store, lease_seconds=0) == {"retired"}


def test_strict_audit_fails_when_live_folder_is_missing(
    spark, store, made_up_dir, tmp_path
):
    config = ServiceConfig(
        forecast_dir=store.path, raw_dir=f"{tmp_path}/not yet written"
    )
    deleted_folder = (
        operation.audit_stores(spark, made_up_dir, strict=True, config=config)
        .first()
        .folder
    )
    shutil.rmtree(deleted_folder)
    missing_df = operation.audit_stores(spark, made_up_dir, config=config).where(
        "state = 'missing'"
    )
    assert collect_sorted_rows(missing_df, "store", "folder", "bytes") == [
        ("forecast", deleted_folder, 0)
    ]
    with pytest.raises(DataQualityError, match="lost"):
        operation.audit_stores(spark, made_up_dir, strict=True, config=config)


def test_maintenance_retries_after_conflict_with_concurrent_stream(
    spark, store, made_up_dir, monkeypatch
):
    original_attempt = Store._attempt
    count_before = store.log().count()

    def attempt_with_conflict(self, *args, **kwargs):
        if self.path == store.path:
            store.hold("a stream that has just started", 2**32)
        return original_attempt(self, *args, **kwargs)

    monkeypatch.setattr(Store, "_attempt", attempt_with_conflict)
    config = ServiceConfig(forecast_dir=store.path)
    operation.maintain_stores(
        spark, made_up_dir, upkeep=Upkeep(grace_seconds=0), config=config
    )
    assert store.log().count() == store.current().count() < count_before
