"""Test retention holds, the compaction horizon, expiry and stream continuity across maintenance."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gustline.config import Upkeep
from gustline.operators.forecasts import get_current_forecasts
from gustline.plans import answers, operation, series, series_sql
from gustline.plans.service import WRITE_LOGS, ServiceConfig, run_pending_origins
from gustline.plans.terms_sql import look_backs
from gustline.sources import stores
from gustline.sources.stores import HorizonError, Store
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace
from gustline.streaming import forecasts
from tests import fleet
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.fleet import at, epoch_seconds_at

IMMEDIATE_MAINTENANCE = Upkeep(compact_every=1, lateness_seconds=0, grace_seconds=0)


@pytest.fixture
def store(spark, made_up_dir, tmp_path) -> Store:
    forecast_store = stores.open_forecast_store(spark, f"{tmp_path}/forecasts")
    forecast_store.take_over(read_table(spark, made_up_dir, "forecast_log"))
    return forecast_store


def _get_forecasts_as_of(store: Store, minute: int) -> list[tuple]:
    versions_df = store.between(-(2**33), 2**33, known_at=epoch_seconds_at(minute))
    return collect_sorted_rows(
        get_current_forecasts(
            versions_df.where(f"unix_seconds(issued_at) <= {epoch_seconds_at(minute)}")
        ),
        "seq",
    )


def _total_parquet_bytes(folder: str) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))


def test_compaction_merges_versions_only_up_to_earliest_hold(store):
    snapshots = {
        minute: _get_forecasts_as_of(store, minute) for minute in (1_400, 1_420, 1_450)
    }
    row_counts = [store.log().count()]
    store.hold("fast", epoch_seconds_at(1_420))
    store.hold("slow")
    store.compact()
    assert store.log().count() == row_counts[0] and _get_forecasts_as_of(store, 0) == []
    for hold_minute, horizon in [(1_400, 1_400), (1_450, 1_420)]:
        store.hold("slow", epoch_seconds_at(hold_minute))
        store.compact()
        row_counts.append(store.log().count())
        assert all(
            _get_forecasts_as_of(store, minute) == rows
            for minute, rows in snapshots.items()
            if minute >= horizon
        )
        with pytest.raises(HorizonError):
            _get_forecasts_as_of(store, horizon - 1)
    store.compact(lease_seconds=0)
    assert (
        row_counts[0]
        > row_counts[1]
        > row_counts[2]
        > store.log().count()
        == len(snapshots[1_450])
    )
    assert _get_forecasts_as_of(store, 1_450) == snapshots[
        1_450
    ] and store.contents().horizon == epoch_seconds_at(1_450)


def test_concurrent_hold_aborts_compaction(store, monkeypatch):
    original_attempt = Store._attempt
    row_count = store.log().count()
    size_bytes = _total_parquet_bytes(store.path)
    monkeypatch.setattr(
        Store,
        "_attempt",
        lambda *args, **kwargs: store.hold("new") and original_attempt(*args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="held meanwhile"):
        store.compact()
    assert (
        store.log().count() == row_count
        and _total_parquet_bytes(store.path) == size_bytes
    )


def test_failed_write_leaves_no_orphan_files(store):
    paths_before = set(Path(store.path).rglob("*"))
    with pytest.raises(PySparkException, match="on purpose"):
        store.write(
            store.log().selectExpr(
                "turb_id", "ts", "double(raise_error('on purpose')) AS patv"
            ),
            "broken",
        )
    assert set(Path(store.path).rglob("*")) == paths_before


def test_maintenance_preview_reports_removable_rows_and_blocking_holds(
    spark, data_dir, tmp_path
):
    config = ServiceConfig(
        **{f"{name}_dir": f"{tmp_path}/{name}" for name in WRITE_LOGS}
    )
    for store in operation.initialize_stores(
        Workspace(spark), data_dir, config
    ).values():
        store.hold("fast", epoch_seconds_at(1_420))
        store.hold("slow", epoch_seconds_at(1_400))
    preview_df = operation.preview_maintenance(spark, data_dir, config=config)
    key_columns = ["store", "store_date"]
    simulated_hold_df = operation.preview_maintenance(
        spark, data_dir, hold_at=at(1_400)
    )
    assert_tables_equal(
        simulated_hold_df.fillna({"held_by": "slow"}), preview_df.toArrow()
    )
    counts_with_holds, counts_after_release = (
        collect_sorted_rows(preview_df, *key_columns, count_expr)
        for count_expr in ("versions - removable", "current_rows")
    )
    assert counts_with_holds != counts_after_release
    for holds_to_release, expected in [
        ((), counts_with_holds),
        (("slow", "fast", "unknown"), counts_after_release),
    ]:
        report_df = operation.maintain_stores(
            spark, data_dir, release=holds_to_release, config=config
        )
        assert collect_sorted_rows(report_df, *key_columns, "rows_after") == expected


def test_as_of_range_query_succeeds_only_at_or_after_horizon(spark, store, made_up_dir):
    def query_as_of(minute: int, **store_dirs):
        return answers.query_forecast_range(
            spark, made_up_dir, as_of=at(minute), config=ServiceConfig(**store_dirs)
        )

    expected = run_sql(
        made_up_dir,
        f"""SELECT turb_id, ts, arg_max(patv, seq) AS patv FROM forecast_log WHERE isfinite(patv)
            AND issued_at <= '{at(1_420)}' AND ts >= '{at(1_420)}' AND ts < '{at(1_540)}' GROUP BY ALL""",
    )
    store.hold("audit", epoch_seconds_at(1_420))
    store.compact()
    assert expected.num_rows > 0
    assert_tables_equal(query_as_of(1_420).drop("time_text"), expected)
    assert_tables_equal(
        query_as_of(1_420, forecast_dir=store.path).drop("time_text"), expected
    )
    with pytest.raises(HorizonError):
        query_as_of(1_419, forecast_dir=store.path)


def test_completed_cycle_log_stays_bounded_and_each_cycle_runs_exactly_once(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    maintenance_config = replace(IMMEDIATE_MAINTENANCE, compact_every=3)
    due_origins = []
    processed_origins = []
    for minute in [*range(10, 110, 10), 0]:
        due_origins.append(epoch_seconds_at(minute))
        run_pending_origins(
            workspace, due_origins, processed_origins.extend, maintenance_config
        )
        assert (
            processed_origins == due_origins
            and len(list(tmp_path.rglob("*.parquet")))
            <= maintenance_config.compact_every
        )


def test_retired_folders_are_retained_for_grace_period_but_excluded_from_new_reads(
    spark, store
):
    snapshot_df = store.log()
    version_count = store.log().count()
    size_bytes = _total_parquet_bytes(store.path)
    current_count = store.current().count()
    assert (
        stores.open_forecast_store(spark, store.path).tidy() == []
        and snapshot_df.count() == version_count
    )
    store.write(store.last_day().limit(1), "again")
    store.compact()
    assert store.log().count() == current_count
    assert stores.open_forecast_store(spark, store.path).expire(grace_seconds=0) == []
    assert (
        spark.read.parquet(store.path).count() == current_count
        and _total_parquet_bytes(store.path) < 0.8 * size_bytes
    )
    assert store.contents().retired == {}


def test_unmanaged_folders_are_reported_but_not_deleted(
    spark, store, made_up_dir, tmp_path
):
    copy_dir = shutil.copytree(store.path, f"{tmp_path}/copy")
    files = set(Path(copy_dir).rglob("*.parquet"))
    config = ServiceConfig(forecast_dir=copy_dir)
    operation.maintain_stores(
        spark,
        made_up_dir,
        tmp_path / "out",
        upkeep=IMMEDIATE_MAINTENANCE,
        config=config,
    )
    (listing,) = Path(copy_dir, "_expired").glob("*.txt")
    folders = sorted({str(file.parent) for file in files})
    assert listing.read_text().splitlines() == folders and all(
        file.exists() for file in files
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/retired_folders")
    ) == [("forecast", name) for name in folders]


def test_cycle_reads_own_writes_after_concurrent_maintenance(spark, store):
    forecast_df = spark.createDataFrame(
        [("1", at(1_400), 7.0, 0)],
        "turb_id string, ts timestamp, patv double, origin bigint",
    )
    store.write_runs(forecast_df, {0: "run"})
    stores.open_forecast_store(spark, store.path).tidy()
    assert collect_sorted_rows(store.batches(["run"]), "patv") == [(7,)]


def test_maintenance_preserves_series_upsert_status(spark, made_up_dir, tmp_path):
    series.upsert_series_store(spark, made_up_dir, tmp_path)
    stores.open_series_store(spark, f"{tmp_path}/series").tidy(IMMEDIATE_MAINTENANCE)
    merged_df = series.upsert_series_store(
        spark, fleet.write_tables(tmp_path / "idle"), tmp_path
    )
    assert_tables_equal(merged_df, run_sql(made_up_dir, series_sql.MERGED_SERIES_STORE))
