"""Tests for store write attempts, run precedence, maintenance, and jobs that share data only through stores."""

from datetime import date

import pytest

from gustline.config import RecordType, Windows
from gustline.plans import answers, forecasting, ingest, operation, series
from gustline.plans.service import WRITE_LOGS, ServiceConfig
from gustline.sources import stores
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace
from tests import fleet
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.fleet import NAN, at, make_message, epoch_seconds_at


def _make_forecast_run(spark, origin_minute: int, kw: float, *minutes: int):
    rows = [
        ("1", at(minute), kw, epoch_seconds_at(origin_minute)) for minute in minutes
    ]
    df = spark.createDataFrame(
        rows, "turb_id string, ts timestamp, patv double, origin bigint"
    )
    return df, {epoch_seconds_at(origin_minute): f"o{origin_minute}"}


@pytest.fixture
def store(spark, tmp_path):
    return stores.open_forecast_store(spark, f"{tmp_path}/a store")


def test_reads_only_latest_committed_attempt_of_batch(spark, store, monkeypatch):
    store.write_runs(*_make_forecast_run(spark, 0, 1.0, 0, 1_440))
    with monkeypatch.context() as patch:
        patch.setattr(stores, "commit", lambda *args: None)
        store.write_runs(*_make_forecast_run(spark, 0, 2.0, 0))
    assert collect_sorted_rows(store.log(), "patv") == [(1,), (1,)]
    store.write_runs(*_make_forecast_run(spark, 0, 3.0, 0))
    assert collect_sorted_rows(store.log(), "patv") == [(3,)]
    store.write_runs(*_make_forecast_run(spark, 0, 4.0))
    assert store.log().isEmpty()


def test_later_origin_takes_precedence_unless_overruled(spark, store):
    results = []
    for origin, kw, overrule in [
        (20, 1.0, False),
        (10, 2.0, False),
        (0, 3.0, True),
        (20, 4.0, False),
    ]:
        store.write_runs(*_make_forecast_run(spark, origin, kw, 30), overrule=overrule)
        results += collect_sorted_rows(store.current(), "patv")
    store.compact()
    store.write_runs(*_make_forecast_run(spark, 20, 5.0, 30))
    assert results + collect_sorted_rows(store.current(), "patv") == [
        (1,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_initialization_is_idempotent_and_range_reads_prune_partitions(
    spark, made_up_dir, tmp_path
):
    raw = stores.open_raw_store(spark, f"{tmp_path}/raw")
    log_df = read_table(spark, made_up_dir, "raw_points")
    raw.take_over(log_df)
    files_before = set(tmp_path.rglob("*"))
    stores.open_raw_store(spark, raw.path).take_over(log_df)
    assert set(tmp_path.rglob("*")) == files_before
    assert {
        path.split("/")[-3]
        for path in raw.between(
            epoch_seconds_at(0), epoch_seconds_at(1_440)
        ).inputFiles()
    } == {"date=2025-03-09"}
    assert raw.between(-(2**33), 2**33).count() == log_df.count()


def test_maintenance_reports_remaining_rows_per_date(spark, tmp_path):
    def make_measures(wspd, patv):
        return (wspd, *[None] * 8, patv)

    points = [
        ("1", 0, 1.0),
        ("1", 0, -2.0),
        ("1", 0, NAN),
        ("2", 5, 4.0),
        ("1", 1_440, NAN),
    ]
    input_dir = fleet.write_tables(
        tmp_path / "in",
        raw_points=[
            (seq, at(0), "mast_ts", name, at(minute), "x", val)
            for seq, (name, minute, val) in enumerate(points)
        ],
        series_log=[
            (1, "1", at(0), *make_measures(3.0, 5.0)),
            (2, "1", at(0), *make_measures(NAN, 7.0)),
            (3, "2", at(0), *make_measures(None, NAN)),
        ],
        forecast_log=[(2, at(0), "1", at(10), 8.0), (1, at(10), "1", at(10), 9.0)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            operation.maintain_stores(spark, input_dir, tmp_path)
        ) == [
            ("forecast", date(2025, 3, 9), 2, 1, 1, 1, 8),
            ("raw", date(2025, 3, 9), 4, 2, 2, 2, 6),
            ("raw", date(2025, 3, 10), 1, 0, 0, 0, 0),
            ("series", date(2025, 3, 9), 3, 2, 2, 2, 10),
        ]
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 2


def test_maintenance_preserves_current_rows_and_keeps_files_during_grace_period(
    spark, made_up_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    config = ServiceConfig()
    forecasting.run_pending_cycles(spark, made_up_dir, tmp_path)
    live_stores = operation.initialize_stores(workspace, made_up_dir, config)
    snapshots = {name: live_stores[name].current().toArrow() for name in WRITE_LOGS}
    files_before = set(tmp_path.rglob("*"))
    operation.maintain_stores(spark, made_up_dir, tmp_path)
    for name, snapshot in snapshots.items():
        assert_tables_equal(
            live_stores[name].log().select(*snapshot.column_names), snapshot
        )
    assert files_before < set(tmp_path.rglob("*"))
    assert all(store.contents().retired for store in live_stores.values())


def test_separate_jobs_share_data_through_stores(spark, tmp_path):
    """Turbine 2's only neighbor is the co-located turbine 1, so its forecast equals turbine 1's last input."""
    tables = {
        "turbine_sites": [("1", 1, 0.0, 0.0), ("2", 1, 0.0, 0.0), ("3", 1, 9.0, 0.0)],
        "model_checkpoints": [
            (
                1,
                at(0),
                1,
                1,
                [[1.0]],
                [0.0],
                [[0.0, 1.0]],
                [0.0],
                [[2.0]],
                [0.0],
                [[1.0]],
                [0.0],
            )
        ],
    }
    store_dirs = {
        f"{name}_dir": f"{tmp_path}/{name}" for name in (*WRITE_LOGS, "graph")
    }
    config = ServiceConfig(
        RecordType("turb_ts", ("patv",), ("patv",)),
        Windows(inputs=2, outputs=1),
        **store_dirs,
    )

    def ingest_message(message_id: int, kw: int) -> str:
        body = make_message(
            turb_id='"1"', timestamp=str(epoch_seconds_at(15)), patv=str(kw)
        )
        input_dir = fleet.write_tables(
            tmp_path / str(kw), reading_messages=[(message_id, at(20), body)], **tables
        )
        ingest.ingest_readings(spark, input_dir, config=config)
        return input_dir

    def query_forecasts() -> list[tuple]:
        return collect_sorted_rows(
            answers.query_forecast_range(
                spark, input_dir, start=at(0), stop=at(99), config=config
            ),
            "turb_id",
            "patv",
        )

    input_dir = ingest_message(1, 40)
    forecasting.forecast_cycle(spark, input_dir, target=at(30), config=config)
    assert query_forecasts() == [("1", 0), ("2", 40), ("3", 0)]
    assert (
        collect_sorted_rows(
            series.scan_series_window(spark, input_dir, config=config), "patv"
        )
        == [(0,)] * 4 + [(40,)] * 2
    )

    input_dir = ingest_message(2, 70)
    series.upsert_series_store(spark, input_dir, target=at(30), config=config)
    assert query_forecasts()[1] == ("2", 40)
    forecasting.predict_from_store(spark, input_dir, target=at(34), config=config)
    assert query_forecasts() == [("1", 0), ("2", 70), ("3", 0)]
    assert len(list(tmp_path.glob("graph/*/*/_SUCCESS"))) == 1

    tables["turbine_sites"].append(("unheard", 1, 5.0, 5.0))
    input_dir = fleet.write_tables(tmp_path / "grown", **tables)
    assert (
        forecasting.predict_from_store(
            spark, input_dir, target=at(30), config=config
        ).collect()
        == query_forecasts()
        == []
    )
