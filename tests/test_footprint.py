"""Test that job memory usage, shuffle volume and output size grow no faster than necessary."""

from contextlib import contextmanager

import pytest

from gustline.config import TURBINE
from gustline.model.patches import build_sample_patches
from gustline.operators import datasets
from gustline.plans import series
from gustline.sources import stores
from tests import fleet
from tests.fleet import MEASURES, at

SMALL_BATCH_BYTES = 4 << 20


@pytest.fixture
def session(spark):
    """Return a new session with one shuffle partition and no config changes from earlier jobs."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 1)
    return new_session


def _make_long_history(session) -> datasets.Datasets:
    """Build datasets for 50 two-turbine farms with 1,500 rows per turbine (12 MB in total)."""
    key_exprs = ["id % 100 div 2 AS farm_id", "string(id % 100) AS turb_id"]
    measure_exprs = [f"double(id) AS {name}" for name in MEASURES]
    history_df = session.range(150_000).selectExpr(
        *key_exprs, "1 AS file_no", "id div 100 AS slot", *measure_exprs
    )
    return datasets.build_datasets(
        history_df,
        session.range(100).selectExpr(*key_exprs, "0D AS x", "0D AS y"),
        TURBINE,
    )


def test_patches_are_sent_to_python_workers_in_small_batches(session, monkeypatch):
    def measure_batch_bytes(patches):
        return ({"bytes": [patch.row["pieces"].values.nbytes]} for patch in patches)

    monkeypatch.setattr("gustline.model.patches._task_count", lambda *args: 1)
    sizes_df = build_sample_patches(_make_long_history(session), None).map(
        measure_batch_bytes, "bytes bigint"
    )
    assert 0 < sizes_df.selectExpr("max(bytes)").first()[0] < SMALL_BATCH_BYTES


def test_strips_are_filled_in_small_batches(session, monkeypatch):
    original_fill = datasets._fill_strips
    oversized_count = session.sparkContext.accumulator(0)

    def fill_spy(measures, batches):
        return original_fill(
            measures,
            (
                oversized_count.add(int(batch.nbytes > SMALL_BATCH_BYTES)) or batch
                for batch in batches
            ),
        )

    monkeypatch.setattr(datasets, "_fill_strips", fill_spy)
    assert (
        _make_long_history(session).rows().count() == 150_000
        and not oversized_count.value
    )


@contextmanager
def _capture_shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    shuffle_counts = []

    def iter_stages_after(stage_id: int):
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while (
            stages_desc.hasNext() and (stage := stages_desc.next()).stageId() > stage_id
        ):
            yield stage

    spark_context.listenerBus().waitUntilEmpty()
    baseline_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    yield shuffle_counts
    spark_context.listenerBus().waitUntilEmpty()
    shuffle_counts += [
        stage.shuffleWriteRecords() for stage in iter_stages_after(baseline_stage_id)
    ]


def _create_points_df(spark, count: int = 1_000):
    """Create a DataFrame with one raw point per second, each with a unique key."""
    timestamp_exprs = [
        f"timestamp_seconds(id) AS {name}" for name in ("ts", "written_at")
    ]
    field_exprs = [
        "'turb_ts' AS measurement",
        "string(id % 5) AS turb_id",
        "'patv' AS field_name",
        "double(id) AS val",
    ]
    return spark.range(count).selectExpr("id AS seq", *timestamp_exprs, *field_exprs)


def test_compaction_shuffles_each_version_once(spark, tmp_path):
    store = stores.open_raw_store(spark, str(tmp_path))
    with _capture_shuffled_rows(spark) as shuffle_counts:
        store.take_over(_create_points_df(spark))
        store.compact()
    assert store.log().count() == 1_000 <= sum(shuffle_counts) < 1_100


def test_larger_store_is_deduplicated_with_more_partitions_of_bounded_size(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_TASK_VERSIONS", 100, raising=False)
    store = stores.open_raw_store(session, str(tmp_path))
    store.take_over(_create_points_df(session))
    partition_sizes = (
        store.current()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_sizes) == 1_000
        and max(row["count"] for row in partition_sizes) < 200
    )


def _write_sparse_readings(output_dir, mast_reading_count: int = 0) -> str:
    """Write tables with three cycles, three readings (one late) for one of two turbines, and optional weather mast readings."""
    reading_times = [(5, 5), (15, 15), (95, 25)]
    points = [
        (n, at(arrival), "turb_ts", "1", at(minute), "patv", n)
        for n, (arrival, minute) in enumerate(reading_times)
    ]
    return fleet.write_tables(
        output_dir,
        raw_points=points
        + [
            (3 + n, at(5), "mast_ts", str(n), at(5), "wspd", 1.0)
            for n in range(mast_reading_count)
        ],
        turbine_sites=[("1", 1, 0.0, 0.0), ("2", 1, 1.0, 0.0)],
        cycle_ticks=list(enumerate([at(50), at(60), at(70)])),
        model_checkpoints=[fleet.make_checkpoint(1, at(0))],
    )


def test_lookback_window_is_written_without_shuffling_filled_rows(spark, tmp_path):
    with _capture_shuffled_rows(spark) as shuffle_counts:
        stored_df = series.preprocess_window(spark, _write_sparse_readings(tmp_path))
    assert sum(shuffle_counts) < 144 and stored_df.count() == 2 * 144


def test_late_data_changes_are_detected_without_shuffling_either_series(
    spark, tmp_path
):
    with _capture_shuffled_rows(spark) as shuffle_counts:
        changes = series.late_data_repair(
            spark, _write_sparse_readings(tmp_path)
        ).collect()
    assert sum(shuffle_counts) < 144 and len(changes) == 2 + 3 + 4
    assert {
        (row.turb_id, row.measure, row.val_then, row.val_now) for row in changes
    } == {("1", "patv", 1, 2)}
