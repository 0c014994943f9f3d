"""Test the serving jobs against a brute-force reference network, including reruns and failure recovery."""

import json
from collections import defaultdict
from functools import partial

import pyarrow as pa
import pytest

from gustline.config import RecordType, Windows
from gustline.plans import forecasting, operation, series_sql, service
from gustline.plans.terms_sql import (
    CURRENT_FORECASTS,
    CURRENT_SERIES,
    LATEST_ORIGIN,
    MEASURES,
    ORIGINS,
    forward_backward_fill,
    format_per_measure,
    floor_time,
    look_backs,
)
from gustline.sources.stores import Store, open_series_store
from tests import brute_force, fleet
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.fleet import at


def _to_forecast_arrays(rows: list[dict], *key_columns: str) -> list[dict]:
    forecasts_by_key = defaultdict(list)
    for row in rows:
        forecasts_by_key[tuple(row[name] for name in key_columns)].append(row["patv"])
    return [
        {**dict(zip(key_columns, key)), "forecast": forecast}
        for key, forecast in forecasts_by_key.items()
    ]


def _inject_write_failure(monkeypatch, should_fail):
    """Patch ``Store.write_runs`` to raise after writing whenever ``should_fail(store)`` is true."""
    original_write_runs = Store.write_runs

    def write_then_fail(store, *args, **kwargs):
        original_write_runs(store, *args, **kwargs)
        if should_fail(store):
            raise OSError("the store went away")

    monkeypatch.setattr(Store, "write_runs", write_then_fail)


def test_forecast_cycle_uses_active_model_and_is_idempotent(spark, data_dir, tmp_path):
    reference = brute_force.folder(data_dir)
    forecasting.forecast_cycle(spark, data_dir, tmp_path)
    assert_tables_equal(
        forecasting.forecast_cycle(spark, data_dir, tmp_path),
        reference.forecasts(look_backs(LATEST_ORIGIN)),
    )
    stored_df = (
        open_series_store(spark, f"{tmp_path}/series")
        .log()
        .select("turb_id", "ts", *MEASURES)
    )
    assert_tables_equal(stored_df, reference.rows(series_sql.LATEST_LOOK_BACK))


@pytest.fixture
def worked_case(tmp_path):
    """Return a cycle runner for four turbines with edges 1-2 and 2-3, using a model that can be verified by hand."""
    coordinates = {"1": (0.0, 0.0), "2": (3.0, 4.0), "3": (6.0, 8.0), "4": (30.0, 40.0)}
    weights = (
        [[1.0, 0.0]],
        [0.0],
        [[0.0, 0.5, 0.5]],
        [0.0],
        [[2.0]],
        [1.0],
        [[1.0], [10.0]],
        [-2.0, 0.0],
    )
    readings = [
        (turb_id, minute, 10.0 * int(turb_id) + offset)
        for turb_id in coordinates
        for minute, offset in ((1, -5), (6, 5))
    ]
    data_dir = fleet.write_tables(
        tmp_path / "in",
        turbine_sites=[(turb_id, 1, *xy) for turb_id, xy in coordinates.items()]
        + [("9", 2, 0.0, 0.0)],
        raw_points=[
            (i, at(0), "meter", turb_id, at(minute), "kw", kw)
            for i, (turb_id, minute, kw) in enumerate(readings)
        ],
        model_checkpoints=[(1, at(0), 1, 1, *weights)],
    )
    record_type = RecordType("meter", ("kw", "kvar"), ("kw", "kvar"), slot_seconds=300)
    config = service.ServiceConfig(record_type, Windows(inputs=3, outputs=1))
    return lambda spark: forecasting.forecast_cycle(
        spark, data_dir, tmp_path, target=at(17), config=config
    )


def test_two_target_cycle_succeeds_after_two_stage_failures(
    spark, worked_case, monkeypatch, tmp_path
):
    failures = iter([True, True])
    _inject_write_failure(monkeypatch, lambda store: next(failures, False))
    assert collect_sorted_rows(
        worked_case(spark), "turb_id", "ts", "round(kw, 6)", "round(kvar, 5)"
    ) == [
        ("1", at(15), 11.481058, 134.81058),
        ("2", at(15), 23.962116, 259.62116),
        ("3", at(15), 11.481058, 134.81058),
        ("4", at(15), -1.0, 10.0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/skipped_farms")) == [
        (2, "too_few_turbines")
    ]


def test_cycle_fails_after_three_stage_failures(spark, worked_case, monkeypatch):
    attempts = []
    _inject_write_failure(monkeypatch, lambda store: attempts.append(store) or True)
    with pytest.raises(OSError, match="went away"):
        worked_case(spark)
    assert len(attempts) == 3


def test_predict_from_store_matches_reference(spark, data_dir, tmp_path):
    reference = brute_force.folder(data_dir)
    filled_sql = f"""(SELECT max(pos) OVER () AS origin, turb_id, pos AS ts, {format_per_measure(forward_backward_fill("w.{m}", "turb_id") + " AS {m}")}
                  FROM (SELECT *, bucket_end AS pos FROM ({series_sql.SERIES_WINDOW})) w)"""
    forecasts = reference.forecasts(filled_sql)
    assert_tables_equal(
        forecasting.predict_from_store(spark, data_dir, tmp_path), forecasts
    )
    farm_ids = {row["farm_id"] for row in reference.rows("FROM turbine_sites")}
    skipped_farms = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/skipped_farms"), "farm_id"
    )
    assert skipped_farms == [
        (farm_id,)
        for farm_id in sorted(farm_ids - {row["farm_id"] for row in forecasts})
    ]


def test_forecast_latest_window_matches_reference(spark, data_dir):
    reference = brute_force.folder(data_dir)
    measures_sql = ", ".join(
        f"feat[ts][{index}] AS {name}" for index, name in enumerate(MEASURES, 1)
    )
    windows_sql = f"(SELECT now() AS origin, turb_id, ts, {measures_sql} FROM ({series_sql.LATEST_FEATURES}), range(1, 145) r(ts))"
    forecasts = _to_forecast_arrays(
        reference.forecasts(windows_sql, reference.models[-1]),
        "farm_id",
        "turb_id",
        "model_id",
    )
    assert_tables_equal(forecasting.forecast_latest_window(spark, data_dir), forecasts)


def _expected_store_rows(data_dir: str) -> list[dict]:
    reference = brute_force.folder(data_dir)
    writes = reference.rows(f"SELECT *, NULL AS model_id FROM {CURRENT_FORECASTS}")
    writes += reference.forecasts(look_backs(ORIGINS))
    latest_by_key = {(row["turb_id"], row["ts"].timestamp()): row for row in writes}
    return brute_force.pick(
        list(latest_by_key.values()), "turb_id", "ts", "patv", "issued_at", "model_id"
    )


def test_pending_cycles_are_merged_into_store(spark, data_dir):
    assert_tables_equal(
        forecasting.run_pending_cycles(spark, data_dir), _expected_store_rows(data_dir)
    )


def test_pending_cycles_resume_from_unfinished_origins(
    spark, made_up_dir, tmp_path, monkeypatch
):
    original_run_cycles = service.ForecastService.run_cycles
    attempted_batches = []

    def fail_on_second_call(self, points, origins):
        attempted_batches.append(origins)
        if len(attempted_batches) == 2:
            raise InterruptedError
        original_run_cycles(self, points, origins)

    monkeypatch.setattr(service, "ORIGINS_PER_SCAN", 2)
    monkeypatch.setattr(service.ForecastService, "run_cycles", fail_on_second_call)
    with pytest.raises(InterruptedError):
        forecasting.run_pending_cycles(spark, made_up_dir, tmp_path)
    assert_tables_equal(
        forecasting.run_pending_cycles(spark, made_up_dir, tmp_path),
        _expected_store_rows(made_up_dir),
    )
    assert len(attempted_batches) == 3 and attempted_batches[1] == attempted_batches[2]


def test_replay_is_point_in_time_correct(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        forecasting, "FarmGraph", partial(forecasting.FarmGraph, tile_size=2)
    )
    reference = brute_force.folder(data_dir)
    origins_sql = f"""(SELECT DISTINCT {floor_time("written_at")} + INTERVAL 10 MINUTE AS origin FROM raw_points
                   WHERE origin > '{reference.models[0]["saved_at"]}')"""
    forecasts = reference.forecasts(look_backs(origins_sql, as_known=True))
    replayed_df = forecasting.replay_all_origins(spark, data_dir)
    assert_tables_equal(
        replayed_df, _to_forecast_arrays(forecasts, "turb_id", "issued_at", "model_id")
    )


_LAST_RECEIPT_ORIGIN_SQL = (
    f"(SELECT {floor_time('max(received_at)')} AS origin FROM reading_messages)"
)


def _final_lookback_sql(reference: brute_force.ReferenceResults) -> str:
    reference.db.register(
        "merged_points", pa.Table.from_pylist(reference.merged_points)
    )
    points_sql = f"(SELECT *, 0 AS seq FROM merged_points WHERE measurement = 'turb_ts' AND field_name IN {MEASURES})"
    return look_backs(_LAST_RECEIPT_ORIGIN_SQL, writes=points_sql)


def _stored_inputs_sql(origin_sql: str, *lookback_queries: str) -> str:
    """Build SQL for the bucket means before the origin, after upserting the given lookbacks into the series log."""
    layer_queries = [
        f"SELECT *, {layer} AS layer FROM {query}"
        for layer, query in enumerate([CURRENT_SERIES, *lookback_queries])
    ]
    store_sql = f"FROM ({' UNION ALL BY NAME '.join(layer_queries)}) QUALIFY layer = max(layer) OVER (PARTITION BY turb_id, ts)"
    return f"""(SELECT {origin_sql} AS origin, turb_id, {floor_time("s.ts")} AS ts, {format_per_measure("avg({m}) AS {m}")} FROM ({store_sql}) s
                WHERE s.ts >= {origin_sql} - INTERVAL 24 HOUR AND s.ts < {origin_sql} GROUP BY 2, 3)"""


def test_chained_jobs_query_current_store_state_and_recover_from_failure(
    spark, data_dir, tmp_path, monkeypatch
):
    reference = brute_force.folder(data_dir)
    initial_lookback_sql = look_backs(LATEST_ORIGIN)
    final_lookback_sql = _final_lookback_sql(reference)
    range_filter = f"ts >= {LATEST_ORIGIN} - INTERVAL 24 HOUR AND ts < {_LAST_RECEIPT_ORIGIN_SQL} + INTERVAL 2 HOUR"
    writes, expected_rows = (
        reference.rows(
            f"SELECT *, NULL AS model_id FROM {CURRENT_FORECASTS} WHERE {range_filter}"
        ),
        [],
    )
    final_input_queries = [
        _stored_inputs_sql(origin_sql, initial_lookback_sql, final_lookback_sql)
        for origin_sql in (LATEST_ORIGIN, _LAST_RECEIPT_ORIGIN_SQL)
    ]
    for query_no, input_queries in enumerate(
        [
            [_stored_inputs_sql(LATEST_ORIGIN, initial_lookback_sql)],
            final_input_queries,
        ],
        1,
    ):
        writes += [row for query in input_queries for row in reference.forecasts(query)]
        expected_rows += {
            (row["turb_id"], row["ts"].timestamp()): row | {"query_no": query_no}
            for row in writes
        }.values()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(operation, "upsert_raw_store", lambda *args, **kwargs: 1 / 0)
        operation.chain_jobs_over_stores(spark, data_dir, tmp_path)
    result_df = operation.chain_jobs_over_stores(spark, data_dir, tmp_path)
    assert_tables_equal(
        result_df,
        brute_force.pick(
            expected_rows, "query_no", "turb_id", "ts", "issued_at", "model_id", "patv"
        ),
    )


def test_end_to_end_service_matches_reference_after_restart(
    spark, data_dir, tmp_path, monkeypatch
):
    reference = brute_force.folder(data_dir)
    lookback_sql = _final_lookback_sql(reference)
    expected_rows = [
        row | {"time_text": row["ts"].strftime("%Y-%m-%dT%H:%M:%S")}
        for row in reference.forecasts(lookback_sql)
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        _inject_write_failure(patch, lambda store: store.path.endswith("series"))
        forecasting.serve_end_to_end(spark, data_dir, tmp_path)
    result_df = forecasting.serve_end_to_end(spark, data_dir, tmp_path)
    assert_tables_equal(
        result_df,
        brute_force.pick(expected_rows, "farm_id", "turb_id", "time_text", "patv"),
    )
    records = [
        json.loads(line)
        for path in tmp_path.glob("answers_json/*.json")
        for line in path.open()
    ]
    assert sorted(tuple(record.values()) for record in records) == collect_sorted_rows(
        result_df
    )
