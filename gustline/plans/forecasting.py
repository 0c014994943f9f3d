"""Jobs that issue forecasts. Origins with no valid, active checkpoint are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from gustline.config import TURBINE, DEFAULT_WINDOWS, Grid
from gustline.functions.time import Time, bucket_end
from gustline.model.replay import replay_forecasts
from gustline.model.scoring import forecast_look_backs, forecast_schema
from gustline.operators.fill import fill_grid
from gustline.operators.graph import FarmGraph
from gustline.operators.origins import (
    floor_to_slot,
    get_due_origins,
    latest_origin,
    get_next_origin,
)
from gustline.operators.series import (
    get_current_series,
    compute_grid_means,
    get_latest_rows,
)
from gustline.operators.sites import get_sited_turbines
from gustline.operators.strips import pack_segments
from gustline.plans.ingest import merge_messages
from gustline.plans.service import (
    DEFAULT_SERVICE,
    ForecastService,
    ServiceConfig,
    run_pending_origins,
)
from gustline.runtime import create_empty_df, run_concurrently, union_all
from gustline.sources.checkpoints import MODELS_PER_PASS, CheckpointTable
from gustline.sources.exports import export_records
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "forecast_cycle",
    "predict_from_store",
    "forecast_latest_window",
    "run_pending_cycles",
    "replay_all_origins",
    "serve_end_to_end",
]


def forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: Time | None = None,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Resample the lookback window before ``target`` (default: the latest tick) and forecast for every farm."""
    origins = config.origins(spark, data_dir, target)
    service = ForecastService.open(spark, data_dir, out_dir, config)
    points = config.read(spark, data_dir, "raw", *config.look_back_span(origins))
    return service.issued(service.run_cycles(points, origins))


def _find_incomplete_farms(sited: DataFrame, series: DataFrame) -> DataFrame:
    """Return farms with a sited turbine missing from ``series``. The model requires every turbine in a farm."""
    missing = sited.join(series.select("turb_id").distinct(), "turb_id", "left_anti")
    return missing.selectExpr(
        "farm_id", "'turbine_without_series' AS reason"
    ).distinct()


def predict_from_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: Time | None = None,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Forecast from the stored series before ``target`` (default: the end of the series) and report skipped farms.

    The forecasts are upserted into the forecast store by turbine and timestamp, overwriting any existing values.
    """
    service = ForecastService.open(spark, data_dir, out_dir, config)
    record = config.record

    def find_origin() -> int | None:
        if target is not None:
            return floor_to_slot(target, record.slot_seconds)
        return get_next_origin(
            config.read_last_day(spark, data_dir, "series"), record.slot_seconds
        )

    origin, _ = run_concurrently(spark, find_origin, service.graph.build)
    models = service.checkpoints.in_force([] if origin is None else [origin])
    if not models:
        return service.issued([])
    grid = Grid.before(origin, record.slot_seconds, config.windows.inputs)
    log = config.read(spark, data_dir, "series", grid.start, grid.stop)
    sited = service.graph.sited
    incomplete_farms = _find_incomplete_farms(sited, log)
    means = compute_grid_means(get_current_series(log, record), record, grid)
    eligible_means = means.join(
        sited.join(incomplete_farms, "farm_id", "left_anti").select("turb_id"),
        "turb_id",
    )
    look_backs = fill_grid(
        eligible_means, ["turb_id"], record.measures, grid.slots, interpolate=False
    )
    run_concurrently(
        spark,
        lambda: service.predict(
            look_backs.selectExpr("*", f"{origin}L AS origin"), models, overrule=True
        ),
        lambda: service.report_skipped(incomplete_farms),
    )
    return service.issued([origin])


def forecast_latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest model to each turbine's latest stored rows, selected by position rather than time range.

    Farms where any turbine has too few rows are skipped. No output is written.
    """
    checkpoint = CheckpointTable.read(spark, data_dir).newest()
    columns = ["farm_id", "turb_id", "model_id", "patv AS forecast"]
    if checkpoint is None:
        return create_empty_df(spark, forecast_schema(TURBINE)).selectExpr(*columns)
    latest_rows = get_latest_rows(
        get_current_series(read_table(spark, data_dir, "series_log")),
        TURBINE,
        DEFAULT_WINDOWS.inputs,
    )
    sited = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
    eligible_turbines = sited.join(
        _find_incomplete_farms(sited, latest_rows.where("pos = 0")),
        "farm_id",
        "left_anti",
    ).select("turb_id")
    segments = (
        pack_segments(latest_rows, ["turb_id"], TURBINE.measures)
        .join(eligible_turbines, "turb_id")
        .selectExpr("*", "0L AS origin")
    )
    return forecast_look_backs(
        segments, FarmGraph(sited), {0: checkpoint}, TURBINE, DEFAULT_WINDOWS
    ).selectExpr(*columns)


def run_pending_cycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Backfill all due, unfinished cycles after downtime, and return all current forecasts in the store."""
    service = ForecastService.open(spark, data_dir, out_dir, config)
    origins, _ = run_concurrently(
        spark,
        lambda: get_due_origins(
            read_table(spark, data_dir, "cycle_ticks"), config.record.slot_seconds
        ),
        lambda: service.forecasts.take_over(
            read_table(spark, data_dir, "forecast_log")
        ),
    )

    def run_batch(batch_origins: Sequence[int]) -> None:
        service.run_cycles(
            config.read(spark, data_dir, "raw", *config.look_back_span(batch_origins)),
            batch_origins,
        )

    run_pending_origins(service.workspace, origins, run_batch)
    return service.forecasts.current().select(
        "turb_id", "ts", *config.record.targets, "issued_at", "model_id"
    )


def replay_all_origins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the service over the full raw log, forecasting at the end of every slot in which data arrived.

    Each forecast uses only the data available at its origin.
    """
    points = read_table(spark, data_dir, "raw_points")
    checkpoints = CheckpointTable.read(spark, data_dir)
    graph = FarmGraph(get_sited_turbines(read_table(spark, data_dir, "turbine_sites")))
    ticks = points.selectExpr(
        f"{bucket_end('written_at', TURBINE.slot_seconds)} AS target_at"
    )
    model_id_by_origin = checkpoints.ids_in_force(get_due_origins(ticks))

    forecast_dfs = [create_empty_df(spark, forecast_schema(TURBINE))]
    for model_ids in batched(
        dict.fromkeys(model_id_by_origin.values()), MODELS_PER_PASS
    ):
        loaded = checkpoints.load(model_ids)
        models = {
            origin: loaded[model_id]
            for origin, model_id in model_id_by_origin.items()
            if model_id in loaded
        }
        forecast_dfs.append(
            replay_forecasts(points, graph, models, TURBINE, DEFAULT_WINDOWS)
        )
    forecasts = union_all(forecast_dfs).selectExpr(
        "turb_id",
        "timestamp_seconds(origin) AS issued_at",
        "model_id",
        "patv AS forecast",
    )
    return Workspace(spark, out_dir).save_by_date(
        "replayed_forecasts", forecasts, "issued_at"
    )


def serve_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Run the pipeline once: ingest messages, update the raw, series and forecast stores, and export the response."""
    service = ForecastService.open(spark, data_dir, out_dir, config)
    messages = read_table(spark, data_dir, "reading_messages")
    origin, *_ = run_concurrently(
        spark,
        lambda: latest_origin(
            messages.selectExpr("received_at AS target_at"), config.record.slot_seconds
        ),
        lambda: service.raw.take_over(read_table(spark, data_dir, "raw_points")),
        lambda: merge_messages(service.workspace, messages, config.record, service.raw),
    )
    origins = [] if origin is None else [origin]
    response = service.answer(
        service.run_cycles(service.stored_points(origins), origins)
    ).drop("ts")
    export_records(service.workspace, "answers_json", response, response.columns)
    return response


def serve_record_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *,
    checkpoints: DataFrame,
    config: ServiceConfig,
) -> DataFrame:
    """Run the latest cycle for the configured record type, and return forecasts for all its targets over the horizon.

    All ``checkpoints`` must match the record type's feature and target counts. The response is also exported as
    JSON records.
    """
    sites = read_table(spark, data_dir, "turbine_sites")
    origins = config.origins(spark, data_dir)
    service = ForecastService(Workspace(spark, out_dir), sites, checkpoints, config)
    service.checkpoints.require_sound()
    points = config.read(spark, data_dir, "raw", *config.look_back_span(origins))
    response = service.answer(service.run_cycles(points, origins)).drop("farm_id")
    export_records(
        service.workspace,
        "answers_json",
        response,
        ["time_text", "turb_id", *config.record.targets],
    )
    return response
