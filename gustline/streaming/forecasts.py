"""Streaming jobs for published forecasts and forecast requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gustline.config import HOUR
from gustline.functions.time import BEGINNING, bucket_end, floor_time
from gustline.operators.forecasts import (
    get_current_forecasts,
    sum_errors_by_turbine,
    compute_farm_error_metrics,
    build_forecast_history,
    filter_finite_forecasts,
)
from gustline.operators.points import POWER_RECORD, record_filter_sql
from gustline.operators.requests import (
    validate_requests,
    join_requests_to_forecasts,
    reject_requests_before,
    get_rejected_requests,
    get_requested_spans,
)
from gustline.operators.sites import get_sited_turbines
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import aggregate, run_concurrently
from gustline.sources.stores import Store, open_forecast_store
from gustline.sources.tables import SCHEMAS, read_table
from gustline.sources.workspace import Workspace
from gustline.streaming.runner import CATCH_UP, Pace, batch_name, stream_name

__all__ = [
    "stream_current_forecasts",
    "stream_answer_requests",
    "stream_forecast_errors",
]

log = logging.getLogger(__name__)

_ANSWERS_SCHEMA = "request_id bigint, received_at timestamp, turb_id string, ts timestamp, issued_at timestamp, patv double"
_ERROR_SUMS_SCHEMA = "turb_id string, hour_start timestamp, n bigint, signed double, absolute double, squared double, batch_no bigint"
# Union of forecasts and measured power points. ``ts`` is the aligned timestamp used to compare them.
_POWER_SCHEMA = "is_forecast boolean, turb_id string, stamped_at timestamp, ts timestamp, seq bigint, kw double"


def stream_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the latest forecast per turbine and timestamp, regardless of the order in which runs arrive."""
    workspace = Workspace(spark, out_dir)
    store = open_forecast_store(spark, workspace.path("forecasts"))

    def upsert_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        store.write(get_current_forecasts(batch_df), batch_name(batch_id))

    pace.run(
        pace.read(spark, data_dir, "forecast_log"),
        workspace,
        upsert_forecasts,
        stores=[store],
    )
    return store.current().select("turb_id", "ts", "seq", "issued_at", "patv")


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Deduplicate incoming requests and answer each with the forecasts as of its ``received_at``.

    If the forecast store is shared, the stream keeps a retention hold on it that lags the latest request. Requests
    received before the store's retention horizon cannot be fully answered and are rejected as 'before_horizon'.
    """
    workspace = Workspace(spark, out_dir)
    shared_store = config.shared(spark, "forecast")

    def open_request_store(name: str, schema: str) -> Store:
        return Store(
            spark, workspace.path(name), schema, ("request_id",), time="received_at"
        )

    processed_store = open_request_store(
        "handled_requests", SCHEMAS["forecast_requests"]
    )
    rejected_store = open_request_store(
        "refused_requests", f"{SCHEMAS['forecast_requests']}, reason string"
    )
    answer_store = open_request_store("answers", _ANSWERS_SCHEMA)

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        processed_df = processed_store.around(batch_df).where(f"batch != '{batch}'")
        processed_store.write(
            batch_df.distinct().join(processed_df, "request_id", "left_anti"),
            batch,
            hourly=True,
        )
        validated_df = validate_requests(processed_store.batches([batch]))
        versions_df = config.read_within(
            spark, data_dir, "forecast", get_requested_spans(validated_df)
        )
        if shared_store and (horizon := shared_store.contents().horizon) > BEGINNING:
            validated_df = reject_requests_before(validated_df, horizon)
            if expired_count := validated_df.where("status = 'before_horizon'").count():
                log.warning(
                    "refused %d requests that are older than the horizon of %s",
                    expired_count,
                    shared_store.path,
                )
        sites_df = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
        sites_df = sites_df.join(
            validated_df.where("status = 'ok'").select("farm_id").distinct(), "farm_id"
        )
        history_df = build_forecast_history(
            versions_df.join(sites_df, "turb_id", "left_semi")
        )
        matched_df = join_requests_to_forecasts(
            validated_df, workspace.save("forecasts_asked_for", history_df), sites_df
        )
        as_of_df = matched_df.where(
            "issued_at <= received_at AND (replaced_at IS NULL OR received_at < replaced_at)"
        )
        run_concurrently(
            spark,
            lambda: answer_store.write(as_of_df, batch),
            lambda: rejected_store.write(get_rejected_requests(validated_df), batch),
        )
        if shared_store and (
            max_received_at := processed_store.last_day()
            .selectExpr("unix_seconds(max(received_at))")
            .first()[0]
        ):
            shared_store.hold(
                stream_name(workspace), max_received_at - pace.upkeep.lateness_seconds
            )

    if shared_store:
        shared_store.hold(stream_name(workspace))
    pace.run(
        pace.read(spark, data_dir, "forecast_requests"),
        workspace,
        process_requests,
        stores=[processed_store, rejected_store, answer_store],
    )
    return answer_store.log().select("request_id", "turb_id", "ts", "issued_at", "patv")


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track hourly forecast error per farm, recomputing each turbine-hour that gets a new forecast or measurement."""
    workspace = Workspace(spark, out_dir)
    power_store = Store(
        spark,
        workspace.path("power"),
        _POWER_SCHEMA,
        ("is_forecast", "turb_id", "stamped_at"),
        ("seq",),
    )
    key_cols = ("turb_id", "hour_start")
    error_store = Store(
        spark,
        workspace.path("hourly_errors"),
        _ERROR_SUMS_SCHEMA,
        key_cols,
        ("batch_no",),
        "hour_start",
    )
    hour_expr = f"{floor_time('ts', HOUR)} AS hour_start"

    def update_hourly_errors(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        power_store.write(power_store.current(batch_df), batch, hourly=True)
        incoming_df = power_store.batches([batch])
        stored_df = power_store.around(incoming_df).selectExpr("*", hour_expr)
        forecast_keys_df = stored_df.where("is_forecast").select(*key_cols).distinct()
        affected_keys_df = (
            incoming_df.selectExpr("turb_id", hour_expr)
            .distinct()
            .join(forecast_keys_df, list(key_cols))
        )
        affected_df = power_store.current(
            stored_df.join(affected_keys_df, list(key_cols), "left_semi")
        )
        error_expr = (
            "max(if(is_forecast, kw, NULL)) - avg(if(is_forecast, NULL, kw)) AS error"
        )
        errors_df = aggregate(affected_df, ["turb_id", "ts"], error_expr).where(
            "error IS NOT NULL"
        )
        error_store.write(
            sum_errors_by_turbine(errors_df, hour_expr).selectExpr(
                "*", f"{batch_id} AS batch_no"
            ),
            batch,
        )

    forecasts_df = filter_finite_forecasts(
        pace.read(spark, data_dir, "forecast_log")
    ).selectExpr(
        "true AS is_forecast", "turb_id", "ts AS stamped_at", "ts", "seq", "patv AS kw"
    )
    points_df = pace.read(spark, data_dir, "raw_points").where(
        record_filter_sql(POWER_RECORD)
    )
    aligned_ts_expr = f"{bucket_end('ts', POWER_RECORD.slot_seconds)} AS ts"
    measured_df = points_df.selectExpr(
        "false AS is_forecast",
        "turb_id",
        "ts AS stamped_at",
        aligned_ts_expr,
        "seq",
        "val AS kw",
    )
    pace.run(
        forecasts_df.unionByName(measured_df),
        workspace,
        update_hourly_errors,
        stores=[power_store, error_store],
    )
    sites_df = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
    return compute_farm_error_metrics(
        error_store.current(), sites_df, "hour_start"
    ).drop("bias")
