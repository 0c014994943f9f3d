"""Jobs that serve stored forecasts to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import RecordType
from gustline.functions.time import END, Time, epoch_seconds, format_iso
from gustline.operators.forecasts import get_current_forecasts
from gustline.operators.requests import (
    validate_requests,
    join_requests_to_forecasts,
    get_rejected_requests,
    get_requested_spans,
)
from gustline.operators.sites import get_sited_turbines
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import run_concurrently
from gustline.sources.exports import export_records
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "check_forecast_requests",
    "answer_forecast_requests",
    "query_forecast_range",
    "export_forecasts_json",
]

_RECORD_KEY = ("time_text", "turb_id")


def _get_client_forecasts(
    log: DataFrame, record: RecordType, *extra_columns: str
) -> DataFrame:
    columns = [
        "turb_id",
        "ts",
        f"{format_iso('ts')} AS time_text",
        *extra_columns,
        *record.targets,
    ]
    return get_current_forecasts(log, record).selectExpr(*columns)


def check_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate client range requests and report the rejection reason for each invalid one."""
    validated = validate_requests(read_table(spark, data_dir, "forecast_requests"))
    return validated.select("request_id", "start_at", "stop_at", "status")


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Serve the current forecasts for each valid request's farm and range, and quarantine invalid requests.

    Date partitions that no request covers are pruned.
    """
    validated = validate_requests(read_table(spark, data_dir, "forecast_requests"))
    sited = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
    workspace = Workspace(spark, out_dir)

    def save_responses() -> DataFrame:
        log = config.read_within(
            spark, data_dir, "forecast", get_requested_spans(validated)
        )
        matched = join_requests_to_forecasts(
            validated, _get_client_forecasts(log, config.record), sited
        )
        return workspace.save("answers", matched.drop("received_at"))

    responses, _ = run_concurrently(
        spark,
        save_responses,
        lambda: workspace.save("refused_requests", get_rejected_requests(validated)),
    )
    export_records(
        workspace,
        "answers_json",
        responses,
        ["request_id", *_RECORD_KEY, *config.record.targets],
    )
    return responses


def _get_latest_issue_time(
    spark: SparkSession, data_dir: str, config: ServiceConfig
) -> int:
    """Return the issue time of the latest run, in epoch seconds.

    A run newer than all those in the last date partition has rows timestamped after their issue times, so the shared
    store only needs to be scanned from the latest of those times.
    """
    max_issue_expr = "coalesce(unix_seconds(max(issued_at)), 0)"
    issue_time = (
        config.read_last_day(spark, data_dir, "forecast")
        .selectExpr(max_issue_expr)
        .first()[0]
    )
    store = config.shared(spark, "forecast")
    return (
        max(
            issue_time,
            store.between(issue_time, END).selectExpr(max_issue_expr).first()[0],
        )
        if store
        else issue_time
    )


def query_forecast_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Time | None = None,
    stop: Time | None = None,
    as_of: Time | None = None,
    provenance: bool = False,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Return all turbines' current forecasts with ``start <= ts < stop``, defaulting to the latest run's horizon.

    With ``as_of``, only forecasts issued at or before that time are included, and ``start`` defaults to it. Raises
    ``HorizonError`` if the store has already compacted those forecasts with later versions. ``provenance`` adds each
    forecast's ``issued_at`` and, if known, its ``model_id``.
    """
    as_of_seconds = END if as_of is None else epoch_seconds(as_of, exact=True)
    start = as_of if start is None else start
    start_seconds = (
        _get_latest_issue_time(spark, data_dir, config)
        if start is None
        else epoch_seconds(start, exact=True)
    )
    horizon = config.windows.outputs * config.record.slot_seconds
    stop_seconds = (
        start_seconds + horizon if stop is None else epoch_seconds(stop, exact=True)
    )
    if start_seconds >= stop_seconds:
        raise ValueError("the start of the range must lie before its stop")
    log = config.read_within(
        spark, data_dir, "forecast", [(start_seconds, stop_seconds)], as_of_seconds
    )
    if as_of is not None:
        log = log.where(f"issued_at <= timestamp_seconds({as_of_seconds})")
    model_id_expr = (
        "model_id" if "model_id" in log.columns else "bigint(NULL) AS model_id"
    )
    return _get_client_forecasts(
        log, config.record, *(["issued_at", model_id_expr] if provenance else [])
    )


def export_forecasts_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Deduplicate forecasts from overlapping runs and export them as JSON records, partitioned by date."""
    forecasts = _get_client_forecasts(
        config.read(spark, data_dir, "forecast"), config.record
    )
    columns = [*_RECORD_KEY, *config.record.targets]
    export_records(
        Workspace(spark, out_dir), "forecasts_json", forecasts, columns, by_date=True
    )
    return forecasts
