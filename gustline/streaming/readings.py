"""Streaming jobs that ingest messages and raw points and maintain the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import DAY, HOUR, TURBINE
from gustline.functions.time import bucket_end, floor_time
from gustline.functions.versions import newest
from gustline.operators.points import (
    POWER_RECORD,
    READING_KEY,
    record_filter_sql,
    get_partial_readings,
)
from gustline.operators.series import mean_exprs
from gustline.operators.sites import get_roster
from gustline.plans.ingest import open_quarantine, open_readings, store_readings
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import aggregate
from gustline.sources.stores import Store
from gustline.sources.tables import read_table, columns_ddl
from gustline.sources.workspace import Workspace
from gustline.streaming.open_buckets import OpenBuckets
from gustline.streaming.runner import CATCH_UP, Pace, batch_name

__all__ = ["stream_ingest_readings", "stream_bucket_means", "stream_turbine_status"]

MEASURES = TURBINE.measures

_WIDE_SCHEMA = f"turb_id string, ts timestamp, {columns_ddl(MEASURES)}"
_PARTIAL_READINGS_SCHEMA = f"{_WIDE_SCHEMA}, {columns_ddl([f'{m}_seq' for m in MEASURES], 'bigint')}, complete boolean"
_PARTIAL_MERGE_EXPRS = {
    **{m: f"max_by({m}, {m}_seq)" for m in MEASURES},
    **{f"{m}_seq": f"max({m}_seq)" for m in MEASURES},
    "complete": "false",
}
_BUCKET_MEANS_SCHEMA = f"{_WIDE_SCHEMA}, points bigint, batch_no bigint"
_TURBINE_STATUS_SCHEMA = "turb_id string, last_ts timestamp, last_patv double, heard_at timestamp, batch_no bigint"


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Validate incoming messages and upsert their readings. A later NaN never overwrites an existing value.

    If ``raw_dir`` is configured, the readings are also written to that raw store for the next cycle to use.
    """
    workspace = Workspace(spark, out_dir)
    measures = config.record.measures
    messages_df = pace.read(spark, data_dir, "reading_messages")
    stores = [
        open_readings(workspace, config),
        open_quarantine(workspace, config.record),
    ]
    pace.run(
        messages_df,
        workspace,
        lambda batch_df, _: store_readings(workspace, batch_df, config),
        stores=stores,
    )

    latest_exprs = [
        f"{newest(m, ['message_id'], f'{m} IS NOT NULL')} AS {m}" for m in measures
    ]
    merged_df = aggregate(
        open_readings(workspace, config).log(),
        READING_KEY,
        *latest_exprs,
        "count(*) AS messages",
    )
    return merged_df.dropna(how="all", subset=list(measures))


def stream_bucket_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    open_seconds: int = HOUR,
    shards: int = 16,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ten-minute means per turbine. Corrections replace earlier values no matter how late they arrive.

    For ``open_seconds`` after it ends, a bucket is recomputed from Spark's state store. After that, it is recomputed
    from the stored readings for its hour. State is split into ``shards`` groups; use about one per 50,000 turbines.
    """
    workspace = Workspace(spark, out_dir)
    readings_store = Store(
        spark,
        workspace.path("partial_readings"),
        _PARTIAL_READINGS_SCHEMA,
        READING_KEY,
        rules=_PARTIAL_MERGE_EXPRS,
    )
    means_store = Store(
        spark,
        workspace.path("bucket_means"),
        _BUCKET_MEANS_SCHEMA,
        READING_KEY,
        ("batch_no",),
    )
    bucket_expr = f"{floor_time('ts', TURBINE.slot_seconds)} AS bucket"

    def update_bucket_means(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        # Adaptive query execution is disabled for stateful streams, so repartition to co-locate each hour's rows.
        partitioned_df = get_partial_readings(
            batch_df, TURBINE, [*READING_KEY, "complete"]
        ).repartitionByRange("ts", "turb_id")
        readings_store.write(partitioned_df, batch, hourly=True)
        incoming_df = readings_store.batches([batch]).selectExpr("*", bucket_expr)
        if not incoming_df.inputFiles():
            return
        late_df = incoming_df.where("NOT complete")
        stored_df = (
            readings_store.around(late_df)
            .selectExpr("*", bucket_expr)
            .join(late_df, ["turb_id", "bucket"], "left_semi")
        )
        current_df = incoming_df.where("complete").unionByName(
            readings_store.current(stored_df, by=["bucket"])
        )
        count_expr = f"{' + '.join(f'count({m})' for m in MEASURES)} AS points"
        means_df = aggregate(
            current_df, ["turb_id", "bucket AS ts"], count_expr, *mean_exprs(TURBINE)
        )
        means_store.write(means_df.selectExpr("*", f"{batch_id} AS batch_no"), batch)

    backlog_df = (
        None if pace.files_per_batch else read_table(spark, data_dir, "raw_points")
    )
    open_buckets = OpenBuckets.of_stream(workspace, open_seconds, shards, backlog_df)
    pace.run(
        open_buckets.complete(pace.read(spark, data_dir, "raw_points")),
        workspace,
        update_bucket_means,
        stores=[readings_store, means_store],
    )
    bucket_end_expr = f"{bucket_end('ts', TURBINE.slot_seconds)} AS bucket_end"
    return means_store.current().selectExpr(
        "turb_id", bucket_end_expr, "points", *MEASURES
    )


def stream_turbine_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    silent_after_seconds: int = DAY,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each turbine's latest reading and whether it has stopped reporting.

    State is bounded at one row per turbine, so it is kept in Spark's state store.
    """
    workspace = Workspace(spark, out_dir)
    status_store = Store(
        spark,
        workspace.path("turbine_board"),
        _TURBINE_STATUS_SCHEMA,
        ("turb_id",),
        ("batch_no",),
        time="heard_at",
    )
    # Pack the timestamp and sequence number into one decimal, since a struct would force a sort-based aggregation.
    ordering_expr = f"CAST(unix_micros(ts) AS decimal(18)) * {2**64}BD + seq"
    latest_df = aggregate(
        pace.read(spark, data_dir, "raw_points"),
        ["turb_id"],
        f"max(if({record_filter_sql(TURBINE)}, ts, NULL)) AS last_ts",
        f"max_by(val, {ordering_expr}) FILTER (WHERE {record_filter_sql(POWER_RECORD)}) AS last_patv",
        "max(written_at) AS heard_at",
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        status_store.write(
            batch_df.selectExpr("*", f"{batch_id} AS batch_no"), batch_name(batch_id)
        )

    pace.run(latest_df, workspace, upsert_status, mode="update", stores=[status_store])

    stream_time_micros = (
        status_store.log()
        .selectExpr("coalesce(unix_micros(max(heard_at)), 0)")
        .first()[0]
    )
    roster_df = get_roster(read_table(spark, data_dir, "turbine_sites")).selectExpr(
        "turb_id", "true AS expected"
    )
    status_expr = f"""CASE WHEN last_ts IS NULL THEN 'never'
                      WHEN unix_micros(last_ts) < {stream_time_micros - silent_after_seconds * 1_000_000} THEN 'silent'
                      ELSE 'reporting' END AS status"""
    turbines_df = (
        status_store.current()
        .where("last_ts IS NOT NULL")
        .join(roster_df, "turb_id", "full")
    )
    return turbines_df.selectExpr(
        "turb_id",
        "expected IS NOT NULL AS in_roster",
        "last_ts",
        "last_patv",
        status_expr,
    )
