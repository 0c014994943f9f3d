"""Jobs that read, export and monitor the raw store."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from gustline.config import DAY, HOUR, TURBINE, DEFAULT_WINDOWS, Grid
from gustline.functions.time import bucket_index, bucket_start, floor_time, utc_date
from gustline.operators.origins import get_due_origins
from gustline.operators.points import (
    READING_KEY,
    get_current_readings,
    filter_record_points,
)
from gustline.operators.series import ORIGINS_PER_SCAN, resample_to_grid
from gustline.operators.sites import get_roster, get_sited_turbines
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import aggregate, replicate_rows, salted_join, union_all
from gustline.sources.exports import export_bodies
from gustline.sources.messages import message_body_sql
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace, materialize

__all__ = [
    "compact_raw_store",
    "export_readings_json",
    "scan_raw_window",
    "silent_turbines",
    "reporting_gaps",
    "raw_write_health",
    "approx_measure_quantiles",
    "approx_reporting_turbines",
]

SLOT_SECONDS = TURBINE.slot_seconds
LOOK_BACK_SECONDS = DEFAULT_WINDOWS.inputs * SLOT_SECONDS

#: Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

#: Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def compact_raw_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the raw write log into one wide row per reading, keeping the latest write for each field."""
    readings = get_current_readings(read_table(spark, data_dir, "raw_points"))
    return Workspace(spark, out_dir).save_by_date("compacted_readings", readings)


def export_readings_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored readings in the turbine JSON message format so that they can be ingested elsewhere."""
    workspace = Workspace(spark, out_dir)
    readings = compact_raw_store(spark, data_dir, workspace.folder)
    null_count_sql = " + ".join(f"int({m} IS NULL)" for m in TURBINE.measures)
    messages = readings.selectExpr(
        *READING_KEY,
        "unix_seconds(ts) AS epoch_seconds",
        f"{null_count_sql} AS missing_measures",
        f"{message_body_sql()} AS body",
    )
    export_bodies(workspace, "readings_json", messages)
    return messages


def scan_raw_window(
    spark: SparkSession, data_dir: str, *, config: ServiceConfig = DEFAULT_SERVICE
) -> DataFrame:
    """Resample the latest look-back window to per-turbine means, labelled by bucket end, without filling gaps."""
    origins = config.origins(spark, data_dir)
    record = config.record
    grid = (
        Grid.before(origins[0], record.slot_seconds, config.windows.inputs)
        if origins
        else None
    )
    points = config.read(spark, data_dir, "raw", *config.look_back_span(origins))
    return resample_to_grid(get_current_readings(points, record), record, grid)


def silent_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster turbines with no data in each cycle's look-back window. Their model inputs are zero-filled."""
    origins = get_due_origins(read_table(spark, data_dir, "cycle_ticks"))
    points = filter_record_points(read_table(spark, data_dir, "raw_points"))
    expected_turbines = get_roster(read_table(spark, data_dir, "turbine_sites"))

    def last_seen_sql(origin: int) -> str:
        return f"struct({origin}L AS origin, max(if(ts < timestamp_seconds({origin}), ts, NULL)) AS last_seen)"

    def scan_batch(origin_batch: tuple[int, ...]) -> DataFrame:
        last_seen = aggregate(
            points,
            ["turb_id"],
            f"array({', '.join(map(last_seen_sql, origin_batch))}) AS sightings",
        )
        cycles = replicate_rows(expected_turbines, "origin", origin_batch)
        return cycles.join(
            last_seen.selectExpr("turb_id", "inline(sightings)"),
            ["turb_id", "origin"],
            "left",
        )

    cycles = (
        union_all(map(scan_batch, batched(origins, ORIGINS_PER_SCAN)))
        if origins
        else scan_batch((0,)).limit(0)
    )
    silent = cycles.where(
        f"last_seen IS NULL OR last_seen < timestamp_seconds(origin - {LOOK_BACK_SECONDS})"
    )
    return silent.selectExpr(
        "timestamp_seconds(origin) AS issued_at", "turb_id", "last_seen"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each turbine's reporting outages: runs of consecutive empty buckets that need gap filling."""
    points = filter_record_points(read_table(spark, data_dir, "raw_points"))
    # Deduplicate first to limit the window input to one row per turbine and bucket, regardless of reporting rate.
    buckets = points.selectExpr(
        "turb_id", f"{bucket_index('ts', SLOT_SECONDS)} AS bucket"
    ).distinct()
    lagged = buckets.selectExpr(
        "*", "lag(bucket) OVER (PARTITION BY turb_id ORDER BY bucket) + 1 AS expected"
    )
    return lagged.where("bucket > expected").selectExpr(
        "turb_id",
        f"{bucket_start('expected', SLOT_SECONDS)} AS gap_start",
        f"{bucket_start('bucket', SLOT_SECONDS)} AS gap_end",
        "bucket - expected AS empty_buckets",
    )


def raw_write_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the writes per turbine and day that were overwritten, late, or too late for any look-back window."""
    writes = filter_record_points(read_table(spark, data_dir, "raw_points")).selectExpr(
        "*", "unix_seconds(written_at) - unix_seconds(ts) AS delay"
    )
    metrics = {
        "writes": "count(*)",
        "overwritten": "count(*) - bit_count(bit_or(shiftleft(1L, field_no)))",
        "late": f"count_if(delay > {SLOT_SECONDS})",
        "beyond_look_back": f"count_if(delay > {LOOK_BACK_SECONDS})",
        "early": "count_if(delay < 0)",
    }
    reading_stats = materialize(
        aggregate(
            writes,
            READING_KEY,
            *[f"{sql} AS {name}" for name, sql in metrics.items()],
            "max(delay) AS delay",
        )
    )
    # Values only need to be compared for the few readings that have an overwritten field.
    rewritten = writes.join(
        materialize(reading_stats.where("overwritten > 0").select(*READING_KEY)),
        list(READING_KEY),
    )
    point_key = [*READING_KEY, "field_no"]
    value_counts = aggregate(
        rewritten, [*point_key, "val"], "count(*) AS copies", "max(seq) AS seq"
    )
    corrections = aggregate(
        value_counts, point_key, "sum(copies) - max_by(copies, seq) AS corrected"
    )
    count_columns = [
        "writes",
        "overwritten",
        "corrected",
        "late",
        "beyond_look_back",
        "early",
    ]
    return aggregate(
        union_all([reading_stats, corrections]),
        ["turb_id", f"{utc_date('ts')} AS reading_date"],
        *[f"coalesce(sum({name}), 0) AS {name}" for name in count_columns],
        "max(delay) AS max_delay_s",
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each measure per farm to help detect faulty sensors."""
    readings = get_current_readings(read_table(spark, data_dir, "raw_points"))
    farm_lookup = get_sited_turbines(
        read_table(spark, data_dir, "turbine_sites")
    ).select("turb_id", "farm_id")
    profiles_sql = ", ".join(
        f"""struct('{m}' AS measure, count({m}) AS points,
                   percentile_approx({m}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS q)"""
        for m in TURBINE.measures
    )
    enriched = salted_join(readings, farm_lookup, "turb_id", salt_by="ts")
    stats = aggregate(
        enriched, ["farm_id"], f"array({profiles_sql}) AS profiles"
    ).selectExpr("*", "inline(profiles)")
    non_empty_stats = stats.where("points > 0")
    return non_empty_stats.selectExpr(
        "farm_id", "measure", "points", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99"
    )


def approx_reporting_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct turbine and reading counts per hour and day. Daily counts merge the hourly HLL sketches."""
    hourly_sketches = aggregate(
        read_table(spark, data_dir, "raw_points").where(
            f"measurement = '{TURBINE.measurement}'"
        ),
        [f"{floor_time('ts', HOUR)} AS hour"],
        "count(*) AS writes",
        f"hll_sketch_agg(xxhash64(turb_id), {SKETCH_BITS}) AS turbines",
        f"hll_sketch_agg(xxhash64(turb_id, ts), {SKETCH_BITS}) AS readings",
    )
    grains_sql = f"stack(2, 'hour', hour, 'day', {floor_time('hour', DAY)}) AS (grain, period_start)"
    return aggregate(
        hourly_sketches.selectExpr("*", grains_sql),
        ["grain", "period_start"],
        "sum(writes) AS writes",
        "hll_sketch_estimate(hll_union_agg(turbines)) AS turbines",
        "hll_sketch_estimate(hll_union_agg(readings)) AS readings",
    )
