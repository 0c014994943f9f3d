"""Jobs that build, store, read and audit the regularized time series."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gustline.config import (
    DAY,
    HOUR,
    TURBINE,
    WEATHER_MAST,
    DEFAULT_WINDOWS,
    Grid,
    RecordType,
    Windows,
)
from gustline.functions.time import (
    Time,
    bucket_index,
    epoch_seconds,
    floor_time,
    in_range,
)
from gustline.operators.origins import (
    floor_to_slot,
    get_due_origins,
    latest_origin,
    get_next_origin,
)
from gustline.operators.points import READING_KEY, filter_record_points
from gustline.operators.series import (
    get_current_series,
    count_fills,
    find_late_changes,
    mean_exprs,
    get_latest_rows,
    regularize,
    regularize_days,
    resample_to_grid,
)
from gustline.operators.sites import get_roster
from gustline.operators.strips import matrix_sql, pack_segments
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import aggregate
from gustline.sources.stores import get_look_back_batch_names, open_series_store
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "preprocess_window",
    "upsert_series_store",
    "custom_record_series",
    "backfill_daily_series",
    "fill_provenance",
    "late_data_repair",
    "scan_series_window",
    "resample_series_hourly",
    "latest_feature_window",
]

SERIES_COLUMNS = (*READING_KEY, *TURBINE.measures)

#: A value counts as repaired if its absolute change exceeds this tolerance.
REPAIR_TOLERANCE = 1e-6


def _read_points_and_roster(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_points"), get_roster(
        read_table(spark, data_dir, "turbine_sites")
    )


def _store_look_backs(
    workspace: Workspace,
    data_dir: str,
    config: ServiceConfig,
    origins: list[int],
    *,
    end_labels: bool,
    overrule: bool,
) -> DataFrame:
    """Regularize the raw points before ``origins``, write them to the series store and return the stored rows."""
    spark = workspace.spark
    record = config.record
    slots = config.windows.inputs
    points = config.read(spark, data_dir, "raw", *config.look_back_span(origins))
    turbines = get_roster(read_table(spark, data_dir, "turbine_sites"))
    series = regularize(points, turbines, origins, record, slots, end_labels=end_labels)
    store = config.store(workspace, "series")
    batches = get_look_back_batch_names(origins, slots, record.slot_seconds)
    store.write_runs(series, batches, overrule=overrule, gather=False)
    return store.batches(batches.values()).select(*READING_KEY, *record.measures)


def preprocess_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: Time | None = None,
    slot_seconds: int | None = None,
    slots: int | None = None,
    end_labels: bool = True,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Store a gap-filled series per turbine for ``slots`` slots from ``start`` (default: latest look-back window)."""
    grid = Grid(
        0 if start is None else epoch_seconds(start, exact=True),
        config.record.slot_seconds if slot_seconds is None else slot_seconds,
        config.windows.inputs if slots is None else slots,
    )
    config = replace(
        config,
        record=config.record.every(grid.slot_seconds),
        windows=Windows(grid.slots),
    )
    origins = config.origins(spark, data_dir, None if start is None else grid.stop)
    return _store_look_backs(
        Workspace(spark, out_dir),
        data_dir,
        config,
        origins,
        end_labels=end_labels,
        overrule=False,
    )


def upsert_series_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: Time | None = None,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Upsert the look-back window for ``target`` (default: latest tick) and return all current rows of the store.

    ``outcome`` shows whether each row was kept, inserted or replaced since the store was bootstrapped from its
    write log.
    """
    workspace = Workspace(spark, out_dir)
    origins = config.origins(spark, data_dir, target)
    store = config.store(workspace, "series")
    store.take_over(read_table(spark, data_dir, "series_log"))
    _store_look_backs(
        workspace, data_dir, config, origins, end_labels=True, overrule=True
    )
    outcome_sql = "CASE WHEN writes = 0 THEN 'kept' WHEN inherited = 0 THEN 'inserted' ELSE 'replaced' END AS outcome"
    return store.current().selectExpr(
        *READING_KEY, *config.record.measures, outcome_sql
    )


def custom_record_series(
    spark: SparkSession,
    data_dir: str,
    *,
    record: RecordType = WEATHER_MAST,
    look_back_seconds: int = DAY,
) -> DataFrame:
    """Regularize the latest look-back window for a custom record type, using its fields and slot length."""
    origins = ServiceConfig(record).origins(spark, data_dir)
    slots = look_back_seconds // record.slot_seconds
    return regularize(
        read_table(spark, data_dir, "raw_points"), None, origins, record, slots
    ).drop("origin")


def backfill_daily_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: Time | None = None,
) -> DataFrame:
    """Regularize each day in the raw store independently, or reprocess one ``day`` and leave the others untouched."""
    points, turbines = _read_points_and_roster(spark, data_dir)
    if day is not None:
        points = points.where(
            in_range("ts", floor_to_slot(day, DAY), floor_to_slot(day, DAY) + DAY)
        )
    days = [
        epoch_day
        for (epoch_day,) in filter_record_points(points)
        .selectExpr(bucket_index("ts", DAY))
        .distinct()
        .collect()
    ]
    store = open_series_store(spark, Workspace(spark, out_dir).path("daily_series"))
    days_to_overwrite = days if day is None else [floor_to_slot(day, DAY) // DAY]
    store.write_runs(
        regularize_days(points, turbines, days),
        {(n + 1) * DAY: f"day{n}" for n in days_to_overwrite},
    )
    return store.log().select(*SERIES_COLUMNS)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and imputed values in the latest model input, per turbine and measure."""
    return count_fills(
        *_read_points_and_roster(spark, data_dir),
        latest_origin(read_table(spark, data_dir, "cycle_ticks")),
    )


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in each cycle's series that were changed by points arriving after the cycle."""
    points, turbines = _read_points_and_roster(spark, data_dir)
    origins = get_due_origins(read_table(spark, data_dir, "cycle_ticks"))
    changes = find_late_changes(points, turbines, origins, REPAIR_TOLERANCE)
    return changes.selectExpr(
        "timestamp_seconds(origin) AS issued_at", "* EXCEPT (origin)"
    )


def scan_series_window(
    spark: SparkSession, data_dir: str, *, config: ServiceConfig = DEFAULT_SERVICE
) -> DataFrame:
    """Resample the latest stored look-back window to bucket means, using current row versions and no gap filling."""
    record = config.record
    origin = get_next_origin(
        config.read_last_day(spark, data_dir, "series"), record.slot_seconds
    )
    grid = (
        None
        if origin is None
        else Grid.before(origin, record.slot_seconds, config.windows.inputs)
    )
    log = config.read_within(
        spark, data_dir, "series", [(grid.start, grid.stop)] if grid else []
    )
    return resample_to_grid(get_current_series(log, record), record, grid)


def resample_series_hourly(
    spark: SparkSession, data_dir: str, *, config: ServiceConfig = DEFAULT_SERVICE
) -> DataFrame:
    """Resample the stored series to hourly means, labelled by the start of the hour."""
    series = get_current_series(config.read(spark, data_dir, "series"), config.record)
    group_keys = ["turb_id", f"{floor_time('ts', HOUR)} AS hour_start"]
    return aggregate(
        series, group_keys, "count(*) AS series_rows", *mean_exprs(config.record)
    )


def latest_feature_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows: int = DEFAULT_WINDOWS.inputs,
) -> DataFrame:
    """Build a feature matrix from each turbine's latest ``rows`` rows. Turbines with fewer go to ``short_series``."""
    series = get_current_series(read_table(spark, data_dir, "series_log"))
    row_counts = aggregate(series, ["turb_id"], "count(*) AS series_rows")
    Workspace(spark, out_dir).save(
        "short_series", row_counts.where(f"series_rows < {rows}")
    )
    segments = pack_segments(
        get_latest_rows(series, TURBINE, rows), ["turb_id"], ["ts", *TURBINE.measures]
    )
    return segments.where("first_pos = 0").selectExpr(
        "turb_id",
        "ts[0] AS first_ts",
        "element_at(ts, -1) AS last_ts",
        f"{matrix_sql(TURBINE.measures)} AS feat",
    )
