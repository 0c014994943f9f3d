"""Resolve overlapping runs in the forecast log into current and point-in-time forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import TURBINE, RecordType
from gustline.functions.numbers import is_finite
from gustline.operators.points import READING_KEY, compute_measured_power
from gustline.runtime import aggregate

#: Size of the sequence number ranges within which the writes for a key are sorted.
SEQ_RANGE_SIZE = 1 << 20


def filter_finite_forecasts(log: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    return log.where(" AND ".join(map(is_finite, record.targets)))


def get_current_forecasts(log: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Return the latest write with all targets finite per turbine and time, even if it is from an older run."""
    latest_exprs = [
        f"max_by({name}, seq) AS {name}"
        for name in log.columns
        if name not in READING_KEY
    ]
    return aggregate(filter_finite_forecasts(log, record), READING_KEY, *latest_exprs)


def get_served_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest finite write per run, turbine and time. ``step`` is the lead time in whole slots."""
    runs = aggregate(
        filter_finite_forecasts(log),
        [*READING_KEY, "issued_at"],
        "max(seq) AS seq",
        "max_by(patv, seq) AS patv",
    )
    lead_time = "unix_micros(ts) - unix_micros(issued_at)"
    return runs.selectExpr(
        "*", f"floor(({lead_time}) / {TURBINE.slot_seconds * 1_000_000}) AS step"
    )


def build_forecast_history(log: DataFrame) -> DataFrame:
    """Build the history of client-visible forecasts, each valid from ``issued_at`` until ``replaced_at``, if set."""
    window = "PARTITION BY turb_id, ts ORDER BY issued_at"
    runs = get_served_forecasts(log).selectExpr(
        "*", f"seq = max(seq) OVER ({window} ROWS UNBOUNDED PRECEDING) AS won"
    )
    return runs.where("won").selectExpr(
        *READING_KEY,
        "issued_at",
        f"lead(issued_at) OVER ({window}) AS replaced_at",
        "patv",
    )


def with_errors(forecasts: DataFrame, points: DataFrame) -> DataFrame:
    """Inner-join forecasts to measured power and add ``error`` (forecast minus measurement)."""
    return forecasts.join(compute_measured_power(points), list(READING_KEY)).selectExpr(
        "*", "patv - measured AS error"
    )


def sum_errors_by_turbine(errors: DataFrame, key: str) -> DataFrame:
    """Sum errors per turbine and ``key``. Pre-aggregating keeps high-volume turbines from skewing the farm join."""
    sum_exprs = [
        "sum(error) AS signed",
        "sum(abs(error)) AS absolute",
        "sum(error * error) AS squared",
    ]
    return aggregate(errors, ["turb_id", key], "count(*) AS n", *sum_exprs)


def compute_farm_error_metrics(
    error_sums: DataFrame, farms: DataFrame, key: str
) -> DataFrame:
    """Roll up ``sum_errors_by_turbine`` output into ``pairs``, ``bias``, ``mae`` and ``mse`` per farm and ``key``."""
    return aggregate(
        error_sums.join(farms, "turb_id"),
        ["farm_id", key],
        "sum(n) AS pairs",
        "sum(signed) / sum(n) AS bias",
        "sum(absolute) / sum(n) AS mae",
        "sum(squared) / sum(n) AS mse",
    )


def compute_revision_stats(
    log: DataFrame, seq_range_size: int = SEQ_RANGE_SIZE
) -> DataFrame:
    """Compute the write count and the largest change between consecutive writes, per turbine and time.

    Writes are sorted within ``seq`` ranges first, and the ranges are then sorted in a second pass, so
    a hot key with an unbounded number of writes is still distributed across tasks.
    """
    bucketed = filter_finite_forecasts(log).selectExpr(
        "*", f"seq div {seq_range_size} AS stretch"
    )
    change_expr = "abs(patv - lag(patv) OVER (PARTITION BY turb_id, ts, stretch ORDER BY seq)) AS change"
    range_stats = aggregate(
        bucketed.selectExpr("*", change_expr),
        [*READING_KEY, "stretch"],
        "count(*) AS writes",
        "min_by(patv, seq) AS first_patv",
        "max_by(patv, seq) AS last_patv",
        "max(change) AS change",
    )
    boundary_change_expr = "abs(first_patv - lag(last_patv) OVER (PARTITION BY turb_id, ts ORDER BY stretch)) AS jump"
    revision_stats = aggregate(
        range_stats.selectExpr("*", boundary_change_expr),
        READING_KEY,
        "sum(writes) AS writes",
        "min_by(first_patv, stretch) AS first_patv",
        "max_by(last_patv, stretch) AS last_patv",
        "max(greatest(change, jump)) AS largest_change",
    )
    run_counts = aggregate(
        filter_finite_forecasts(log), READING_KEY, "count(DISTINCT issued_at) AS runs"
    )
    return revision_stats.join(run_counts, list(READING_KEY)).select(
        *READING_KEY, "writes", "runs", "first_patv", "last_patv", "largest_change"
    )
