"""Validation of client time-range requests, and the range join that matches them to forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import DAY, HOUR
from gustline.functions.time import Span, bucket_index, merge_spans, parse_iso
from gustline.operators.sites import get_farm_sizes
from gustline.runtime import aggregate, spread

#: Target number of turbines and requests per salted join key, regardless of farm size or request volume.
TURBINES_PER_KEY = 64
REQUESTS_PER_KEY = 1_024

#: Request ranges are merged into at most this many spans before being collected to the driver.
MAX_SPANS = 10_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the parsed bounds ``start_at`` and ``stop_at`` and a ``status`` ('ok' if valid)."""
    status = """CASE WHEN time_start IS NULL THEN 'missing_start'
                     WHEN time_stop IS NULL THEN 'missing_stop'
                     WHEN start_at IS NULL OR stop_at IS NULL THEN 'bad_time'
                     WHEN start_at >= stop_at THEN 'empty_range'
                     ELSE 'ok' END AS status"""
    return requests.distinct().selectExpr(
        "*",
        f"{parse_iso('time_start')} AS start_at",
        f"{parse_iso('time_stop')} AS stop_at",
        status,
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return invalid requests with their original columns and the rejection ``reason``."""
    return (
        validated.where("status != 'ok'")
        .drop("start_at", "stop_at")
        .withColumnRenamed("status", "reason")
    )


def reject_requests_before(validated: DataFrame, horizon: int) -> DataFrame:
    """Reject requests received before ``horizon``, because the data as of that time is no longer retained."""
    too_old = f"status = 'ok' AND received_at < timestamp_seconds({horizon})"
    return validated.withColumn(
        "status", F.expr(f"if({too_old}, 'before_horizon', status)")
    )


def get_requested_spans(validated: DataFrame, max_spans: int = MAX_SPANS) -> list[Span]:
    """Return disjoint spans that cover the ranges of all valid requests.

    Spark merges ranges that start in the same hour, widening that period until at most ``max_spans`` remain.
    """
    valid = validated.where("status = 'ok'")
    period = HOUR
    while True:
        bound_exprs = ["unix_seconds(min(start_at))", "unix_seconds(max(stop_at))"]
        spans = aggregate(
            valid, [f"unix_seconds(start_at) div {period}"], *bound_exprs
        ).take(max_spans + 1)
        if len(spans) <= max_spans:
            return merge_spans((start, stop) for _, start, stop in spans)
        period *= 24


def join_requests_to_forecasts(
    validated: DataFrame,
    forecasts: DataFrame,
    sited_turbines: DataFrame,
    turbines_per_key: int = TURBINES_PER_KEY,
    requests_per_key: int = REQUESTS_PER_KEY,
) -> DataFrame:
    """Join each valid request to the ``forecasts`` of its farm's turbines where ``start <= ts < stop``.

    This is an equi-join on farm and hour. A request is exploded only over the days on which its farm has
    forecasts, so the cost scales with the result size, not the range length. Both sides are salted, turbines
    by ``group_no`` and requests by ``lane``, and each side is replicated across the other's salt values.

    The result has ``request_id``, ``received_at`` and the columns of ``forecasts``.
    """
    valid = validated.where("status = 'ok'").select(
        "request_id", "received_at", "farm_id", "start_at", "stop_at"
    )
    salt_counts = aggregate(
        valid, ["farm_id"], f"ceil(count(*) / {requests_per_key}) AS lanes"
    ).join(
        get_farm_sizes(sited_turbines).selectExpr(
            "farm_id", f"ceil(turbines / {turbines_per_key}) AS group_count"
        ),
        "farm_id",
    )
    turbine_farms = sited_turbines.select("turb_id", "farm_id").join(
        salt_counts, "farm_id"
    )

    day = f"{bucket_index('ts', DAY)} AS day"
    turbine_days = aggregate(
        forecasts, ["turb_id", day], "min(ts) AS low", "max(ts) AS high"
    )
    farm_days = aggregate(
        turbine_days.join(turbine_farms, "turb_id"),
        ["farm_id", "lanes", "group_count", "day"],
        "min(low) AS low",
        "max(high) AS high",
    )
    explode_request_salts = "explode(sequence(0L, lanes - 1)) AS lane"
    salted_requests = valid.join(salt_counts, "farm_id").selectExpr(
        *valid.columns, "pmod(xxhash64(request_id), lanes) AS lane"
    )
    overlaps = salted_requests.join(
        farm_days.selectExpr("*", explode_request_salts), ["farm_id", "lane"]
    ).where("start_at <= high AND low < stop_at")
    first_hour = bucket_index("greatest(start_at, low)", HOUR)
    last_hour = bucket_index(
        "least(timestamp_micros(unix_micros(stop_at) - 1), high)", HOUR
    )
    keyed_requests = overlaps.selectExpr(
        "*", f"explode(sequence({first_hour}, {last_hour})) AS hour"
    ).selectExpr(
        *salted_requests.columns,
        "hour",
        "explode(sequence(0L, group_count - 1)) AS group_no",
    )
    keyed_forecasts = forecasts.join(turbine_farms, "turb_id").selectExpr(
        *forecasts.columns,
        "farm_id",
        f"{bucket_index('ts', HOUR)} AS hour",
        "pmod(xxhash64(turb_id), group_count) AS group_no",
        explode_request_salts,
    )
    join_keys = ["farm_id", "hour", "group_no", "lane"]
    matched = spread(keyed_forecasts, *join_keys).join(
        spread(keyed_requests, *join_keys).hint("merge"), join_keys
    )
    return matched.where("start_at <= ts AND ts < stop_at").select(
        "request_id", "received_at", *forecasts.columns
    )
