"""Shared domain definitions in DuckDB SQL, used by the ``*_sql`` modules to specify each job's expected result.

These queries favor obvious correctness over speed. They assume the session time zone is UTC.
"""

from collections.abc import Sequence

from gustline.config import TURBINE, RecordType

MEASURES = TURBINE.measures
MEASURE_COLUMNS = ", ".join(MEASURES)
NUMERIC_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def format_per_measure(
    template: str, measures: Sequence[str] = MEASURES, separator: str = ", "
) -> str:
    """Render ``template`` for each measure, replacing ``{m}`` with its name, and join the results."""
    return separator.join(template.replace("{m}", name) for name in measures)


def floor_time(timestamp: str, seconds: int = 600) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def format_iso_time(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S')"


def parse_iso_time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"if(regexp_full_match({text}, '{pattern}') AND {text} >= '0001', TRY_CAST({text} AS TIMESTAMPTZ), NULL)"


def parse_number(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{NUMERIC_PATTERN}') AND isfinite({value}), {value}, NULL)"


def forward_fill(value: str, keys: str) -> str:
    return f"last_value({value} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY pos ROWS UNBOUNDED PRECEDING)"


def backward_fill(value: str, keys: str) -> str:
    return f"last_value({value} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY pos DESC ROWS UNBOUNDED PRECEDING)"


def interpolate_inner_gaps(value: str, keys: str) -> str:
    """Return SQL that fills gaps between non-null values by linear interpolation over ``pos``."""
    known_pos = f"if({value} IS NULL, NULL, pos)"
    fraction = f"(pos - {forward_fill(known_pos, keys)}) / ({backward_fill(known_pos, keys)} - {forward_fill(known_pos, keys)})"
    prev_value = forward_fill(value, keys)
    next_value = backward_fill(value, keys)
    return (
        f"coalesce({value}, {prev_value} + ({next_value} - {prev_value}) * {fraction})"
    )


def interpolate_all_gaps(value: str, keys: str) -> str:
    """Like ``interpolate_inner_gaps``, but also fill leading and trailing gaps with the nearest non-null value."""
    return f"coalesce({interpolate_inner_gaps(value, keys)}, {forward_fill(value, keys)}, {backward_fill(value, keys)})"


def forward_backward_fill(value: str, keys: str) -> str:
    """Return SQL that forward-fills, then backward-fills, then defaults to 0."""
    return f"coalesce({forward_fill(value, keys)}, {backward_fill(value, keys)}, 0)"


def record_writes_sql(record: RecordType) -> str:
    """Return SQL selecting the finite points of a record type, including overwritten versions."""
    return f"""(
    SELECT * FROM raw_points
    WHERE measurement = '{record.measurement}' AND field_name IN {list(record.measures)} AND isfinite(val))"""


def edges_sql(sites: str, threshold: float = 0.8) -> str:
    return f"""
    SELECT *, if(sigma > 0 AND exp(-pow(dist / sigma, 2)) > {threshold}, exp(-pow(dist / sigma, 2)), 0) AS weight
    FROM (SELECT *, stddev_pop(dist) OVER (PARTITION BY farm_id) AS sigma
          FROM (SELECT farm_id, a.turb_id AS src, b.turb_id AS dst, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS dist
                FROM {sites} a JOIN {sites} b USING (farm_id) WHERE a.turb_id != b.turb_id))"""


ROSTER = "(SELECT DISTINCT turb_id FROM turbine_sites WHERE turb_id IS NOT NULL)"
SITED = """(
    SELECT * FROM (SELECT DISTINCT * FROM turbine_sites WHERE turb_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY turb_id) = 1 AND isfinite(x) AND isfinite(y))"""
FARM_SIZES = f"(SELECT farm_id, count(*) AS turbines FROM {SITED} GROUP BY farm_id)"
EDGES = f"({edges_sql(SITED)})"

ORIGINS = f"(SELECT DISTINCT {floor_time('target_at')} AS origin FROM cycle_ticks)"
LATEST_ORIGIN = f"(SELECT origin FROM {ORIGINS} ORDER BY origin DESC LIMIT 1)"

TURBINE_WRITES = record_writes_sql(TURBINE)
TURBINE_POINTS = f"(SELECT * FROM {TURBINE_WRITES} QUALIFY seq = max(seq) OVER (PARTITION BY turb_id, ts, field_name))"
FIELD_MEANS = format_per_measure("avg(val) FILTER (field_name = '{m}') AS {m}")
MEASURED_POWER = f"""(
    SELECT turb_id, {floor_time("ts")} + INTERVAL 10 MINUTE AS ts, avg(val) AS measured
    FROM {TURBINE_POINTS} WHERE field_name = 'patv' GROUP BY 1, 2)"""

CURRENT_SERIES = f"""(
    SELECT turb_id, ts, {format_per_measure("arg_max({m}, seq) FILTER (isfinite({m})) AS {m}")} FROM series_log GROUP BY ALL)"""

CURRENT_FORECASTS = """(
    SELECT * FROM forecast_log WHERE isfinite(patv) QUALIFY seq = max(seq) OVER (PARTITION BY turb_id, ts))"""
REQUESTS = f"""(
    SELECT DISTINCT *, {parse_iso_time("time_start")} AS start_at, {parse_iso_time("time_stop")} AS stop_at
    FROM forecast_requests)"""


def look_backs(
    origins: str,
    *,
    as_known: bool = False,
    writes: str = TURBINE_WRITES,
    roster: str = ROSTER,
    measures: Sequence[str] = MEASURES,
    seconds: int = 600,
    slots: int = 144,
) -> str:
    """Return SQL for the resampled, gap-filled series over the ``slots`` slots before each ``origin``."""
    keys = "origin, turb_id"
    return f"""(
    WITH points AS (
        SELECT * FROM {origins} JOIN {writes} ON ts >= origin - to_seconds({slots * seconds}) AND ts < origin
        WHERE {"written_at <= origin" if as_known else "true"}
        QUALIFY seq = max(seq) OVER (PARTITION BY origin, turb_id, ts, field_name)),
    means AS (
        SELECT origin, turb_id, CAST(floor((epoch(ts) - epoch(origin)) / {seconds}) AS INT) + {slots} + 1 AS pos,
               {format_per_measure("avg(val) FILTER (field_name = '{m}') AS {m}", measures)}
        FROM points GROUP BY 1, 2, 3),
    grid AS (
        SELECT * FROM (SELECT origin, turb_id FROM points UNION SELECT origin, turb_id FROM {origins}, {roster}),
                      range({slots + 1}) labels(pos)),
    bridged AS (
        SELECT origin, turb_id, pos, {format_per_measure(interpolate_inner_gaps("means.{m}", keys) + " AS {m}", measures)}
        FROM grid LEFT JOIN means USING (origin, turb_id, pos))
    SELECT origin, turb_id, origin + to_seconds((pos - {slots}) * {seconds}) AS ts,
           {format_per_measure(forward_backward_fill("bridged.{m}", keys) + " AS {m}", measures)}
    FROM bridged WHERE pos < {slots})"""
