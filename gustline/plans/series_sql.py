"""DuckDB SQL reference queries for the jobs in ``series``."""

from gustline.config import WEATHER_MAST
from gustline.plans.terms_sql import (
    MEASURE_COLUMNS,
    CURRENT_SERIES,
    FIELD_MEANS,
    LATEST_ORIGIN,
    MEASURES,
    ORIGINS,
    ROSTER,
    TURBINE_POINTS,
    forward_backward_fill,
    format_per_measure,
    forward_fill,
    floor_time,
    interpolate_all_gaps,
    backward_fill,
    look_backs,
    record_writes_sql,
)

LATEST_LOOK_BACK = f"SELECT * EXCLUDE (origin) FROM {look_backs(LATEST_ORIGIN)}"

MERGED_SERIES_STORE = f"""
WITH cycle AS ({LATEST_LOOK_BACK}), stored AS {CURRENT_SERIES}
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN cycle USING (turb_id, ts)
UNION ALL SELECT *, 'replaced' FROM cycle SEMI JOIN stored USING (turb_id, ts)
UNION ALL SELECT *, 'inserted' FROM cycle ANTI JOIN stored USING (turb_id, ts)
"""

MAST_LOOK_BACK = "SELECT * EXCLUDE (origin) FROM " + look_backs(
    f"(SELECT {floor_time('latest.origin', 1800)} AS origin FROM {LATEST_ORIGIN} latest)",
    writes=record_writes_sql(WEATHER_MAST),
    roster=f"(FROM {ROSTER} LIMIT 0)",
    measures=WEATHER_MAST.measures,
    seconds=1800,
    slots=48,
)

DAILY_SERIES = f"""
WITH means AS (
    SELECT turb_id, {floor_time("ts", 86400)} AS midnight, 6 * hour(ts) + minute(ts) // 10 AS pos, {FIELD_MEANS}
    FROM {TURBINE_POINTS} GROUP BY 1, 2, 3),
grid AS (
    SELECT * FROM (SELECT turb_id, midnight FROM means
                   UNION SELECT * FROM {ROSTER}, (SELECT DISTINCT midnight FROM means)),
                  range(144) buckets(pos))
SELECT turb_id, midnight + to_minutes(10 * grid.pos) AS ts,
       {format_per_measure("coalesce(" + interpolate_all_gaps("means.{m}", "turb_id, midnight") + ", 0) AS {m}")}
FROM grid LEFT JOIN means USING (turb_id, midnight, pos)
"""

FILL_PROVENANCE = f"""
WITH known AS (
    SELECT DISTINCT turb_id, field_name AS measure,
           CAST(floor((epoch(ts) - epoch(origin)) / 600) AS BIGINT) + 145 AS pos, pos AS known_pos
    FROM {TURBINE_POINTS}, {LATEST_ORIGIN} WHERE ts >= origin - INTERVAL 24 HOUR AND ts < origin),
grid AS (
    SELECT * FROM (SELECT turb_id FROM known UNION SELECT turb_id FROM {ROSTER}, {LATEST_ORIGIN}),
                  unnest({list(MEASURES)}) measures(measure), range(145) labels(pos)),
ways AS (
    SELECT turb_id, measure, CASE WHEN low = pos THEN 'observed' WHEN low < high THEN 'interpolated'
                                  WHEN low < pos THEN 'carried_forward' WHEN high < 144 THEN 'carried_back'
                                  ELSE 'zero_filled' END AS way
    FROM (SELECT *, {forward_fill("known_pos", "turb_id, measure")} AS low, {backward_fill("known_pos", "turb_id, measure")} AS high
          FROM grid LEFT JOIN known USING (turb_id, measure, pos))
    WHERE pos < 144)
SELECT turb_id, measure,
       CAST(count(*) FILTER (way = 'observed') AS INT) AS observed,
       CAST(count(*) FILTER (way = 'interpolated') AS INT) AS interpolated,
       CAST(count(*) FILTER (way = 'carried_forward') AS INT) AS carried_forward,
       CAST(count(*) FILTER (way = 'carried_back') AS INT) AS carried_back,
       CAST(count(*) FILTER (way = 'zero_filled') AS INT) AS zero_filled
FROM ways GROUP BY ALL
"""

LATE_REPAIRS = f"""
SELECT origin AS issued_at, turb_id, ts, measure, val_then, val_now
FROM (UNPIVOT {look_backs(ORIGINS)} ON {MEASURE_COLUMNS} INTO NAME measure VALUE val_now)
LEFT JOIN (UNPIVOT {look_backs(ORIGINS, as_known=True)} ON {MEASURE_COLUMNS} INTO NAME measure VALUE val_then)
USING (origin, turb_id, ts, measure)
WHERE val_then IS NULL OR abs(val_now - val_then) > 0.000001
"""

SERIES_WINDOW = f"""
WITH stored AS (
    SELECT *, {floor_time("ts")} + INTERVAL 10 MINUTE AS bucket_end, max(bucket_end) OVER () AS origin
    FROM {CURRENT_SERIES} QUALIFY ts >= origin - INTERVAL 24 HOUR),
grid AS (
    SELECT turb_id, origin - to_minutes(10 * i) AS bucket_end
    FROM (SELECT DISTINCT turb_id, origin FROM stored), range(144) buckets(i))
SELECT turb_id, bucket_end, {format_per_measure("avg({m}) AS {m}")}
FROM grid LEFT JOIN stored USING (turb_id, bucket_end) GROUP BY ALL
"""

HOURLY_SERIES = f"""
SELECT turb_id, {floor_time("ts", 3600)} AS hour_start, count(*) AS series_rows, {format_per_measure("avg({m}) AS {m}")}
FROM {CURRENT_SERIES} GROUP BY ALL
"""

LATEST_FEATURES = f"""
WITH newest AS (
    SELECT *, -row_number() OVER (PARTITION BY turb_id ORDER BY ts DESC) AS pos
    FROM {CURRENT_SERIES} QUALIFY pos >= -144)
SELECT turb_id, min(ts) AS first_ts, max(ts) AS last_ts, list(line ORDER BY ts) AS feat
FROM (SELECT turb_id, ts, [{format_per_measure(forward_backward_fill("{m}", "turb_id"))}] AS line FROM newest)
GROUP BY turb_id HAVING count(*) = 144
"""
