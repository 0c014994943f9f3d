"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from gustline.plans.terms_sql import (
    MEASURE_COLUMNS,
    CURRENT_FORECASTS,
    FIELD_MEANS,
    MEASURED_POWER,
    ORIGINS,
    REQUESTS,
    ROSTER,
    SITED,
    TURBINE_POINTS,
    floor_time,
    look_backs,
)

BUCKET_MEANS = f"""
SELECT turb_id, {floor_time("ts")} + INTERVAL 10 MINUTE AS bucket_end, count(*) AS points, {FIELD_MEANS}
FROM {TURBINE_POINTS} GROUP BY ALL
"""

TURBINE_STATUS = f"""
SELECT turb_id, turb_id IN {ROSTER} AS in_roster, last_ts, last_patv,
       CASE WHEN last_ts IS NULL THEN 'never'
            WHEN last_ts < (SELECT max(written_at) FROM raw_points) - INTERVAL 24 HOUR THEN 'silent'
            ELSE 'reporting' END AS status
FROM (SELECT turb_id, max(ts) AS last_ts, arg_max(val, ts) FILTER (field_name = 'patv') AS last_patv
      FROM {TURBINE_POINTS} FULL JOIN {ROSTER} USING (turb_id) GROUP BY ALL)
"""

LATEST_FORECASTS = f"SELECT turb_id, ts, seq, issued_at, patv FROM {CURRENT_FORECASTS}"

ANSWERS_AS_RECEIVED = f"""
SELECT request_id, turb_id, ts, arg_max(issued_at, seq) AS issued_at, arg_max(patv, seq) AS patv
FROM {REQUESTS} JOIN {SITED} USING (farm_id) JOIN forecast_log USING (turb_id)
WHERE start_at <= ts AND ts < stop_at AND isfinite(patv) AND issued_at <= received_at GROUP BY ALL
"""

HOURLY_ERRORS = f"""
SELECT farm_id, {floor_time("ts", 3600)} AS hour_start, count(*) AS pairs,
       avg(abs(patv - measured)) AS mae, avg(pow(patv - measured, 2)) AS mse
FROM {CURRENT_FORECASTS} JOIN {SITED} USING (turb_id) JOIN {MEASURED_POWER} USING (turb_id, ts) GROUP BY ALL
"""

REPAIRED_SERIES = f"""
SELECT turb_id, ts, origin AS issued_at, CAST(count(*) OVER label AS INT) AS writes, {MEASURE_COLUMNS}
FROM {look_backs(ORIGINS, as_known=True)} WINDOW label AS (PARTITION BY turb_id, ts)
QUALIFY origin = max(origin) OVER label
"""
