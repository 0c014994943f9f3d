"""DuckDB SQL reference queries for the jobs in ``raw_store``."""

from gustline.plans.terms_sql import (
    FIELD_MEANS,
    LATEST_ORIGIN,
    ORIGINS,
    ROSTER,
    TURBINE_POINTS,
    TURBINE_WRITES,
    floor_time,
)

COMPACTED_READINGS = f"SELECT turb_id, ts, {FIELD_MEANS}, max(seq) AS last_seq FROM {TURBINE_POINTS} GROUP BY ALL"

RAW_WINDOW = f"""
WITH points AS (
    SELECT *, {floor_time("ts")} + INTERVAL 10 MINUTE AS bucket_end
    FROM {TURBINE_POINTS}, {LATEST_ORIGIN} WHERE ts >= origin - INTERVAL 24 HOUR AND ts < origin),
grid AS (
    SELECT turb_id, origin - to_minutes(10 * i) AS bucket_end
    FROM (SELECT DISTINCT turb_id, origin FROM points), range(144) buckets(i))
SELECT turb_id, bucket_end, {FIELD_MEANS} FROM grid LEFT JOIN points USING (turb_id, bucket_end) GROUP BY ALL
"""

SILENT_TURBINES = f"""
SELECT origin AS issued_at, turb_id, max(ts) FILTER (ts < origin) AS last_seen
FROM {ORIGINS} CROSS JOIN {ROSTER} LEFT JOIN {TURBINE_POINTS} USING (turb_id)
GROUP BY origin, turb_id HAVING count(*) FILTER (ts >= origin - INTERVAL 24 HOUR AND ts < origin) = 0
"""

REPORTING_GAPS = f"""
SELECT turb_id, gap_start, gap_end, CAST((epoch(gap_end) - epoch(gap_start)) / 600 AS BIGINT) AS empty_buckets
FROM (SELECT turb_id, bucket + INTERVAL 10 MINUTE AS gap_start,
             lead(bucket) OVER (PARTITION BY turb_id ORDER BY bucket) AS gap_end
      FROM (SELECT DISTINCT turb_id, {floor_time("ts")} AS bucket FROM {TURBINE_POINTS}))
WHERE gap_end > gap_start
"""

WRITE_HEALTH = f"""
SELECT turb_id, CAST(ts AS DATE) AS reading_date, count(*) AS writes,
       count(*) FILTER (seq < last_seq) AS overwritten, count(*) FILTER (val != last_val) AS corrected,
       count(*) FILTER (delay > 600) AS late, count(*) FILTER (delay > 86400) AS beyond_look_back,
       count(*) FILTER (delay < 0) AS early, max(delay) AS max_delay_s
FROM (SELECT *, CAST(floor(epoch(written_at)) - floor(epoch(ts)) AS BIGINT) AS delay,
             max(seq) OVER point AS last_seq, arg_max(val, seq) OVER point AS last_val
      FROM {TURBINE_WRITES} WINDOW point AS (PARTITION BY turb_id, ts, field_name))
GROUP BY ALL
"""
