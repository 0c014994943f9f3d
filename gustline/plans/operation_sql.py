"""DuckDB SQL reference queries for the jobs in ``operation``."""

REMOVABLE_VERSIONS = """
WITH versions AS (
    SELECT 'raw' AS store, ts, [measurement, turb_id, field_name] AS series, isfinite(val) AS usable FROM raw_points
    UNION ALL SELECT 'series', ts, [turb_id], true FROM series_log
    UNION ALL SELECT 'forecast', ts, [turb_id], isfinite(patv) FROM forecast_log)
SELECT store, CAST(ts AS DATE) AS store_date, count(*) AS versions,
       count(DISTINCT (series, ts)) FILTER (usable) AS current_rows, 0::BIGINT AS held,
       count(*) - current_rows AS removable, NULL::VARCHAR AS held_by, NULL::TIMESTAMPTZ AS held_at
FROM versions GROUP BY store, store_date
"""
