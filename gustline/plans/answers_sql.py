"""DuckDB reference queries for the jobs in ``answers``."""

from gustline.plans.terms_sql import CURRENT_FORECASTS, REQUESTS, SITED, format_iso_time

REQUEST_STATUS = f"""
SELECT request_id, start_at, stop_at,
       CASE WHEN time_start IS NULL THEN 'missing_start' WHEN time_stop IS NULL THEN 'missing_stop'
            WHEN start_at < stop_at THEN 'ok' WHEN start_at >= stop_at THEN 'empty_range' ELSE 'bad_time' END AS status
FROM {REQUESTS}
"""

EXPORTED_FORECASTS = f"SELECT turb_id, ts, {format_iso_time('ts')} AS time_text, patv FROM {CURRENT_FORECASTS}"

ANSWERS = f"""
SELECT request_id, turb_id, ts, time_text, patv
FROM {REQUESTS} JOIN {SITED} USING (farm_id) JOIN ({EXPORTED_FORECASTS}) USING (turb_id)
WHERE start_at <= ts AND ts < stop_at
"""

LATEST_HORIZON = f"""
SELECT turb_id, ts, time_text, patv FROM ({EXPORTED_FORECASTS}), (SELECT max(issued_at) AS newest FROM forecast_log)
WHERE ts >= newest AND ts < newest + INTERVAL 2 HOUR
"""
