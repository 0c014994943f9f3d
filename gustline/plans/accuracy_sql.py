"""DuckDB reference queries for the jobs in ``accuracy``."""

from gustline.plans.terms_sql import (
    CURRENT_FORECASTS,
    FARM_SIZES,
    MEASURED_POWER,
    SITED,
)

POWER_OUTLOOK = f"""
SELECT farm_id, ts, count(*) AS forecast_turbines, sum(patv) AS forecast_kw, count(measured) AS measured_turbines,
       sum(measured) AS measured_kw, count(*) = any_value(turbines) AS complete
FROM {CURRENT_FORECASTS} JOIN {SITED} USING (turb_id) JOIN {FARM_SIZES} USING (farm_id)
LEFT JOIN {MEASURED_POWER} USING (turb_id, ts) GROUP BY farm_id, ts
"""

REVISIONS = """
SELECT turb_id, ts, count(*) AS writes, count(DISTINCT issued_at) AS runs, arg_min(patv, seq) AS first_patv,
       arg_max(patv, seq) AS last_patv, max(change) AS largest_change
FROM (SELECT *, abs(patv - lag(patv) OVER (PARTITION BY turb_id, ts ORDER BY seq)) AS change
      FROM forecast_log WHERE isfinite(patv))
GROUP BY ALL
"""

SERVED_ERRORS = f"""
SELECT turb_id, CAST(floor((epoch(ts) - epoch(issued_at)) / 600) AS BIGINT) AS step, patv - measured AS error
FROM (SELECT * FROM forecast_log WHERE isfinite(patv) QUALIFY seq = max(seq) OVER (PARTITION BY issued_at, turb_id, ts))
JOIN {MEASURED_POWER} USING (turb_id, ts)
"""

ERRORS_BY_STEP = f"""
SELECT farm_id, step, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae, avg(error * error) AS mse
FROM ({SERVED_ERRORS}) JOIN {SITED} USING (turb_id) GROUP BY ALL
"""

WORST_TURBINES = f"""
SELECT farm_id, CAST(row_number() OVER (PARTITION BY farm_id ORDER BY rmse DESC, turb_id) AS INT) AS place,
       turb_id, pairs, rmse
FROM (SELECT farm_id, turb_id, count(*) AS pairs, sqrt(avg(pow(patv - measured, 2))) AS rmse
      FROM {CURRENT_FORECASTS} JOIN {SITED} USING (turb_id) JOIN {MEASURED_POWER} USING (turb_id, ts) GROUP BY ALL)
QUALIFY place <= 5
"""
