"""DuckDB reference queries for the jobs in ``graph``."""

from gustline.plans.terms_sql import (
    CURRENT_SERIES,
    EDGES,
    FARM_SIZES,
    LATEST_ORIGIN,
    SITED,
    TURBINE_POINTS,
    floor_time,
)

LOCATION_REPORT = f"""
SELECT farm_id, count(*) AS site_rows, count(*) FILTER (turb_id IS NULL) AS null_ids,
       count(*) FILTER (mentions > 1) AS repeated_ids,
       count(*) FILTER ((isfinite(x) AND isfinite(y)) IS NOT TRUE) AS bad_coordinates,
       coalesce(any_value(turbines), 0) AS sited_turbines,
       null_ids + repeated_ids + bad_coordinates = 0 AND site_rows >= 2 AS passes
FROM (SELECT *, count(turb_id) OVER (PARTITION BY turb_id) AS mentions FROM turbine_sites)
LEFT JOIN {FARM_SIZES} USING (farm_id) GROUP BY farm_id
"""

EDGE_TABLE = f"SELECT farm_id, src, dst, dist, sigma, weight FROM {EDGES}"

COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT src, dst FROM {EDGES} WHERE weight > 0),
reached AS (
    SELECT turb_id, farm_id, turb_id AS other FROM {SITED}
    UNION SELECT turb_id, farm_id, dst FROM reached JOIN links ON other = src)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT turb_id, farm_id, min(other) AS component FROM reached GROUP BY ALL)
"""

NEIGHBOUR_POWER = f"""
WITH power AS (SELECT farm_id, turb_id, ts, patv FROM {CURRENT_SERIES} JOIN {SITED} USING (turb_id))
SELECT dst AS turb_id, times.ts, edges.farm_id, any_value(own.patv) AS own_patv,
       avg(weight * coalesce(other.patv, 0)) AS neighbour_patv
FROM {EDGES} edges JOIN (SELECT DISTINCT farm_id, ts FROM power) times USING (farm_id)
LEFT JOIN power own ON own.turb_id = dst AND own.ts = times.ts
LEFT JOIN power other ON other.turb_id = src AND other.ts = times.ts
GROUP BY 1, 2, 3
"""

INPUT_COVERAGE = f"""
WITH buckets AS (
    SELECT DISTINCT turb_id, {floor_time("ts")} AS bucket FROM {TURBINE_POINTS}, {LATEST_ORIGIN}
    WHERE field_name = 'patv' AND ts >= origin - INTERVAL 24 HOUR AND ts < origin),
own AS (
    SELECT turb_id, farm_id, count(bucket) / 144 AS own_coverage
    FROM {SITED} CROSS JOIN {LATEST_ORIGIN} LEFT JOIN buckets USING (turb_id) GROUP BY ALL)
SELECT own.*, count(weight) AS neighbours, coalesce(sum(weight), 0) AS weight_sum,
       sum(weight * other.own_coverage) / sum(weight) AS neighbour_coverage
FROM own LEFT JOIN {EDGES} ON dst = own.turb_id AND weight > 0 LEFT JOIN own other ON src = other.turb_id
GROUP BY ALL
"""
