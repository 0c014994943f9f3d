"""DuckDB reference queries for the jobs in ``history``."""

from gustline.plans.terms_sql import (
    MEASURE_COLUMNS,
    FARM_SIZES,
    SITED,
    format_per_measure,
    interpolate_all_gaps,
    parse_number,
)

_VALID_LINES = """(
    SELECT *, 144 * (CAST(day_no AS BIGINT) - min(day_no) OVER (PARTITION BY farm_id, file_no))
              + 6 * TRY_CAST(tmstamp[1:2] AS INT) + TRY_CAST(tmstamp[4:5] AS INT) // 10 AS slot
    FROM history_rows
    QUALIFY turb_id IS NOT NULL AND day_no IS NOT NULL AND regexp_full_match(tmstamp, '([01][0-9]|2[0-3]):[0-5]0'))"""

TYPED_LINES = f"SELECT line_id, farm_id, file_no, turb_id, slot, {format_per_measure(parse_number('{m}') + ' AS {m}')} FROM {_VALID_LINES}"

CELL_REPORT = f"""
WITH cells AS (
    SELECT *, {parse_number("cell")} AS known, count(known) OVER (PARTITION BY farm_id, file_no, turb_id, measure) = 0 AS dead
    FROM {_VALID_LINES} UNPIVOT INCLUDE NULLS (cell FOR measure IN ({MEASURE_COLUMNS})))
SELECT farm_id, file_no, measure, count(*) AS valid_lines,
       count(*) FILTER (coalesce(cell, '') = '') AS empty_cells,
       count(*) FILTER (cell != '' AND known IS NULL) AS junk_cells,
       count(DISTINCT turb_id) FILTER (dead) AS dead_turbines, min(known) AS lowest, max(known) AS highest
FROM cells GROUP BY ALL
"""

COVERAGE_REPORT = f"""
WITH lines AS (
    SELECT DISTINCT farm_id, file_no, turb_id, slot, x IS NOT NULL AS located
    FROM {_VALID_LINES} LEFT JOIN {SITED} USING (farm_id, turb_id)),
lengths AS (SELECT farm_id, file_no, count(DISTINCT slot) AS length FROM lines WHERE located GROUP BY ALL),
series AS (SELECT farm_id, file_no, turb_id, located, count(*) AS slots FROM lines GROUP BY ALL)
SELECT farm_id, file_no, coalesce(any_value(turbines), 0) AS sited_turbines,
       sited_turbines - count(*) FILTER (located) AS without_series,
       count(*) FILTER (NOT located) AS without_location, coalesce(any_value(length), 0) AS positions,
       count(*) FILTER (located AND slots < length) AS short_series,
       positions >= 156 AND sited_turbines >= 2 AS enough_for_sample
FROM (SELECT DISTINCT farm_id, file_no FROM history_rows) LEFT JOIN {FARM_SIZES} USING (farm_id)
LEFT JOIN lengths USING (farm_id, file_no) LEFT JOIN series USING (farm_id, file_no)
GROUP BY farm_id, file_no
"""

PREPARED_SERIES = f"""
WITH kept AS (
    SELECT * FROM ({TYPED_LINES}) SEMI JOIN {SITED} USING (farm_id, turb_id)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY farm_id, file_no, turb_id, slot)),
axis AS (
    SELECT *, row_number() OVER (PARTITION BY farm_id, file_no ORDER BY slot) - 1 AS pos
    FROM (SELECT DISTINCT farm_id, file_no, slot FROM kept)),
filled AS (
    SELECT farm_id, file_no, turb_id, pos, slot, {format_per_measure(interpolate_all_gaps("kept.{m}", "file_no, turb_id") + " AS {m}")}
    FROM axis JOIN {SITED} USING (farm_id) LEFT JOIN kept USING (farm_id, file_no, turb_id, slot)),
accepted AS (
    SELECT farm_id, file_no FROM filled GROUP BY ALL
    HAVING count(DISTINCT turb_id) >= 2 AND {format_per_measure("count({m}) = count(*)", separator=" AND ")})
SELECT * FROM filled SEMI JOIN accepted USING (farm_id, file_no)
"""

DAILY_MATRICES = f"""
SELECT farm_id, file_no, turb_id, slot // 144 AS day_index, min(pos) AS first_pos,
       list([{MEASURE_COLUMNS}] ORDER BY pos) AS feat, list(patv ORDER BY pos) AS target
FROM ({PREPARED_SERIES}) GROUP BY ALL
"""

SLIDING_SAMPLES = f"""
SELECT farm_id, file_no, pos AS sample_id, turb_id,
       list([wspd, patv]) OVER (series ROWS BETWEEN CURRENT ROW AND 143 FOLLOWING) AS feat,
       list(patv) OVER (series ROWS BETWEEN 144 FOLLOWING AND 155 FOLLOWING) AS target
FROM ({PREPARED_SERIES}) WINDOW series AS (PARTITION BY file_no, turb_id ORDER BY pos) QUALIFY len(target) = 12
"""

WINDOWS_AT_48 = f"""
SELECT farm_id, file_no, turb_id,
       if(max(pos) >= 191, list([{MEASURE_COLUMNS}] ORDER BY pos) FILTER (pos BETWEEN 48 AND 191), NULL) AS feat,
       if(max(pos) >= 203, list(patv ORDER BY pos) FILTER (pos BETWEEN 192 AND 203), NULL) AS target,
       feat IS NOT NULL AND target IS NOT NULL AS in_bounds
FROM ({PREPARED_SERIES}) GROUP BY farm_id, file_no, turb_id
"""

SPLIT_BY_TIME = f"""
SELECT farm_id, file_no, sample_id,
       CASE WHEN sample_id >= samples * 4 // 5 THEN 'validation' WHEN sample_id >= train_samples THEN 'gap'
            ELSE 'train' END AS subset,
       samples, train_samples
FROM (SELECT *, unnest(range(samples)) AS sample_id, greatest(samples * 4 // 5 - 11, 0) AS train_samples
      FROM (SELECT farm_id, file_no, max(pos) - 154 AS samples FROM ({PREPARED_SERIES}) GROUP BY ALL))
"""
