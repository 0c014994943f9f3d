"""Validate farm history file lines, assign their time slots and parse their measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import TURBINE, RecordType
from gustline.functions.numbers import full_match, parse_number
from gustline.operators.quality import require_columns
from gustline.operators.sites import MIN_TURBINES, get_farm_sizes
from gustline.runtime import aggregate
from gustline.sources.workspace import materialize

#: Each dataset corresponds to one history file from one farm.
DATASET_KEY = ("farm_id", "file_no")

SLOTS_PER_DAY = 144

# Matches zero-padded ten-minute labels from 00:00 to 23:50.
_TIME_LABEL_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5]0"
_IS_VALID_LINE = f"(turb_id IS NOT NULL AND day_no IS NOT NULL AND {full_match('tmstamp', _TIME_LABEL_PATTERN)} IS TRUE)"


def get_invalid_lines(history: DataFrame) -> DataFrame:
    """Return the original lines that lack a turbine ID, day or valid time label, with a ``reason`` column."""
    reason_expr = """CASE WHEN turb_id IS NULL THEN 'null_turb_id'
                     WHEN day_no IS NULL THEN 'null_day'
                     ELSE 'bad_time_label' END AS reason"""
    return history.where(f"NOT {_IS_VALID_LINE}").selectExpr("*", reason_expr)


def get_valid_lines(history: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Return lines with a turbine ID and a valid time. ``slot`` counts ten-minute steps from the start of day 0."""
    slot_expr = f"bigint(day_no) * {SLOTS_PER_DAY} + int(substr(tmstamp, 1, 2)) * 6 + int(substr(tmstamp, 4, 1)) AS slot"
    return history.where(_IS_VALID_LINE).selectExpr(
        "line_id", *DATASET_KEY, "turb_id", slot_expr, *record.measures
    )


def cast_measures(lines: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Parse the measure columns as numbers. Unparseable and non-finite values become null."""
    return lines.withColumns({m: F.expr(parse_number(m)) for m in record.measures})


def get_first_slots(history: DataFrame) -> DataFrame:
    """Return each dataset's ``first_slot``, the start of the earliest day in any of its lines."""
    # Materializing gives the table a known size, so Spark can choose joins that avoid shuffling the other side.
    return materialize(
        aggregate(
            history, DATASET_KEY, f"bigint(min(day_no)) * {SLOTS_PER_DAY} AS first_slot"
        )
    )


def rebase_slots(df: DataFrame, history: DataFrame) -> DataFrame:
    """Make ``slot`` relative to the start of the dataset's earliest day in ``history``."""
    columns = [
        "slot - first_slot AS slot" if name == "slot" else name for name in df.columns
    ]
    return df.join(get_first_slots(history), list(DATASET_KEY)).selectExpr(*columns)


def require_history_columns(history: DataFrame, record: RecordType = TURBINE) -> None:
    """Raise unless the ID, time and target columns and at least one other measure are present."""
    require_columns(
        history,
        ["line_id", *DATASET_KEY, "turb_id", "day_no", "tmstamp", *record.targets],
        and_more=True,
    )


def build_cell_report(history: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Profile each dataset and measure: empty and invalid cells, turbines with no valid values, and min/max."""
    measures = record.measures
    parsed = history.where(_IS_VALID_LINE).selectExpr(
        *DATASET_KEY,
        "turb_id",
        *measures,
        *[f"{parse_number(m)} AS {m}_number" for m in measures],
    )
    stats_exprs = [
        f"""struct('{m}' AS measure, count_if({m} != '') AS written, count({m}_number) AS known,
                   min({m}_number) AS lowest, max({m}_number) AS highest)"""
        for m in measures
    ]
    turbine_stats = aggregate(
        parsed,
        [*DATASET_KEY, "turb_id"],
        "count(*) AS line_count",
        f"array({', '.join(stats_exprs)}) AS tallies",
    )
    return aggregate(
        turbine_stats.selectExpr(*DATASET_KEY, "line_count", "inline(tallies)"),
        [*DATASET_KEY, "measure"],
        "sum(line_count) AS valid_lines",
        "sum(line_count - written) AS empty_cells",
        "sum(written - known) AS junk_cells",
        "count_if(known = 0) AS dead_turbines",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )


def build_coverage_report(history: DataFrame, sites: DataFrame, span: int) -> DataFrame:
    """Report, per dataset, whether all sited turbines have equal-length series of at least ``span`` slots.

    Occupied slots are packed into 64-bit masks, reducing the row count by up to 64x before the first shuffle.
    """
    keys = list(DATASET_KEY)
    turbine_masks = aggregate(
        get_valid_lines(history),
        [*keys, "turb_id", "shiftright(slot, 6) AS word"],
        "bit_or(shiftleft(1L, int(slot & 63))) AS mask",
    ).join(
        sites.selectExpr("farm_id", "turb_id", "true AS located"),
        ["farm_id", "turb_id"],
        "left",
    )
    dataset_masks = aggregate(
        turbine_masks, [*keys, "word"], "bit_or(if(located, mask, 0L)) AS mask"
    )
    series_lengths = aggregate(
        turbine_masks,
        [*keys, "turb_id", "located"],
        "sum(bit_count(mask)) AS slot_count",
    )
    counts = aggregate(
        series_lengths.join(
            aggregate(dataset_masks, keys, "sum(bit_count(mask)) AS positions"), keys
        ),
        keys,
        "count(located) AS with_series",
        "count_if(located IS NULL) AS without_location",
        "max(positions) AS positions",
        "count_if(located AND slot_count < positions) AS short_series",
    )
    datasets = history.select(*keys).distinct()
    report = (
        datasets.join(get_farm_sizes(sites), "farm_id", "left")
        .join(counts, keys, "left")
        .fillna(0)
    )
    return report.selectExpr(
        *keys,
        "turbines AS sited_turbines",
        "turbines - with_series AS without_series",
        "without_location",
        "positions",
        "short_series",
        f"positions >= {span} AND turbines >= {MIN_TURBINES} AS enough_for_sample",
    )
