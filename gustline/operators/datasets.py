"""Prepared datasets: a gap-filled, equal-length time series for every sited turbine in a farm.

Series length is unbounded, so a full series is never collected into one task. It is stored as *strips*: one
row per turbine and time block, with an array column for each measure. Each strip is interpolated independently
from its own lines and its *anchors*, the nearest non-null values in the preceding and following strips.
Anchors are propagated by a window function over small per-strip summary rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import TURBINE, RecordType
from gustline.operators.history import DATASET_KEY, get_valid_lines, cast_measures
from gustline.operators.sites import (
    MIN_TURBINES,
    replicate_per_turbine,
    group_turbines,
    explode_turbine_groups,
)
from gustline.runtime import aggregate, limit_arrow_batch_size, quoted, run_concurrently
from gustline.sources.tables import columns_ddl
from gustline.sources.workspace import materialize

#: Slots per block, which caps the length of a strip. Just over seven months of ten-minute slots.
BLOCK_SLOTS = 32_768

SERIES_KEY = (*DATASET_KEY, "turb_id")
_STRIP_KEY = [*SERIES_KEY, "block"]


@dataclass(frozen=True)
class Datasets:
    """Prepared datasets for multiple farms.

    ``strips`` contains ``farm_id``, ``file_no``, ``turb_id``, the dataset's ``turbines`` and ``positions``
    counts, the strip's ``first_pos``, and equal-length arrays for ``slots`` and each measure.
    ``summary`` has one row per dataset, including rejected ones, with ``turbines``, ``positions`` and the
    rejection reason ``refusal``, which is null for the datasets in ``strips``. ``lines_by_file`` holds the
    input line count per file number, used to choose downstream parallelism. If the source has its own time
    column, ``times`` maps each ``slot`` to its original ``time``.
    """

    strips: DataFrame
    summary: DataFrame
    sited: DataFrame
    record: RecordType
    lines_by_file: dict[int, int]
    times: DataFrame | None = None

    def where(self, condition: str) -> Datasets:
        """Filter datasets by a SQL condition on ``farm_id``, ``file_no``, ``turbines`` and ``positions``."""
        return replace(
            self,
            strips=self.strips.where(condition),
            summary=self.summary.where(condition),
        )

    def without(self, excluded_features: Sequence[str]) -> Datasets:
        """Return the datasets with the given features dropped."""
        record = self.record.without(excluded_features)
        return replace(
            self,
            strips=self.strips.drop(*set(self.record.measures) - set(record.measures)),
            record=record,
        )

    def rows(self) -> DataFrame:
        """Explode to one row per dataset, turbine and ``pos``, with ``slot`` and the measures aliased by title."""
        exploded = self.strips.selectExpr("*", "posexplode(slots) AS (i, slot)")
        measure_exprs = [
            f"{m}[i] AS {quoted(title)}" for m, title in self.record.title_of.items()
        ]
        return exploded.selectExpr(
            *SERIES_KEY, "first_pos + i AS pos", "slot", *measure_exprs
        )

    def sample_counts(self, span: int) -> DataFrame:
        """Count the ``samples`` in each accepted dataset with at least ``span`` positions."""
        eligible = self.summary.where(f"refusal IS NULL AND positions >= {span}")
        return eligible.selectExpr(
            *DATASET_KEY, "turbines", f"positions - {span} + 1 AS samples"
        )


def strip_schema(record: RecordType) -> str:
    return (
        "farm_id bigint, file_no int, turb_id string, turbines bigint, positions bigint, first_pos bigint, "
        f"slots array<bigint>, {columns_ddl(record.measures, 'array<double>')}"
    )


def _group_into_strips(
    lines: DataFrame, measures: Sequence[str], block_slots: int
) -> DataFrame:
    """Group lines into unsorted, unfilled strips, with a non-null count for each measure."""
    block_expr = f"(slot - pmod(slot, {block_slots})) div {block_slots} AS block"
    return aggregate(
        lines.selectExpr("*", block_expr).repartition(*_STRIP_KEY),
        _STRIP_KEY,
        f"collect_list(struct(slot, {', '.join(measures)})) AS lines",
        "count(*) AS line_count",
        *[f"count({m}) AS {m}_known" for m in measures],
    )


def _build_slot_index(strips: DataFrame) -> DataFrame:
    """Return the distinct ``slots`` and ``first_pos`` per dataset and block, with the dataset's total ``positions``.

    Positions come from a running sum over blocks, so no task has to sort a dataset's entire time axis.
    """
    occupied_slots = strips.selectExpr(
        *DATASET_KEY, "block", "explode(lines.slot) AS slot"
    )
    blocks = aggregate(
        occupied_slots,
        [*DATASET_KEY, "block"],
        "sort_array(collect_set(slot)) AS slots",
    )
    dataset_window = f"PARTITION BY {', '.join(DATASET_KEY)}"
    return blocks.selectExpr(
        "*",
        f"sum(size(slots)) OVER ({dataset_window} ORDER BY block) - size(slots) AS first_pos",
        f"sum(size(slots)) OVER ({dataset_window}) AS positions",
    )


def _validate_datasets(strips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each dataset's farm size (``turbines``) and rejection reason (``refusal``, null if valid)."""
    has_all_measures = " AND ".join(f"sum({m}_known) > 0" for m in measures)
    turbine_status = aggregate(
        strips, [*SERIES_KEY, "turbines"], f"{has_all_measures} AS working"
    )
    counts = aggregate(
        turbine_status,
        [*DATASET_KEY, "turbines"],
        "count(*) AS reporting",
        "count_if(working) AS working",
    )
    reason_expr = f"""CASE WHEN turbines < {MIN_TURBINES} THEN 'too_few_turbines'
                       WHEN reporting < turbines THEN 'turbine_without_series'
                       WHEN working < turbines THEN 'dead_sensor' END AS refusal"""
    return counts.selectExpr(*DATASET_KEY, "turbines", reason_expr)


def _find_interpolation_anchors(
    unfilled: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Find each measure's nearest non-null values before and after each strip, along with their positions."""
    non_null_exprs = [
        f"filter(transform(lines, l -> struct(l.slot, l.{m} AS val)), c -> c.val IS NOT NULL)"
        for m in measures
    ]
    endpoints = unfilled.selectExpr(
        "*", f"posexplode(array({', '.join(non_null_exprs)})) AS (measure, known)"
    ).selectExpr("*", "array_min(known) AS earliest", "array_max(known) AS latest")

    def anchor_sql(column: str) -> str:
        pos_expr = f"first_pos + array_position(slots, {column}.slot) - 1"
        return f"if({column} IS NULL, NULL, struct(measure, {pos_expr} AS pos, {column}.val)) AS {column}"

    candidates = endpoints.selectExpr(
        *_STRIP_KEY, "measure", anchor_sql("earliest"), anchor_sql("latest")
    )
    window = f"PARTITION BY {', '.join(SERIES_KEY)}, measure ORDER BY block"
    anchors_expr = f"array(lag(latest) IGNORE NULLS OVER ({window}), lead(earliest) IGNORE NULLS OVER ({window}))"
    anchors = candidates.selectExpr(*_STRIP_KEY, f"{anchors_expr} AS around")
    return aggregate(
        anchors,
        _STRIP_KEY,
        "filter(flatten(collect_list(around)), a -> a IS NOT NULL) AS anchors",
    )


def _fill_strip(strip: pa.RecordBatch, measures: Sequence[str]) -> Iterator[np.ndarray]:
    """Linearly interpolate each measure of a strip. Edge gaps take the nearest value, or 0 if there is none."""
    slots = strip["slots"].flatten().to_numpy()
    lines = strip["lines"].flatten().sort(by="slot")
    anchors = strip["anchors"][0].as_py() or []
    target_pos = strip["first_pos"][0].as_py() + np.arange(len(slots))
    line_pos = target_pos[np.searchsorted(slots, lines.field("slot").to_numpy())]
    for measure_idx, name in enumerate(measures):
        raw_values = lines.field(name).to_numpy(zero_copy_only=False)
        is_known = ~np.isnan(raw_values)
        pos = line_pos[is_known]
        values = raw_values[is_known]
        for anchor in anchors:
            if anchor["measure"] == measure_idx:
                insert_idx = np.searchsorted(pos, anchor["pos"])
                pos = np.insert(pos, insert_idx, anchor["pos"])
                values = np.insert(values, insert_idx, anchor["val"])
        yield (
            np.interp(target_pos, pos, values)
            if len(pos)
            else np.zeros(len(target_pos))
        )


def _fill_strips(
    measures: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filled = [
            _fill_strip(batch.slice(row_idx, 1), measures)
            for row_idx in range(len(batch))
        ]
        strips = batch.drop_columns(["lines", "anchors"])
        for name, arrays in zip(measures, zip(*filled)):
            strips = strips.append_column(
                name, pa.array(arrays, pa.list_(pa.float64()))
            )
        yield strips


def build_datasets(
    lines: DataFrame,
    sites: DataFrame,
    record: RecordType,
    *,
    refuse: bool = True,
    block_slots: int = BLOCK_SLOTS,
) -> Datasets:
    """Build datasets from typed ``lines``, which must be unique per dataset, turbine and ``slot``.

    Positions index the slots reported by any sited turbine. A dataset is rejected if its farm is too small for
    a graph or any turbine has an all-null measure. With ``refuse=False``, such measures are filled with 0.

    The input lines are read eagerly, exactly once; the rest of the plan is lazy.
    """
    measures = record.measures
    raw_strips, groups = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_group_into_strips(lines, measures, block_slots)),
        lambda: materialize(group_turbines(sites)),
    )
    sited_strips = raw_strips.join(
        explode_turbine_groups(groups), ["farm_id", "turb_id"]
    )
    blocks = _build_slot_index(sited_strips).join(
        _validate_datasets(sited_strips, measures), list(DATASET_KEY)
    )
    if not refuse:
        blocks = blocks.withColumn("refusal", F.expr("string(NULL)"))
    turbine_blocks = replicate_per_turbine(
        blocks.where("refusal IS NULL"), groups, "file_no", "block"
    )
    unfilled = turbine_blocks.join(raw_strips.hint("merge"), _STRIP_KEY, "left")
    file_stats = aggregate(
        raw_strips,
        ["file_no"],
        "sum(line_count) AS lines",
        "min(block) < max(block) AS long",
    ).collect()
    # Anchors are only needed for series that span multiple blocks.
    if any(row.long for row in file_stats):
        unfilled = unfilled.join(
            _find_interpolation_anchors(
                unfilled.where("size(slots) < positions"), measures
            ),
            _STRIP_KEY,
            "left",
        )
    else:
        unfilled = unfilled.selectExpr("*", "NULL AS anchors")
    unfilled = unfilled.select(
        *SERIES_KEY, "turbines", "positions", "first_pos", "slots", "lines", "anchors"
    )
    strips = limit_arrow_batch_size(unfilled).mapInArrow(
        partial(_fill_strips, measures), strip_schema(record)
    )
    summary = blocks.where("first_pos = 0").select(
        *DATASET_KEY, "turbines", "positions", "refusal"
    )
    return Datasets(
        strips, summary, sites, record, {row.file_no: row.lines for row in file_stats}
    )


def build_history_datasets(
    history: DataFrame,
    sites: DataFrame,
    record: RecordType = TURBINE,
    block_slots: int = BLOCK_SLOTS,
) -> Datasets:
    """Build a dataset per history file, deduplicating by turbine and slot and keeping the entire last line."""
    latest_expr = f"max_by(struct({', '.join(record.measures)}), line_id) AS cells"
    deduplicated = aggregate(
        get_valid_lines(history, record), [*SERIES_KEY, "slot"], latest_expr
    ).select(*SERIES_KEY, "slot", "cells.*")
    return build_datasets(
        cast_measures(deduplicated, record), sites, record, block_slots=block_slots
    )


def refused_datasets(
    history: DataFrame, summary: DataFrame, span: int = 1
) -> DataFrame:
    """Return the datasets that were rejected or have fewer than ``span`` positions, with the ``reason``."""
    reason_expr = f"""CASE WHEN positions IS NULL THEN 'no_usable_lines'
                      WHEN refusal IS NOT NULL THEN refusal
                      WHEN positions < {span} THEN 'too_short' END AS reason"""
    dataset_status = (
        history.select(*DATASET_KEY).distinct().join(summary, list(DATASET_KEY), "left")
    )
    return dataset_status.selectExpr(*DATASET_KEY, reason_expr).where(
        "reason IS NOT NULL"
    )
