"""Forecast origins: the slot-aligned start times of forecast cycles, as epoch seconds.

Jobs collect their origins first and embed them in the plan as literals, so the time filter can be pushed down
to the scan. There is at most one origin per time slot, regardless of fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import TURBINE
from gustline.functions.time import Time, bucket_index, epoch_seconds


def floor_to_slot(time: Time, slot_seconds: int = TURBINE.slot_seconds) -> int:
    """Round ``time`` down to a slot boundary, in epoch seconds."""
    return epoch_seconds(time) // slot_seconds * slot_seconds


def get_due_origins(
    ticks: DataFrame, slot_seconds: int = TURBINE.slot_seconds
) -> list[int]:
    """Return the distinct origins requested by ``ticks``, in ascending order."""
    buckets = (
        ticks.selectExpr(bucket_index("target_at", slot_seconds)).distinct().collect()
    )
    return sorted(bucket * slot_seconds for (bucket,) in buckets)


def latest_origin(
    ticks: DataFrame, slot_seconds: int = TURBINE.slot_seconds
) -> int | None:
    """Return the latest origin requested by ``ticks``, or None if there are no ticks."""
    return ticks.selectExpr(
        f"{bucket_index('max(target_at)', slot_seconds)} * {slot_seconds}"
    ).first()[0]


def get_next_origin(
    series: DataFrame, slot_seconds: int = TURBINE.slot_seconds
) -> int | None:
    """Return the end of the latest non-empty bucket in ``series``, or None if there are no rows."""
    return series.selectExpr(
        f"({bucket_index('max(ts)', slot_seconds)} + 1) * {slot_seconds}"
    ).first()[0]
