"""Raw points (one row per field of a reading) and wide readings (one column per measure).

Every operator starts with an aggregation keyed by turbine *and time*. This combines the fields of a reading
before the shuffle, and avoids skew by distributing a high-volume turbine across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import TURBINE, RecordType
from gustline.functions.numbers import is_finite
from gustline.functions.time import ceil_bucket_index, bucket_end, bucket_index
from gustline.functions.versions import newest
from gustline.runtime import aggregate

READING_KEY = ("turb_id", "ts")

#: The turbine record type restricted to the power output measure.
POWER_RECORD = TURBINE.without(name for name in TURBINE.measures if name != "patv")


def record_filter_sql(record: RecordType) -> str:
    """Build a SQL predicate matching points with a finite value for one of the record type's measures."""
    fields = ", ".join(map(repr, record.measures))
    return f"(measurement = '{record.measurement}' AND field_name IN ({fields}) AND {is_finite('val')})"


def filter_record_points(points: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Return the record type's finite points, including overwritten ones. ``field_no`` is the measure's index."""
    cases = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(record.measures)
    )
    return points.where(record_filter_sql(record)).selectExpr(
        "*", f"CASE field_name {cases} END AS field_no"
    )


def to_points(readings: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Unpivot wide readings into one point per non-null measure, repeating the other columns."""
    id_columns = [name for name in readings.columns if name not in record.measures]
    points = readings.unpivot(
        id_columns, list(record.measures), "field_name", "val"
    ).where("val IS NOT NULL")
    return points.selectExpr("*", f"'{record.measurement}' AS measurement")


def _latest_value_exprs(points: DataFrame, record: RecordType) -> list[str]:
    precedence = [name for name in ("message_id", "seq") if name in points.columns]
    return [
        f"{newest('val', precedence, f'field_no = {i}')} AS {name}"
        for i, name in enumerate(record.measures)
    ]


def get_current_readings(points: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Pivot points into one wide row per turbine and time, keeping the latest finite value of each field."""
    return aggregate(
        filter_record_points(points, record),
        READING_KEY,
        *_latest_value_exprs(points, record),
        "max(seq) AS last_seq",
    )


def get_partial_readings(
    points: DataFrame, record: RecordType, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return wide readings with each latest value's ``<measure>_seq``, so they can be merged with others later."""
    seq_exprs = [
        f"max(if(field_no = {i}, seq, NULL)) AS {name}_seq"
        for i, name in enumerate(record.measures)
    ]
    return aggregate(
        filter_record_points(points, record),
        keys,
        *_latest_value_exprs(points, record),
        *seq_exprs,
    )


def build_reading_versions(
    points: DataFrame, record: RecordType, slots: int
) -> DataFrame:
    """Build the point-in-time versions of each reading for look-backs of ``slots`` slots.

    The cycle whose origin is slot boundary ``b`` sees the row with ``known_from <= b < known_until``:
    the reading built only from points with ``written_at`` up to that origin. Writes are first merged
    per arrival slot, so cycles see at most ``slots`` versions however often a reading was resent.
    The last version, marked ``_latest``, may have arrived too late to be visible to any cycle.
    """
    bucket = bucket_index("ts", record.slot_seconds)
    first_visible = f"greatest({ceil_bucket_index('written_at', record.slot_seconds)}, {bucket} + 1)"
    known_from = f"least({first_visible}, {bucket} + {slots + 1}) AS known_from"
    partial_readings = get_partial_readings(
        points, record, [*READING_KEY, known_from]
    ).selectExpr("*", f"{bucket} AS bucket")
    window_spec = "PARTITION BY turb_id, bucket, ts ORDER BY known_from"
    # Partition by ``bucket`` so the versions can be averaged without another shuffle.
    return partial_readings.repartition("turb_id", "bucket").selectExpr(
        *READING_KEY,
        "bucket",
        "known_from",
        f"coalesce(lead(known_from) OVER ({window_spec}), bucket + {slots + 1}) AS known_until",
        f"lead(known_from) OVER ({window_spec}) IS NULL AS _latest",
        *[
            f"max_by({m}, {m}_seq) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {m}"
            for m in record.measures
        ],
    )


def compute_measured_power(points: DataFrame) -> DataFrame:
    """Compute ``measured``, each turbine's mean power in the bucket ending at ``ts``."""
    keys = ["turb_id", f"{bucket_end('ts', POWER_RECORD.slot_seconds)} AS ts"]
    return aggregate(
        get_current_readings(points, POWER_RECORD), keys, "avg(patv) AS measured"
    )
