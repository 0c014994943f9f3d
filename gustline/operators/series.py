"""Resampling of irregular readings into regular time series.

Readings are averaged per bucket before any grouping by turbine alone, so the largest group a task
processes is a few look-backs or one day, regardless of how many readings a turbine sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import DAY, TURBINE, DEFAULT_WINDOWS, Grid, RecordType
from gustline.functions.numbers import is_finite
from gustline.functions.time import (
    ceil_bucket_index,
    bucket_index,
    bucket_start,
    in_range,
    merge_spans,
)
from gustline.functions.versions import newest
from gustline.operators.fill import (
    backward_fill,
    densify,
    fill_grid,
    forward_fill,
    zero_fill,
)
from gustline.operators.look_backs import (
    BucketSums,
    SeriesSegment,
    compute_bucket_sums,
    collect_sums_sql,
    merge_look_backs,
)
from gustline.operators.points import (
    READING_KEY,
    get_current_readings,
    build_reading_versions,
    filter_record_points,
)
from gustline.runtime import (
    aggregate,
    ddl_to_arrow_schema,
    create_empty_df,
    replicate_rows,
    limit_arrow_batch_size,
    union_all,
)
from gustline.sources.tables import columns_ddl

#: Maximum number of origins per scan of the points. This bounds the buckets collected for one turbine.
ORIGINS_PER_SCAN = 32

#: A task fills the look-backs of this many turbines at a time.
_TURBINES_PER_BATCH = 64


def get_current_series(log: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Deduplicate a series log by turbine and time, keeping the latest finite value of each measure."""
    latest_exprs = [
        f"{newest(m, ['seq'], is_finite(m))} AS {m}" for m in record.measures
    ]
    return aggregate(log, READING_KEY, *latest_exprs, "max(seq) AS seq")


def mean_exprs(record: RecordType) -> list[str]:
    """Build SQL expressions for the mean of each measure. Angles use the arithmetic mean, not the circular mean."""
    return [f"avg({m}) AS {m}" for m in record.measures]


def compute_bucket_means(
    readings: DataFrame, record: RecordType, keys: Sequence[str] = ("turb_id",)
) -> DataFrame:
    """Average the measures per ``keys`` and ``bucket``, the slot index since the epoch."""
    return aggregate(
        readings,
        [*keys, f"{bucket_index('ts', record.slot_seconds)} AS bucket"],
        *mean_exprs(record),
    )


def compute_grid_means(
    readings: DataFrame, record: RecordType, grid: Grid
) -> DataFrame:
    """Average the measures per turbine and non-empty grid ``slot`` (zero-based)."""
    slot = f"int({bucket_index('ts', grid.slot_seconds)} - {grid.start // grid.slot_seconds}) AS slot"
    return aggregate(
        readings.where(in_range("ts", grid.start, grid.stop)),
        ["turb_id", slot],
        *mean_exprs(record),
    )


def resample_to_grid(
    readings: DataFrame, record: RecordType, grid: Grid | None
) -> DataFrame:
    """Return every grid bucket, labelled by its end, for each turbine with a reading in the grid. Gaps stay null."""
    if grid is None:
        return create_empty_df(
            readings.sparkSession,
            f"turb_id string, bucket_end timestamp, {columns_ddl(record.measures)}",
        )
    dense = densify(
        compute_grid_means(readings, record, grid),
        ["turb_id"],
        record.measures,
        grid.slots,
    )
    end = bucket_start(
        f"{grid.start // grid.slot_seconds} + pos + 1", grid.slot_seconds
    )
    return dense.selectExpr("turb_id", f"{end} AS bucket_end", *record.measures)


def _empty_series(points: DataFrame, record: RecordType) -> DataFrame:
    return create_empty_df(
        points.sparkSession,
        f"origin bigint, turb_id string, ts timestamp, {columns_ddl(record.measures)}",
    )


def _with_roster(
    means: DataFrame, roster: DataFrame | None, period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Add an empty series for every roster turbine, so turbines without readings are zero-filled."""
    if roster is None:
        return means
    return union_all(
        [
            means,
            replicate_rows(
                roster.selectExpr("turb_id", "-1 AS slot"), period_col, periods
            ),
        ]
    )


def _filter_to_look_backs(
    points: DataFrame, origins: Sequence[int], record: RecordType, slots: int
) -> DataFrame:
    """Filter points to the look-backs of a small batch of ``origins``."""
    spans = merge_spans(
        (origin - slots * record.slot_seconds, origin) for origin in origins
    )
    return points.where(" OR ".join(f"({in_range('ts', *span)})" for span in spans))


def compute_look_back_sums(
    points: DataFrame,
    origins: Sequence[int],
    record: RecordType,
    slots: int,
    *,
    as_known: bool,
) -> DataFrame:
    """Compute bucket sums for the look-backs of a small batch of ``origins``. See ``regularize`` for ``as_known``."""
    points = _filter_to_look_backs(points, origins, record, slots)
    if as_known:
        versions = build_reading_versions(
            points.where(f"written_at <= timestamp_seconds({max(origins)})"),
            record,
            slots,
        )
    else:
        always_visible = [
            "bucket + 1 AS known_from",
            f"bucket + {slots + 1} AS known_until",
            "true AS _latest",
        ]
        readings = get_current_readings(points, record).selectExpr(
            "*", f"{bucket_index('ts', record.slot_seconds)} AS bucket"
        )
        versions = readings.selectExpr("*", *always_visible)
    return compute_bucket_sums(versions, record)


def _map_turbines(
    sums: DataFrame,
    roster: DataFrame | None,
    record: RecordType,
    batch_fn: Callable[..., Iterator[tuple]],
    schema: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Call ``batch_fn`` on small batches of turbines, passing their ``BucketSums`` and a roster membership mask.

    ``batch_fn`` yields columns: boundaries, turbine indices, slots, then those in ``schema``. The first three become
    ``origin``, ``turb_id`` and ``ts``. If ``among`` is given, only its turbines are processed.
    """
    roster_dfs = [] if roster is None else [roster.select("turb_id")]
    combined = union_all([sums, *roster_dfs]).repartition("turb_id")
    turbines = aggregate(
        combined,
        ["turb_id"],
        collect_sums_sql(record),
        "bool_or(bucket IS NULL) AS listed",
    )
    if among is not None:
        # Use an inner join: Spark would push a semi-join down to the points and shuffle all of them by turbine.
        turbines = turbines.join(among.distinct(), "turb_id")
    schema = f"origin bigint, turb_id string, ts bigint, {schema}"
    arrow_schema = ddl_to_arrow_schema(schema)
    slot_seconds = record.slot_seconds

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _TURBINES_PER_BATCH):
                chunk = batch.slice(offset, _TURBINES_PER_BATCH)
                buckets = BucketSums.of(
                    chunk["entries"], np.arange(len(chunk)), record.measures
                )
                for boundary, turbine, slot, *value_columns in batch_fn(
                    buckets, chunk["listed"].to_numpy(zero_copy_only=False)
                ):
                    keys = [
                        boundary * slot_seconds,
                        chunk["turb_id"].take(turbine),
                        slot * slot_seconds,
                    ]
                    yield pa.record_batch([*keys, *value_columns], schema=arrow_schema)

    return (
        limit_arrow_batch_size(turbines)
        .mapInArrow(process_partition, schema)
        .withColumn("ts", F.timestamp_seconds("ts"))
    )


def fill_look_backs(
    sums: DataFrame,
    roster: DataFrame | None,
    origins: Sequence[int],
    record: RecordType,
    slots: int,
    *,
    end_labels: bool = True,
    merged: bool = False,
) -> DataFrame:
    """Build the rows of ``regularize`` from the output of ``compute_look_back_sums`` for a small batch of origins.

    With ``merged``, look-backs overwrite each other as they would in the series store. The result then has one row
    per turbine and time, with the last ``origin`` that covers it and the number of ``writes``.
    """
    boundaries = sorted(origin // record.slot_seconds for origin in origins)

    def fill_batch(buckets: BucketSums, in_roster: np.ndarray) -> Iterator[tuple]:
        filled = zip(
            boundaries, buckets.look_backs(boundaries, slots, end_labels=end_labels)
        )
        look_backs = (
            SeriesSegment.before(boundary, in_roster | reported, values)
            for boundary, (reported, values) in filled
        )
        for start, boundary, writes, values in (
            merge_look_backs(look_backs) if merged else look_backs
        ):
            indices = turbine, label = np.nonzero(writes)
            yield boundary[indices], turbine, start + label, writes[indices], *values[
                turbine, :, label
            ].T

    series = _map_turbines(
        sums,
        roster,
        record,
        fill_batch,
        f"writes bigint, {columns_ddl(record.measures)}",
    )
    return series if merged else series.drop("writes")


def regularize(
    points: DataFrame,
    roster: DataFrame | None,
    origins: Sequence[int],
    record: RecordType = TURBINE,
    slots: int = DEFAULT_WINDOWS.inputs,
    *,
    as_known: bool = False,
    end_labels: bool = True,
) -> DataFrame:
    """Build the gap-filled look-back before each origin, for every turbine in the roster or with data in that look-back.

    With ``end_labels`` a bucket is labelled by its end, and the last one, whose label is the origin itself,
    only anchors the interpolation. Each origin is filled independently, so later data never leaks into an
    earlier look-back. With ``as_known``, each look-back uses only the points written as of its origin.

    Columns: ``origin`` (epoch seconds), ``turb_id``, ``ts`` and the measures.
    """

    def process_origins(origin_batch: Sequence[int]) -> DataFrame:
        sums = compute_look_back_sums(
            points, origin_batch, record, slots, as_known=as_known
        )
        return fill_look_backs(
            sums, roster, origin_batch, record, slots, end_labels=end_labels
        )

    if not origins:
        return _empty_series(points, record)
    aligned_origins = sorted(
        {Grid.before(origin, record.slot_seconds, slots).stop for origin in origins}
    )
    return union_all(map(process_origins, batched(aligned_origins, ORIGINS_PER_SCAN)))


def find_late_look_backs(
    points: DataFrame,
    origins: Sequence[int],
    record: RecordType = TURBINE,
    slots: int = DEFAULT_WINDOWS.inputs,
) -> DataFrame:
    """Return the (``origin``, ``turb_id``) pairs whose look-back has a point written after the origin."""
    slot_seconds = record.slot_seconds
    first_boundary = f"{bucket_index('ts', slot_seconds)} + 1"
    last_boundary = f"least({ceil_bucket_index('written_at', slot_seconds)}, {first_boundary} + {slots}) - 1"
    spans = filter_record_points(points, record).selectExpr(
        "turb_id", f"{first_boundary} AS low", f"{last_boundary} AS high"
    )
    explode_origins = f"explode(sequence(low * {slot_seconds}, high * {slot_seconds}, {slot_seconds}L)) AS origin"
    missed_origins = (
        spans.where("low <= high").distinct().selectExpr(explode_origins, "turb_id")
    )
    return missed_origins.where(F.col("origin").isin(list(origins))).distinct()


def find_late_changes(
    points: DataFrame,
    roster: DataFrame,
    origins: Sequence[int],
    tolerance: float,
    record: RecordType = TURBINE,
    slots: int = DEFAULT_WINDOWS.inputs,
) -> DataFrame:
    """Find the ``regularize`` values that change by more than ``tolerance`` due to points written after their origin.

    ``val_then`` is the value as of the ``origin``, or null if the turbine had no series yet, and ``val_now`` is the
    value from all points. Both series are filled and compared in the same task, so neither is shuffled.
    """
    schema = "measure string, val_then double, val_now double"

    def process_origins(origin_batch: Sequence[int]) -> DataFrame:
        boundaries = [origin // record.slot_seconds for origin in origin_batch]

        def compare_batch(
            buckets: BucketSums, in_roster: np.ndarray
        ) -> Iterator[tuple]:
            look_backs_by_view = (
                view.look_backs(boundaries, slots)
                for view in (buckets, buckets.with_hindsight())
            )
            for boundary, (had_reported, previous), (reported, current) in zip(
                boundaries, *look_backs_by_view
            ):
                is_new = reported & ~(in_roster | had_reported)
                indices = turbine, measure, label = np.nonzero(
                    is_new[:, None, None] | (np.abs(current - previous) > tolerance)
                )
                values = (
                    pa.array(previous[indices], mask=is_new[turbine]),
                    current[indices],
                )
                keys = (
                    np.full(len(turbine), boundary),
                    turbine,
                    boundary - slots + label,
                )
                yield *keys, pa.array(record.measures).take(measure), *values

        # Treat a point with a null ``written_at`` as arriving after every origin.
        arrival_time = F.expr(
            f"coalesce(written_at, timestamp_seconds({max(origin_batch) + 1}))"
        )
        look_back_points = _filter_to_look_backs(
            points, origin_batch, record, slots
        ).withColumn("written_at", arrival_time)
        sums = compute_bucket_sums(
            build_reading_versions(look_back_points, record, slots), record
        )
        affected_turbines = find_late_look_backs(
            points, origin_batch, record, slots
        ).select("turb_id")
        return _map_turbines(
            sums, roster, record, compare_batch, schema, among=affected_turbines
        )

    empty_df = create_empty_df(
        points.sparkSession, f"origin bigint, turb_id string, ts timestamp, {schema}"
    )
    return union_all(
        [
            empty_df,
            *map(process_origins, batched(sorted(set(origins)), ORIGINS_PER_SCAN)),
        ]
    )


def count_fills(
    points: DataFrame,
    roster: DataFrame,
    origin: int | None,
    record: RecordType = TURBINE,
    slots: int = DEFAULT_WINDOWS.inputs,
) -> DataFrame:
    """Count the ``regularize`` values that are observed and that each rule fills, per turbine and measure.

    Counts are derived from the first and last known label and the number of known labels; no series is built.
    """
    if origin is None:
        return count_fills(points, roster, 0, record, slots).limit(0)
    grid = Grid.before(origin, record.slot_seconds, slots)
    label = f"int({bucket_index('ts', grid.slot_seconds)} + 1 - {grid.start // grid.slot_seconds}) AS label"
    look_back_points = filter_record_points(points, record).where(
        in_range("ts", grid.start, grid.stop)
    )
    labels = aggregate(
        look_back_points,
        ["turb_id", label],
        "bit_or(shiftleft(1L, field_no)) AS fields",
    )

    def extent_sql(index: int, measure: str) -> str:
        known_label = f"if(getbit(fields, {index}) = 1, label, NULL)"
        return f"""struct('{measure}' AS measure, int(count({known_label})) AS known,
                          min({known_label}) AS low, max({known_label}) AS high)"""

    extents = ", ".join(
        extent_sql(index, measure) for index, measure in enumerate(record.measures)
    )
    turbines = aggregate(
        union_all([labels, roster]), ["turb_id"], f"array({extents}) AS extents"
    )
    return turbines.selectExpr("turb_id", "inline(extents)").selectExpr(
        "turb_id",
        "measure",
        f"known - int(high <=> {slots}) AS observed",
        "coalesce(high - low + 1 - known, 0) AS interpolated",
        f"greatest({slots - 1} - high, 0) AS carried_forward",
        f"if(low < {slots}, low, 0) AS carried_back",
        f"if(low < {slots}, 0, {slots}) AS zero_filled",
    )


def regularize_days(
    points: DataFrame,
    roster: DataFrame | None,
    days: Sequence[int],
    record: RecordType = TURBINE,
) -> DataFrame:
    """Build a gap-filled series for each of the UTC ``days`` (counted from the epoch), labelled by bucket start.

    The columns match those of ``regularize``, with ``origin`` set to the end of the day.
    """
    if DAY % record.slot_seconds:
        raise ValueError("the slot length must divide a day")
    if not days:
        return _empty_series(points, record)
    slots = DAY // record.slot_seconds
    day_filter = f"{bucket_index('ts', DAY)} IN ({', '.join(map(str, days))})"
    points = points.where(
        f"{in_range('ts', min(days) * DAY, (max(days) + 1) * DAY)} AND {day_filter}"
    )
    means = compute_bucket_means(
        get_current_readings(points, record), record
    ).selectExpr(
        f"floor(bucket / {slots}) AS day_no",
        "turb_id",
        f"int(pmod(bucket, {slots})) AS slot",
        *record.measures,
    )
    filled = fill_grid(
        _with_roster(means, roster, "day_no", days),
        ["day_no", "turb_id"],
        record.measures,
        slots,
    )
    ts = bucket_start(f"day_no * {slots} + pos", record.slot_seconds)
    return filled.selectExpr(
        f"(day_no + 1) * {DAY} AS origin", "turb_id", f"{ts} AS ts", *record.measures
    )


def get_latest_rows(series: DataFrame, record: RecordType, count: int) -> DataFrame:
    """Return up to ``count`` latest rows per turbine, with nulls forward-filled, then backward-filled, then set to 0.

    Spark applies the rank limit before the shuffle, so a long series is first truncated within each input partition.
    """
    ranked = series.selectExpr(
        "*", "row_number() OVER (PARTITION BY turb_id ORDER BY ts DESC) AS age"
    )
    latest = ranked.where(f"age <= {count}").selectExpr(
        "turb_id", f"{count} - age AS pos", "ts", *record.measures
    )
    latest = forward_fill(latest, ["turb_id"], "pos", record.measures)
    return zero_fill(
        backward_fill(latest, ["turb_id"], "pos", record.measures), record.measures
    )
