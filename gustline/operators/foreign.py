"""Build datasets from external time series and location tables with arbitrary column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import TRAINING_FILE, RecordType
from gustline.functions.numbers import is_finite
from gustline.operators.datasets import Datasets, build_datasets
from gustline.operators.prefix_sums import with_sum_before
from gustline.operators.quality import (
    DataQualityError,
    require_columns,
    require_no_violations,
)
from gustline.operators.sites import build_location_report
from gustline.runtime import aggregate, quoted, run_concurrently
from gustline.sources.workspace import materialize


def _validate_sites(
    locations: DataFrame, id_column: str, farm_column: str | None
) -> DataFrame:
    key_columns = [id_column, farm_column] if farm_column else [id_column]
    require_columns(locations, key_columns)
    coord_columns = [name for name in locations.columns if name not in key_columns]
    if len(coord_columns) != 2:
        raise DataQualityError(
            f"locations need exactly two coordinates, not {coord_columns}"
        )
    farm_id = F.col(quoted(farm_column)) if farm_column else F.lit(0)
    coord_exprs = [F.col(quoted(name)).try_cast("double") for name in coord_columns]
    typed_locations = locations.select(
        F.col(quoted(id_column)).cast("string"), farm_id.cast("bigint"), *coord_exprs
    )
    sites = materialize(typed_locations.toDF("turb_id", "farm_id", "x", "y"))
    violations = build_location_report(sites).where(
        "farm_id IS NULL OR null_ids + repeated_ids + bad_coordinates > 0"
    )
    require_no_violations(
        violations, "locations have null or repeated ids or unusable coordinates"
    )
    return sites


def _validate_series(
    series: DataFrame, id_column: str, time_column: str, record: RecordType
) -> tuple[DataFrame, ...]:
    """Return the validated series with standard column names, and its distinct times indexed in order by ``slot``."""
    cast_exprs = {
        m: f"try_cast({quoted(title)} AS double)"
        for m, title in record.title_of.items()
    }
    measure_exprs = [
        f"if({is_finite(expr)}, {expr}, NULL) AS {m}" for m, expr in cast_exprs.items()
    ]
    lines = materialize(
        series.selectExpr(
            f"string({quoted(id_column)}) AS turb_id",
            f"{quoted(time_column)} AS time",
            *measure_exprs,
        )
    )
    key_counts = aggregate(lines, ["turb_id", "time"], "count(*) AS copies")
    violations = key_counts.where("turb_id IS NULL OR time IS NULL OR copies > 1")
    times, _ = run_concurrently(
        series.sparkSession,
        lambda: with_sum_before(lines.select("time").distinct(), ["time"], "1", "slot"),
        lambda: require_no_violations(
            violations, "the series has null or repeated keys"
        ),
    )
    return lines, times


def prepare_external_datasets(
    series: DataFrame,
    locations: DataFrame,
    *,
    id_column: str,
    time_column: str,
    targets: Sequence[str],
    farm_column: str | None = None,
    file_no: int = TRAINING_FILE,
    refuse: bool = True,
) -> Datasets:
    """Validate both tables and build one dataset per farm, with file number ``file_no``.

    ``locations`` must contain the ID, exactly two coordinates and, for multiple farms, ``farm_column``.
    ``series`` must contain the ID, a time column of any orderable type, the targets and at least one other
    measure. Column names are arbitrary. Measures may be null, but keys must be non-null and unique.
    """
    require_columns(series, [id_column, time_column, *targets], and_more=True)
    measures = tuple(
        name for name in series.columns if name not in (id_column, time_column)
    )
    record = RecordType.titled("foreign", measures, targets)
    sites, (lines, times) = run_concurrently(
        series.sparkSession,
        lambda: _validate_sites(locations, id_column, farm_column),
        lambda: _validate_series(series, id_column, time_column, record),
    )
    sited_lines = lines.join(
        sites.selectExpr("turb_id", "farm_id", f"{file_no} AS file_no"), "turb_id"
    )
    return replace(
        build_datasets(sited_lines.join(times, "time"), sites, record, refuse=refuse),
        times=times,
    )
