"""Jobs that validate turbine locations, and build and analyze the turbine graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import EDGE_THRESHOLD, DEFAULT_WINDOWS, Grid
from gustline.functions.geometry import reach
from gustline.functions.time import bucket_index, in_range
from gustline.operators.components import connected_components
from gustline.operators.graph import FarmGraph, estimate_sigma, compute_neighbour_mean
from gustline.operators.origins import latest_origin
from gustline.operators.points import POWER_RECORD, filter_record_points
from gustline.operators.quality import require_no_violations
from gustline.operators.series import get_current_series
from gustline.operators.sites import (
    build_location_report,
    get_sited_turbines,
    find_undersized_farms,
    get_invalid_sites,
)
from gustline.runtime import aggregate, run_concurrently
from gustline.sources.csv_files import read_locations, write_locations
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "check_locations",
    "build_turbine_graph",
    "graph_components",
    "approx_distance_sigma",
    "neighbour_mean_power",
    "forecast_input_coverage",
]


def _read_sited_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))


def check_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write each farm's location file and validate it. With ``strict``, any violation fails the job."""
    folder = write_locations(
        Workspace(spark, out_dir), read_table(spark, data_dir, "turbine_sites")
    )
    report = build_location_report(read_locations(spark, folder))
    if strict:
        require_no_violations(
            report.where("NOT passes"), "location files fail their checks"
        )
    return report


def build_turbine_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = EDGE_THRESHOLD,
) -> DataFrame:
    """Write each farm's complete edge table, and report invalid location rows and skipped farms.

    This is the only job that materializes zero-weight edges, because they are part of its output.
    """
    sites = read_table(spark, data_dir, "turbine_sites")
    edges = FarmGraph(get_sited_turbines(sites), threshold).edges()
    workspace = Workspace(spark, out_dir)
    saved_edges, *_ = run_concurrently(
        spark,
        lambda: workspace.save(
            "edges", edges.select("farm_id", "src", "dst", "dist", "sigma", "weight")
        ),
        lambda: workspace.save("unusable_sites", get_invalid_sites(sites)),
        lambda: workspace.save("skipped_farms", find_undersized_farms(sites)),
    )
    return saved_edges


def graph_components(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Find the connected components of the turbine graph. Readings only affect forecasts within their component."""
    sited = _read_sited_turbines(spark, data_dir)
    components = connected_components(
        sited.select("turb_id", "farm_id"), FarmGraph(sited, threshold).links()
    )
    sizes = aggregate(components, ["component"], "count(*) AS component_size")
    return components.join(sizes, "component").select(
        "turb_id", "farm_id", "component", "component_size"
    )


def approx_distance_sigma(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Estimate each farm's standard deviation of pairwise distances and the cutoff radius for nonzero edge weights."""
    return estimate_sigma(_read_sited_turbines(spark, data_dir)).selectExpr(
        "*", f"{reach('sigma', threshold)} AS radius"
    )


def neighbour_mean_power(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Return each turbine's power and the graph-weighted mean power of its neighbours at every stored timestamp."""
    power = get_current_series(read_table(spark, data_dir, "series_log"), POWER_RECORD)
    means = compute_neighbour_mean(
        power, FarmGraph(_read_sited_turbines(spark, data_dir), threshold), "patv"
    )
    return means.withColumnsRenamed({"own": "own_patv", "neighbours": "neighbour_patv"})


def forecast_input_coverage(
    spark: SparkSession, data_dir: str, *, threshold: float = EDGE_THRESHOLD
) -> DataFrame:
    """Compute the fraction of the latest lookback window with power readings, for each turbine and its neighbours."""
    origin = latest_origin(read_table(spark, data_dir, "cycle_ticks"))
    sited = (
        _read_sited_turbines(spark, data_dir)
        if origin is not None
        else _read_sited_turbines(spark, data_dir).limit(0)
    )
    grid = Grid.before(origin or 0, POWER_RECORD.slot_seconds, DEFAULT_WINDOWS.inputs)
    points = read_table(spark, data_dir, "raw_points").where(
        in_range("ts", grid.start, grid.stop)
    )
    coverage_expr = f"count(DISTINCT {bucket_index('ts', grid.slot_seconds)}) / {grid.slots} AS own_coverage"
    own_coverage = aggregate(
        filter_record_points(points, POWER_RECORD), ["turb_id"], coverage_expr
    )
    neighbour_coverage = aggregate(
        FarmGraph(sited, threshold)
        .links()
        .join(own_coverage.withColumnRenamed("turb_id", "src"), "src", "left"),
        ["dst AS turb_id"],
        "count(*) AS neighbours",
        "sum(weight) AS weight_sum",
        "sum(weight * coalesce(own_coverage, 0)) / sum(weight) AS neighbour_coverage",
    )
    turbines = (
        sited.select("turb_id", "farm_id")
        .join(own_coverage, "turb_id", "left")
        .join(neighbour_coverage, "turb_id", "left")
    )
    return turbines.fillna(0, subset=["own_coverage", "neighbours", "weight_sum"])
