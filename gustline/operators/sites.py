"""The turbine roster and validation of turbine locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.functions.numbers import is_finite
from gustline.runtime import aggregate, spread

#: A graph needs at least one edge.
MIN_TURBINES = 2

GROUP_SIZE = 256

#: SQL aggregate that collects a bounded group of sited turbines into an array.
COLLECT_SITES_EXPR = "collect_list(struct(turb_id, x, y)) AS sites"

_HAS_COORDINATES = f"coalesce({is_finite('x')} AND {is_finite('y')}, false)"


def get_roster(sites: DataFrame) -> DataFrame:
    """Return the turbines that are expected to report: every distinct non-null id in the location files."""
    return sites.where("turb_id IS NOT NULL").select("turb_id").distinct()


def _aggregate_by_turbine(sites: DataFrame) -> DataFrame:
    return aggregate(
        sites.where("turb_id IS NOT NULL"),
        ["turb_id"],
        "min(farm_id) AS farm_id",
        "min(x) AS x",
        "min(y) AS y",
        "count(*) AS mentions",
        f"bool_and({_HAS_COORDINATES}) AND min(farm_id) = max(farm_id) AND min(x) = max(x) AND min(y) = max(y) AS sited",
    )


def get_sited_turbines(sites: DataFrame) -> DataFrame:
    """Return one row per turbine whose location rows are all identical and have finite coordinates."""
    return (
        _aggregate_by_turbine(sites)
        .where("sited")
        .select("turb_id", "farm_id", "x", "y")
    )


def get_farm_sizes(sited_turbines: DataFrame) -> DataFrame:
    return aggregate(sited_turbines, ["farm_id"], "count(*) AS turbines")


def group_turbines(
    sited_turbines: DataFrame, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Hash each farm's ``sites`` into groups of up to roughly ``group_size``, with the farm size in ``turbines``."""
    with_farm_size = sited_turbines.join(get_farm_sizes(sited_turbines), "farm_id")
    group_expr = f"pmod(xxhash64(turb_id), ceil(turbines / {group_size})) AS group_no"
    return aggregate(
        with_farm_size, ["farm_id", "turbines", group_expr], COLLECT_SITES_EXPR
    )


def replicate_per_turbine(
    farm_rows: DataFrame, groups: DataFrame, *keys: str
) -> DataFrame:
    """Replicate rows that are unique per farm and ``keys`` for each of the farm's turbines from ``group_turbines``.

    Rows are joined to whole groups and repartitioned before the explode, so a large farm is expanded by many tasks.
    """
    turbine_ids = groups.selectExpr("farm_id", "group_no", "sites.turb_id AS turb_ids")
    joined = spread(
        farm_rows.join(turbine_ids, "farm_id"), "farm_id", "group_no", *keys
    )
    return joined.selectExpr(*farm_rows.columns, "explode(turb_ids) AS turb_id")


def explode_turbine_groups(groups: DataFrame) -> DataFrame:
    """Explode the output of ``group_turbines`` into one row per turbine, with its farm and farm size (``turbines``)."""
    return groups.selectExpr("farm_id", "turbines", "explode(sites.turb_id) AS turb_id")


def _validate_site_rows(sites: DataFrame) -> DataFrame:
    """Return the distinct location rows with their number of ``copies`` and their turbine's validation result."""
    distinct_rows = aggregate(
        sites, ["turb_id", "farm_id", "x", "y"], "count(*) AS copies"
    )
    turbine_status = _aggregate_by_turbine(sites).select("turb_id", "mentions", "sited")
    null_id_rows = distinct_rows.where("turb_id IS NULL").selectExpr(
        "*", "0L AS mentions", "false AS sited"
    )
    return distinct_rows.join(turbine_status, "turb_id").unionByName(null_id_rows)


def get_invalid_sites(sites: DataFrame) -> DataFrame:
    """Return the distinct invalid location rows, with their number of ``copies`` and the rejection ``reason``."""
    reason = f"""CASE WHEN turb_id IS NULL THEN 'null_id'
                      WHEN NOT {_HAS_COORDINATES} THEN 'bad_coordinates'
                      ELSE 'conflicting_rows' END AS reason"""
    return (
        _validate_site_rows(sites)
        .where("NOT sited")
        .selectExpr("turb_id", "farm_id", "x", "y", "copies", reason)
    )


def build_location_report(sites: DataFrame) -> DataFrame:
    """Report each farm's row count, violation count per rule, and whether its location file ``passes``."""
    counts = aggregate(
        _validate_site_rows(sites),
        ["farm_id"],
        "sum(copies) AS site_rows",
        "sum(if(turb_id IS NULL, copies, 0)) AS null_ids",
        "sum(if(mentions > 1, copies, 0)) AS repeated_ids",
        f"sum(if({_HAS_COORDINATES}, 0, copies)) AS bad_coordinates",
        "count_if(sited) AS sited_turbines",
    )
    return counts.selectExpr(
        "*",
        f"null_ids + repeated_ids + bad_coordinates = 0 AND site_rows >= {MIN_TURBINES} AS passes",
    )


def find_undersized_farms(sites: DataFrame) -> DataFrame:
    """Return the farms with too few sited turbines to build a graph, along with the rejection ``reason``."""
    eligible_farms = get_farm_sizes(get_sited_turbines(sites)).where(
        f"turbines >= {MIN_TURBINES}"
    )
    undersized_farms = (
        sites.select("farm_id").distinct().join(eligible_farms, "farm_id", "left_anti")
    )
    return undersized_farms.selectExpr("farm_id", "'too_few_turbines' AS reason")
