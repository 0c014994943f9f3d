"""Distance-weighted turbine graphs, one per farm.

An edge of length d has weight exp(-(d / sigma)^2) if that exceeds a threshold, and 0 otherwise. Sigma is the
population standard deviation of the farm's pairwise distances. An edge with non-zero weight is called a *link*.

Farms are spatially partitioned into *tiles* of bounded size, which are the unit of work. The link search is
limited to turbines within the cutoff distance of a tile's bounding box. Sigma is defined over all pairs, so
every distance is computed, but distances are aggregated map-side and pairs are never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gustline.config import EDGE_THRESHOLD
from gustline.functions.geometry import (
    apply_threshold,
    distance,
    gaussian_weight,
    reach,
)
from gustline.operators.sites import (
    MIN_TURBINES,
    COLLECT_SITES_EXPR,
    replicate_per_turbine,
    group_turbines,
    explode_turbine_groups,
)
from gustline.runtime import aggregate, salted_join, spread, union_all
from gustline.sources.workspace import Workspace, materialize

TILE_SIZE = 256

#: Approximate number of turbines per random group when estimating sigma from within-group pairs.
SIGMA_GROUP_SIZE = 1_024

_TILE_MEMBERS_SCHEMA = "farm_id bigint, turbines bigint, sigma double, tile bigint, other_tile bigint, turb_id string, x double, y double"


def _compute_pairwise_distances(tile_pairs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``src``, ``dst`` and ``dist`` for all pairs from ``other_sites`` to ``sites``, excluding self-pairs."""
    pairs = tile_pairs.selectExpr(*keep_columns, "other_sites", "explode(sites) AS b")
    pairs = pairs.selectExpr(*keep_columns, "b", "explode(other_sites) AS a").where(
        "a.turb_id != b.turb_id"
    )
    return pairs.selectExpr(
        *keep_columns,
        "a.turb_id AS src",
        "b.turb_id AS dst",
        f"{distance('a', 'b')} AS dist",
    )


@dataclass(frozen=True)
class FarmGraph:
    """Graphs for all farms with at least two turbines in ``sited``.

    If ``folder`` is set, sigma and the tiles are cached there per version of the locations. Later graphs of the
    same turbines read the cache instead of recomputing all pairwise distances.
    """

    sited: DataFrame
    threshold: float = EDGE_THRESHOLD
    tile_size: int = TILE_SIZE
    folder: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError("the edge threshold must lie between 0 and 1")

    @cached_property
    def tiles(self) -> DataFrame:
        """One row per farm and ``tile``, with its ``sites`` and the farm's number of ``turbines``.

        Uses sort-tile-recursive packing (Leutenegger et al., 1997): split into columns by x, then into tiles by y.
        A single task sorts each farm's coordinates, which is negligible compared with computing pairwise distances.
        """
        ranked = self.sited.selectExpr(
            "*",
            "count(*) OVER (PARTITION BY farm_id) AS turbines",
            "row_number() OVER (PARTITION BY farm_id ORDER BY x, turb_id) - 1 AS x_rank",
        )
        with_column_no = ranked.where(f"turbines >= {MIN_TURBINES}").selectExpr(
            "*",
            f"ceil(turbines / ceil(turbines / {self.tile_size})) AS per_tile",
            f"ceil(sqrt(turbines / {self.tile_size})) AS tiles_per_column",
            "x_rank div (per_tile * tiles_per_column) AS column_no",
        )
        y_rank = "row_number() OVER (PARTITION BY farm_id, column_no ORDER BY y, turb_id) - 1"
        with_tile = with_column_no.selectExpr(
            "*", f"column_no * tiles_per_column + ({y_rank}) div per_tile AS tile"
        )
        return aggregate(
            with_tile,
            [
                "farm_id",
                "tile",
                "turbines",
                "ceil(turbines / per_tile) - 1 AS last_tile",
            ],
            COLLECT_SITES_EXPR,
        )

    def _beside_tiles(self, tiles: DataFrame, max_tile_expr: str) -> DataFrame:
        """Pair each tile with its farm's tiles 0 to ``max_tile_expr``. Joins on farm and tile, never on farm alone."""
        pairs = spread(tiles, "farm_id", "tile").selectExpr(
            "*", f"explode(sequence(0L, {max_tile_expr})) AS other_tile"
        )
        other_tiles = self.tiles.selectExpr(
            "farm_id", "tile AS other_tile", "sites AS other_sites"
        )
        return spread(pairs, "farm_id", "other_tile").join(
            other_tiles.hint("merge"), ["farm_id", "other_tile"]
        )

    @cached_property
    def sigmas(self) -> DataFrame:
        """Each farm's ``sigma`` and ``last_tile`` index."""
        # Distances are symmetric, so each pair is only needed in one direction.
        pairs = _compute_pairwise_distances(
            self._beside_tiles(self.tiles, "tile"),
            "farm_id",
            "last_tile",
            "tile",
            "other_tile",
        )
        distances = pairs.where("other_tile < tile OR src < dst")
        return aggregate(
            distances, ["farm_id", "last_tile"], "stddev_pop(dist) AS sigma"
        )

    @cached_property
    def _tile_pairs(self) -> DataFrame:
        """All tile pairs within each farm, including self-pairs, with the farm's ``sigma``."""
        tile_sigmas = self.sigmas.selectExpr(
            "farm_id", "sigma", "explode(sequence(0L, last_tile)) AS tile"
        )
        return self._beside_tiles(
            self.tiles.join(tile_sigmas.hint("merge"), ["farm_id", "tile"]), "last_tile"
        )

    @cached_property
    def _within_reach(self) -> DataFrame:
        """Tile pairs with ``other_sites`` filtered to the turbines that may have a link into the tile."""
        # Pad the margin so that rounding errors do not drop turbines right at the cutoff distance.
        margin = f"{reach('sigma', self.threshold)} * 1.000001"
        with_bounds = self._tile_pairs.selectExpr(
            "*",
            *[f"array_min(sites.{axis}) - {margin} AS {axis}_low" for axis in "xy"],
            *[f"array_max(sites.{axis}) + {margin} AS {axis}_high" for axis in "xy"],
        )
        nearby_expr = "filter(other_sites, s -> s.x BETWEEN x_low AND x_high AND s.y BETWEEN y_low AND y_high)"
        return with_bounds.selectExpr(
            "farm_id",
            "turbines",
            "sigma",
            "tile",
            "other_tile",
            "sites",
            f"{nearby_expr} AS other_sites",
        )

    def _weighted(self, tile_pairs: DataFrame) -> DataFrame:
        pairs = _compute_pairwise_distances(tile_pairs, "farm_id", "turbines", "sigma")
        return pairs.selectExpr(
            "*",
            f"{apply_threshold(gaussian_weight('dist', 'sigma'), self.threshold)} AS weight",
        )

    def edges(self) -> DataFrame:
        """Return the complete graph: ``farm_id``, ``turbines``, ``sigma``, ``src``, ``dst``, ``dist``, ``weight``."""
        return self._weighted(self._tile_pairs)

    def links(self) -> DataFrame:
        """Return the edges with non-zero weight, which are sufficient for any computation on the graph."""
        return self._weighted(self._within_reach).where("weight > 0")

    @cached_property
    def members(self) -> DataFrame:
        """Candidate source turbines for links into each farm's ``tile``. ``other_tile`` is the source's own tile.

        Materialized on first access, so later passes over the data only need to join one small table.
        """
        if self.folder is None:
            return materialize(self._members)
        spark = self.sited.sparkSession
        count, digest = self.sited.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(turb_id, farm_id, x, y)))"
        ).first()
        cache_key = f"{count}-{digest}-{self.threshold}-{self.tile_size}"
        cache_path = Workspace(spark, self.folder).once(
            cache_key, lambda path: self._members.write.parquet(path)
        )
        return spark.read.schema(_TILE_MEMBERS_SCHEMA).parquet(cache_path)

    @property
    def _members(self) -> DataFrame:
        return self._within_reach.selectExpr(
            "farm_id", "turbines", "sigma", "tile", "other_tile", "inline(other_sites)"
        )

    @cached_property
    def member_count(self) -> int:
        return self.members.count()

    def build(self) -> int:
        """Eagerly materialize ``members``, e.g. concurrently with other jobs, and return the row count."""
        return self.member_count


@dataclass(frozen=True)
class SavedGraph(FarmGraph):
    """Precomputed farm graphs. Each row of ``sited`` includes its farm's ``sigma``.

    If set, ``saved_links`` must include every link above the threshold; the network then uses their weights and no
    distances are computed. Otherwise, distances are computed only for candidate pairs within the cutoff.
    """

    saved_links: DataFrame | None = None

    @cached_property
    def sigmas(self) -> DataFrame:
        sigmas = self.sited.select("farm_id", "sigma").distinct()
        return sigmas.join(
            self.tiles.where("tile = 0").select("farm_id", "last_tile"), "farm_id"
        )

    @property
    def _members(self) -> DataFrame:
        """Members with ``links`` into the tile instead of coordinates. ``seat`` indexes its turbines in ID order."""
        if self.saved_links is None:
            return super()._members
        indexed_sites = self.tiles.selectExpr(
            "*", "posexplode(sort_array(sites.turb_id)) AS (seat, turb_id)"
        )
        links = self.saved_links.where(f"weight > {self.threshold}D")
        incoming_links = links.join(
            indexed_sites.selectExpr("turb_id AS dst", "tile", "seat"), "dst"
        )
        incoming_links = incoming_links.selectExpr(
            "src AS turb_id", "tile", "struct(seat, weight) AS link"
        )
        links_by_source = aggregate(
            union_all([incoming_links, indexed_sites.select("turb_id", "tile")]),
            ["turb_id", "tile"],
            "sort_array(collect_list(link)) AS links",
        )
        source_tiles = indexed_sites.selectExpr(
            "turb_id",
            "farm_id",
            "turbines",
            "double(NULL) AS sigma",
            "tile AS other_tile",
        )
        return links_by_source.join(source_tiles, "turb_id")


def estimate_sigma(sites: DataFrame, group_size: int = SIGMA_GROUP_SIZE) -> DataFrame:
    """Estimate each farm's ``sigma`` in time linear in its number of turbines.

    Turbines are hashed into groups and only within-group distances are computed, so the result is exact for
    a farm that fits in one group. In larger farms, every turbine, including outliers, is still paired with
    hundreds of random others, which keeps the error to a fraction of a percent.
    """
    keys = ["farm_id", "turbines", "group_no", "members"]
    groups = spread(group_turbines(sites, group_size), "farm_id", "group_no")
    groups = groups.selectExpr("*", "size(sites) AS members", "sites AS other_sites")
    moments = aggregate(
        _compute_pairwise_distances(groups, *keys),
        keys,
        "avg(dist) AS mean",
        "var_pop(dist) AS var",
    )
    # Weight groups by turbine count, not pair count, so an outlier's influence does not depend on group size.
    return aggregate(
        moments,
        ["farm_id", "turbines"],
        "sqrt(sum(members * var) / turbines + var_pop(mean)) AS sigma",
    )


def with_degrees(df: DataFrame, graph: FarmGraph) -> DataFrame:
    """Add ``neighbours``, the in-degree (number of incoming links) of each row's turbine."""
    degrees = aggregate(graph.links(), ["dst AS turb_id"], "count(*) AS neighbours")
    return df.join(degrees, "turb_id", "left").fillna({"neighbours": 0})


def compute_neighbour_mean(
    df: DataFrame, graph: FarmGraph, value_column: str
) -> DataFrame:
    """Apply the network's message-passing step to a table of ``turb_id``, ``ts`` and ``value_column``.

    Returns a row per turbine for every timestamp present in its farm. ``own`` is the turbine's value, and
    ``neighbours`` is the weighted sum of the other turbines' values divided by N - 1, treating missing values as 0.
    """
    keys = ["turb_id", "ts", "farm_id"]
    groups = materialize(
        group_turbines(graph.sited).where(f"turbines >= {MIN_TURBINES}")
    )
    farm_values = materialize(
        salted_join(df, explode_turbine_groups(groups), "turb_id", salt_by="ts").select(
            *keys, value_column
        )
    )
    grid = replicate_per_turbine(
        farm_values.select("farm_id", "ts").distinct(), groups, "ts"
    )
    own_values = farm_values.selectExpr(*keys, f"{value_column} AS own")
    # Partition by farm and timestamp so that messages are partially aggregated before the shuffle.
    source_values = spread(own_values.where("own != 0"), "farm_id", "ts").selectExpr(
        "turb_id AS src", "ts", "own"
    )
    messages = source_values.join(graph.links(), "src").selectExpr(
        "dst AS turb_id", "ts", "farm_id", "weight * own / (turbines - 1) AS share"
    )
    combined = union_all([grid, own_values, messages])
    return aggregate(
        combined, keys, "max(own) AS own", "coalesce(sum(share), 0D) AS neighbours"
    )
