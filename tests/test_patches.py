"""Test how patch parts are partitioned across tasks."""

from gustline.config import TURBINE, DEFAULT_WINDOWS
from gustline.model.patches import build_patches
from gustline.operators.graph import FarmGraph
from tests.compare import collect_sorted_rows
from tests.fleet import at

COLLINEAR_SITES = [(str(number), 1, float(number), 0.0) for number in range(12)]


def test_patch_parts_share_partition_when_period_is_constant(spark):
    sites_df = spark.createDataFrame(
        COLLINEAR_SITES, "turb_id string, farm_id bigint, x double, y double"
    )
    chunks_df = sites_df.selectExpr("turb_id", "1 AS file_no")
    graph = FarmGraph(sites_df, tile_size=3)
    patches = build_patches(
        chunks_df, graph.members, ["file_no"], TURBINE, DEFAULT_WINDOWS, lines=10**6
    )
    with patches.cached() as cached_patches:
        tile_partitions = collect_sorted_rows(
            cached_patches.rows, "tile", "spark_partition_id()"
        )
    assert len(tile_partitions) > len(set(tile_partitions)) == 4
