"""Test the turbine graph on multi-tile farms and the validation of location files."""

import numpy as np
import pytest

from gustline.operators import components
from gustline.operators.graph import FarmGraph, estimate_sigma
from gustline.operators.quality import DataQualityError
from gustline.operators.sites import find_undersized_farms, get_invalid_sites
from gustline.plans import graph, graph_sql
from gustline.sources.tables import read_table
from tests import brute_force, fleet
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql


def _create_turbine_sites_df(spark, *farms: np.ndarray):
    rows = [
        (f"{farm_id}-{i:05}", farm_id, *xy)
        for farm_id, coordinates in enumerate(farms)
        for i, xy in enumerate(coordinates.tolist())
    ]
    return spark.createDataFrame(fleet.make_arrow_table("turbine_sites", rows))


@pytest.mark.parametrize("threshold", [0, 0.8])
def test_tiled_graph_finds_all_links_under_rotation_scaling_and_translation(
    spark, threshold
):
    rng = np.random.default_rng(2)
    coordinates = np.vstack([rng.uniform(0, 5_000, (90, 2)), np.full((30, 2), 777.0)])
    transformed = coordinates @ np.array([[0.6, 0.8], [-0.8, 0.6]]) * 0.001 + 1e4
    tiled_graph = FarmGraph(
        _create_turbine_sites_df(spark, coordinates, transformed),
        threshold,
        tile_size=16,
    )
    assert collect_sorted_rows(tiled_graph.tiles, "max(size(sites))", "count(*)") == [
        (15, 16)
    ]
    actual_weights = np.zeros((2, 120, 120))
    links = collect_sorted_rows(
        tiled_graph.links(),
        "farm_id",
        "int(right(src, 5))",
        "int(right(dst, 5))",
        "weight",
    )
    for farm_id, src, dst, weight in links:
        actual_weights[farm_id, src, dst] += weight
    np.testing.assert_allclose(
        actual_weights,
        [brute_force.compute_edge_weights(coordinates, threshold)] * 2,
        atol=1e-9,
    )


def test_edge_weights_are_zero_when_all_distances_are_equal(spark):
    edges_df = FarmGraph(
        _create_turbine_sites_df(
            spark,
            np.zeros((3, 2)),
            np.array([[0.1, 0.2], [3.3, 4.4]]),
            np.zeros((1, 2)),
        )
    ).edges()
    assert (
        collect_sorted_rows(edges_df, "farm_id", "sigma", "weight")
        == [(0, 0, 0)] * 6 + [(1, 0, 0)] * 2
    )


def test_connected_components_merges_long_chains_across_partitions(spark):
    turb_ids = [str(number) for number in np.random.default_rng(5).permutation(120)]
    chains = [turb_ids[:70], turb_ids[70:119], turb_ids[119:]]
    pairs = [
        pair
        for chain in chains
        for a, b in zip(chain, chain[1:])
        for pair in ((a, b), (b, a))
    ]
    links_df = spark.createDataFrame(pairs, "src string, dst string").repartition(6)
    nodes_df = spark.createDataFrame(
        [(turb_id,) for turb_id in turb_ids], "turb_id string"
    )
    expected = sorted((turb_id, min(chain)) for chain in chains for turb_id in chain)
    assert (
        collect_sorted_rows(components.connected_components(nodes_df, links_df))
        == expected
    )


def test_sigma_estimate_is_exact_for_typical_farms(spark, data_dir):
    exact_sql = f"""SELECT farm_id, count(DISTINCT src) AS turbines, sigma, sigma * sqrt(-ln(0.8)) AS radius
                FROM ({graph_sql.EDGE_TABLE}) GROUP BY ALL"""
    assert_tables_equal(
        graph.approx_distance_sigma(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_sigma_estimate_is_within_tolerance_for_large_farms(spark):
    rng = np.random.default_rng(6)
    angles = rng.uniform(0, 2 * np.pi, 2_100)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    with_outlier = np.vstack([rng.normal(size=(2_500, 2)), [[1e6, 0]]])
    farms = [rng.uniform(0, 9_000, (3_000, 2)), ring, with_outlier]
    for coordinates, (_, turbine_count, sigma) in zip(
        farms,
        collect_sorted_rows(estimate_sigma(_create_turbine_sites_df(spark, *farms))),
        strict=True,
    ):
        distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2)[
            np.triu_indices(len(coordinates), 1)
        ]
        assert (turbine_count, sigma) == (
            len(coordinates),
            pytest.approx(distances.std(), rel=0.005),
        )


def test_reports_invalid_sites_and_undersized_farms(spark, made_up_dir):
    sites_df = read_table(spark, made_up_dir, "turbine_sites")
    assert collect_sorted_rows(get_invalid_sites(sites_df), "reason", "turb_id") == [
        *[("bad_coordinates", turb_id) for turb_id in ("blank", "far", "lost")],
        *[
            ("conflicting_rows", turb_id)
            for turb_id in ("moved", "moved", "shared", "shared")
        ],
        *[("null_id", None)] * 2,
    ]
    assert collect_sorted_rows(find_undersized_farms(sites_df), "farm_id") == [
        (3,),
        (4,),
    ]


def test_strict_mode_fails_only_on_invalid_locations(spark, made_up_dir, tmp_path):
    with pytest.raises(DataQualityError):
        graph.check_locations(spark, made_up_dir, strict=True)
    valid_dir = fleet.write_tables(
        tmp_path, turbine_sites=[("TurbID", 1, 0.0, 0.0), ("two\nlines", 1, 0.0, 0.0)]
    )
    assert collect_sorted_rows(
        graph.check_locations(spark, valid_dir, strict=True)
    ) == [(1, 2, 0, 0, 0, 2, True)]
