"""Compare the backtest jobs against a brute-force reference implementation of the network."""

import numpy as np
import pytest

from gustline.config import RecordType, Windows
from gustline.model.network import Network, layer_shapes
from gustline.model.patches import build_sample_patches
from gustline.model.scoring import (
    Variant,
    losses_by_file,
    predict_variants,
    sample_errors,
)
from gustline.operators.datasets import build_datasets
from gustline.operators.graph import FarmGraph
from gustline.streaming.results_sql import BUCKET_MEANS
from tests import brute_force
from tests.compare import collect_sorted_rows


@pytest.fixture
def expected(data_dir):
    return brute_force.folder(data_dir)


def _batch_squared_errors(expected, farm_id, file_no):
    errors = expected.errors(expected.models[-1], farm_id, file_no)
    return [errors[start : start + 32] ** 2 for start in range(0, len(errors), 32)]


@pytest.mark.parametrize("far_off", [False, True], ids=["compact", "all_within_reach"])
def test_results_do_not_depend_on_farm_partitioning(spark, monkeypatch, far_off):
    """Split one farm into many tiles, blocks and runs, and sum the partial gradients in Spark."""
    monkeypatch.setattr("gustline.model.patches.MAX_FETCHED_PARTIALS", 1)
    rng = np.random.default_rng(1)
    record_type = RecordType("meter", ("wind", "kw"), ("kw",))
    windows = Windows(inputs=9, outputs=3)
    positions = rng.uniform(0, 1_000, (40, 2))
    series = rng.normal(1, 1, (40, 150, 2))
    positions[0] += 1e6 * far_off
    sites_df = spark.createDataFrame(
        [
            (f"{turbine:02}", 1, *position)
            for turbine, position in enumerate(positions.tolist())
        ],
        "turb_id string, farm_id long, x double, y double",
    )
    history_df = spark.createDataFrame(
        [
            (1, 1, f"{turbine:02}", slot, *series[turbine, slot].tolist())
            for turbine, slot in np.ndindex(series.shape[:2])
        ],
        "farm_id long, file_no int, turb_id string, slot long, wind double, kw double",
    )
    graph = FarmGraph(sites_df, threshold=0.6, tile_size=6)
    patches = build_sample_patches(
        build_datasets(history_df, sites_df, record_type, block_slots=64),
        graph,
        windows,
        run_length=7,
    )
    variant = Variant(
        Network.random(layer_shapes(record_type, windows, 5, 4), rng), graph.threshold
    )

    sample_windows = np.lib.stride_tricks.sliding_window_view(
        series, windows.span, axis=1
    ).transpose(1, 0, 3, 2)
    inputs = sample_windows[:, :, :9]
    labels = sample_windows[:, :, 9:, 1]
    weights = brute_force.compute_edge_weights(positions, 0.6)
    model = variant.network._asdict()
    size_exprs = [
        "count(DISTINCT tile, other_tile)",
        "max(size(array_distinct(pieces.turb_id)))",
    ]
    tile_pair_count, max_turbines_per_row = patches.rows.selectExpr(*size_exprs).first()
    assert (
        tile_pair_count == 7 * 7
    ) == far_off and max_turbines_per_row == graph.tile_size
    with patches.cached() as patches:
        predictions = collect_sorted_rows(
            predict_variants(patches, {0: variant}), "sample_id", "turb_id", "forecast"
        )
        gradient = losses_by_file(patches, variant, differentiate=True)[1].gradient
        strided_samples = collect_sorted_rows(
            sample_errors(patches, {0: variant}, lambda samples: 12).where("tile = 0"),
            "sample_id",
        )
    np.testing.assert_allclose(
        [row[2] for row in predictions],
        brute_force.forecast(model, inputs, weights).reshape(-1, 3),
    )
    expected_gradient = (
        Network(**brute_force.error_gradient(model, inputs, weights, labels)).flatten()
        / labels.size
    )
    np.testing.assert_allclose(gradient, expected_gradient, atol=1e-14)
    assert strided_samples == [(sample_id,) for sample_id in range(6, len(labels), 12)]
