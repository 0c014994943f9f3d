"""Test that sparse matrix products skip inactive ReLU lanes and match the reference network."""

import platform
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from gustline.config import TURBINE, DEFAULT_WINDOWS, Windows
from gustline.model import lanes
from gustline.model.network import Network, layer_shapes
from tests import brute_force


def small_farm(
    windows: Windows = DEFAULT_WINDOWS, turbines: int = 5
) -> tuple[Network, np.ndarray, np.ndarray]:
    """Return a random network, a 400-step turbine series with long idle periods, and the edge weights."""
    rng = np.random.default_rng(1)
    series = rng.uniform(0, 500, (400, turbines, 10))
    weights = rng.uniform(size=(turbines, turbines))
    series[:170, 0], series[:, 1] = 0, 0
    return (
        Network.random(layer_shapes(TURBINE, windows, 16, 78), rng),
        series,
        weights * (1 - np.eye(turbines)),
    )


def assert_matches_reference_network(
    network: Network, series: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> None:
    """Assert that the per-sample forecasts and the batch gradient match the reference network."""
    inputs = np.stack(
        [series[start : start + network.w2.shape[1]].swapaxes(0, 1) for start in starts]
    )
    model = network._asdict()
    normalized_adjacency = weights.T / (len(weights) - 1)
    forecasts = network.forecast(series, starts, normalized_adjacency)
    expected_forecasts = brute_force.forecast(model, inputs, weights)
    np.testing.assert_allclose(
        forecasts[..., 0].swapaxes(1, 2), expected_forecasts, rtol=1e-10, atol=1e-10
    )
    _, gradient = network.error_gradient(
        series, starts, normalized_adjacency, np.full_like(forecasts, 300)
    )
    expected_gradients = brute_force.error_gradient(
        model, inputs, weights, np.full_like(expected_forecasts, 300)
    )
    for name, param_gradient in network.viewing(gradient)._asdict().items():
        np.testing.assert_allclose(
            param_gradient,
            expected_gradients[name],
            rtol=0,
            atol=1e-11 * np.abs(expected_gradients[name]).max(),
        )


@pytest.mark.parametrize("starts", [[7], [250, 3, 20, 3], [256, 0, 100, 101, 30]])
def test_supports_arbitrary_unordered_sample_starts(monkeypatch, starts):
    monkeypatch.setattr(lanes, "BLOCK_LANES", 70)
    monkeypatch.setattr(lanes, "CHUNK_LANES", 250)
    assert_matches_reference_network(*small_farm(), np.array(starts))


@pytest.mark.parametrize(
    "bias, products",
    [("b1", 0), ("b3", 1), ("b4", 2)],
    ids=["no_input", "no_slope", "both"],
)
def test_lanes_skip_forward_pass_on_zero_input_and_backward_pass_on_zero_gradient(
    monkeypatch, bias, products
):
    network, series, weights = small_farm()
    network = network._replace(b1=network.b1 + 1e3, b3=network.b3 + 1e4)
    getattr(network, bias)[:] = -1e6
    original_inputs = lanes.SparseLanes._inputs
    processed_lanes = []
    monkeypatch.setattr(
        lanes.SparseLanes,
        "_inputs",
        lambda self, indices: processed_lanes.extend(indices)
        or original_inputs(self, indices),
    )
    network.error_gradient(
        series, np.array([0, 200]), weights / 4, np.zeros((2, 12, 5, 1))
    )
    assert len(processed_lanes) == products * 2 * 5 * 16
    assert_matches_reference_network(network, series, weights, np.array([0, 200]))


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators have other rules"
)
def test_consecutive_gradient_steps_reuse_memory():
    script = """
import resource, numpy as np
from tests.test_lanes import small_farm
network, series, weights = small_farm(turbines=20)
for _ in range(24):
    network.error_gradient(series, np.arange(0, 240, 30), weights, np.zeros((8, 12, 20, 1)))
    print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
"""
    page_faults = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    ).split()
    assert int(page_faults[-1]) - int(page_faults[3]) < 20 * 100
