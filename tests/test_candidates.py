"""Test that candidate models, including wide ones, take the same training steps with no wasted matmuls or idle tasks."""

import threading
from dataclasses import replace

import numpy as np
import pytest

from gustline.config import TURBINE, DEFAULT_WINDOWS, Windows
from gustline.model.blocked import OverlappingKernel
from gustline.model.network import Network, layer_shapes
from gustline.model.sliding import SlidingKernel
from tests.test_lanes import assert_matches_reference_network, small_farm

CONSECUTIVE = 150 + np.arange(19)
SCATTERED = np.array([190, 153, 170, 153, 200, 161, 150, 188, 176, 205, 199])


def _make_large_farm(
    windows: Windows = DEFAULT_WINDOWS,
) -> tuple[Network, np.ndarray, np.ndarray]:
    _, series, weights = small_farm(turbines=8)
    return (
        Network.random(
            layer_shapes(TURBINE, windows, 64, 72), np.random.default_rng(3)
        ),
        series,
        weights,
    )


@pytest.mark.parametrize("windows", [DEFAULT_WINDOWS, Windows(29, 3)], ids=str)
@pytest.mark.parametrize(
    "starts", [CONSECUTIVE, SCATTERED], ids=["consecutive", "scattered"]
)
def test_wide_network_does_not_copy_windows(monkeypatch, windows, starts):
    monkeypatch.setattr("gustline.model.network.SparseLanes", None)
    assert_matches_reference_network(*_make_large_farm(windows), starts)


@pytest.mark.parametrize(
    "kind, starts", [(SlidingKernel, CONSECUTIVE), (OverlappingKernel, SCATTERED)]
)
@pytest.mark.parametrize("falling", [50, 72])
def test_backward_pass_skips_inactive_rows_for_stable_units(
    monkeypatch, kind, starts, falling
):
    network, series, weights = _make_large_farm()
    # Every second unit is stable (always active). The others have inputs so small that b2 keeps all their rows active.
    network.w1[1::2], network.b1[1::2], network.b1[::2] = np.eye(10)[0], -490, 1e3
    network.w2[:falling] -= 0.05
    network.w2[falling:] += 0.05
    network.b2[:] = 10
    original_multiply_back = kind._multiply_back
    row_counts = []
    monkeypatch.setattr(
        kind,
        "_multiply_back",
        lambda *args: row_counts.append(len(args[2])) or original_multiply_back(*args),
    )
    assert_matches_reference_network(network, series, weights, starts)
    assert set(row_counts) == {72 - falling, 72}


@pytest.mark.parametrize("cell", [1e30, np.nan])
def test_corrupt_value_affects_exactly_the_scattered_samples_that_read_it(cell):
    network, series, weights = _make_large_farm()
    baseline = network.forecast(series, SCATTERED, weights)
    # Inject a synthetic corrupt reading.
    series[165, 2] = cell
    changed_mask = ~np.isclose(
        network.forecast(series, SCATTERED, weights), baseline, rtol=1e-10
    ).all(axis=(1, 2, 3))
    assert changed_mask.tolist() == (SCATTERED <= 165).tolist()
