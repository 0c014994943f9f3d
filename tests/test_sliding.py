"""Test that consecutive samples share matrix products and match the reference network."""

import numpy as np
import pytest

from gustline.config import DEFAULT_WINDOWS, Windows
from gustline.model import sliding
from tests.test_lanes import assert_matches_reference_network, small_farm


@pytest.mark.parametrize(
    "windows", [DEFAULT_WINDOWS, Windows(13, 3), Windows(1, 1)], ids=str
)
@pytest.mark.parametrize("samples", [24, 61])
def test_consecutive_samples_use_sliding_window_path(monkeypatch, windows, samples):
    monkeypatch.setattr("gustline.model.network.SparseLanes", None)
    monkeypatch.setattr(sliding, "BLOCK_UNITS", 30)
    assert_matches_reference_network(*small_farm(windows), 5 + np.arange(samples))


def test_extreme_outlier_affects_only_samples_containing_it():
    network, series, weights = small_farm()
    # Inject a synthetic faulty reading.
    series[147, 2] = 1e30
    assert_matches_reference_network(network, series, weights, np.arange(32))


def test_relu_gradient_is_zero_for_zero_window_and_zero_bias():
    network, series, weights = small_farm()
    assert_matches_reference_network(
        network._replace(b2=0 * network.b2), series, weights, np.arange(40)
    )


def test_network_propagates_only_biases_when_first_layer_is_inactive():
    network, series, weights = small_farm()
    assert_matches_reference_network(
        network._replace(b1=network.b1 - 1e6), series, weights, np.arange(30)
    )
