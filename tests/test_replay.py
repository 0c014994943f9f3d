"""Test the per-origin overhead of a replay, excluding network inference."""

import tracemalloc

import numpy as np
from gustline.operators.look_backs import fill_look_back
from gustline.plans.forecasting import replay_all_origins
from tests.fleet import at


def test_fills_leading_and_trailing_lookback_gaps_with_bounded_memory():
    means = np.full((1_000, 144), np.nan)
    means[:, 100] = 7
    tracemalloc.start()
    filled, (_, peak_bytes) = fill_look_back(means), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (filled == 7).all() and peak_bytes < 3 * means.nbytes
