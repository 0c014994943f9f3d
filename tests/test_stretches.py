"""Tests for runs of consecutive samples, which share matrix products and are the unit of shuffling in large fleets."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gustline.config import TURBINE, DEFAULT_WINDOWS
from gustline.model.patches import Patch
from gustline.model.sliding import split_sliding_runs


def _make_random_patch(num_samples: int) -> Patch:
    """Build a single patch of three collinear turbines with random readings."""
    series = np.random.default_rng(2).uniform(
        0, 500, (3, len(TURBINE.measures), num_samples + DEFAULT_WINDOWS.span - 1)
    )
    pieces = [
        {
            "turb_id": str(i),
            "x": float(i),
            "y": 0.0,
            "first_pos": 0,
            **dict(zip(TURBINE.measures, measures.tolist())),
        }
        for i, measures in enumerate(series)
    ]
    sizes = {
        "turbines": 3,
        "positions": series.shape[2],
        "first_sample": 0,
        "samples": num_samples,
    }
    batch = pa.RecordBatch.from_pylist(
        [{"farm_id": 7, "sigma": 3.0, "pieces": pieces, **sizes}]
    )
    return Patch(iter([batch]), TURBINE, DEFAULT_WINDOWS).held()


def test_split_sliding_runs_groups_short_runs():
    starts = np.concatenate([[90, 5, 6], np.arange(10, 40), [3], np.arange(50, 80)])
    groups = [starts[indices].tolist() for indices in split_sliding_runs(starts)]
    assert groups == [list(range(10, 40)), list(range(50, 80)), [90, 5, 6, 3]]
    assert split_sliding_runs(starts[:0]) == []
