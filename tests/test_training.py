"""Tests for gradients, the optimizer and the training jobs."""

from dataclasses import replace

import numpy as np
import pytest

from gustline.config import RecordType, Training, Windows
from gustline.model.network import Network, layer_shapes
from gustline.operators.quality import DataQualityError
from gustline.plans.terms_sql import look_backs
from gustline.sources.checkpoints import CheckpointTable
from tests import brute_force, fleet


@pytest.fixture
def expected(data_dir):
    return brute_force.folder(data_dir)


def _zero_baseline_mse(expected, farm_ids=None) -> float:
    labels = [
        labels.ravel()
        for farm_id, (_, labels) in expected.files(1).items()
        if farm_ids is None or farm_id in farm_ids
    ]
    return np.mean(np.concatenate(labels) ** 2)


@pytest.mark.parametrize(
    "starts", [[0, 1, 2, 3, 9, 14], [11, 2]], ids=["overlapping", "sparse"]
)
def test_gradient_matches_finite_differences(starts):
    rng = np.random.default_rng(3)
    network = Network.random(
        layer_shapes(RecordType("m", ("a", "b", "c"), ("b", "c")), Windows(6, 2), 4, 5),
        rng,
    )
    series, mixing, starts = (
        rng.normal(size=(20, 4, 3)),
        rng.uniform(size=(3, 4)),
        np.array(starts),
    )
    labels = rng.normal(size=(len(starts), 2, 3, 2))

    def compute_loss(params):
        return np.square(
            network.viewing(params).forecast(series, starts, mixing) - labels
        ).sum()

    weights = network.flatten()
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    loss, gradient = network.error_gradient(series, starts, mixing, labels)
    assert loss == pytest.approx(compute_loss(weights))
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def _check_training_log(log: list[dict], settings: Training) -> None:
    assert [entry["epoch"] for entry in log] == list(range(1, len(log) + 1))
    best_val_loss, epochs_since_best = np.inf, 0
    for entry in log:
        epochs_since_best = (
            0 if entry["val_loss"] < best_val_loss else epochs_since_best + 1
        )
        best_val_loss = min(best_val_loss, entry["val_loss"])
        assert entry["waited"] == epochs_since_best
        assert (
            epochs_since_best == settings.patience or entry["epoch"] == settings.epochs
        ) == (entry is log[-1])
        assert all(
            0 <= entry[name] < np.inf for name in ("train_loss", "val_loss", "val_mse")
        )


def test_rejects_duplicate_checkpoint_ids(spark, tmp_path):
    duplicates = [
        fleet.make_checkpoint(1, fleet.at(0)),
        fleet.make_checkpoint(1, fleet.at(10), seed=2),
    ]
    with pytest.raises(DataQualityError, match="share an id"):
        CheckpointTable.read(
            spark, fleet.write_tables(tmp_path, model_checkpoints=duplicates)
        ).load([1])
