"""Naive reference implementations of the neural network and message validation, one farm or message at a time."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, datetime
from functools import cache, cached_property

import numpy as np
import pandas as pd

from gustline.config import TURBINE
from gustline.plans.checkpoints_sql import VALID_CHECKPOINTS
from gustline.plans.history_sql import PREPARED_SERIES
from gustline.plans.terms_sql import NUMERIC_PATTERN, SITED
from tests.compare import connect

MEASURES = list(TURBINE.measures)
TENSOR_NAMES = ("w1", "b1", "w2", "b2", "w3", "b3", "w4", "b4")


def compute_edge_weights(positions: np.ndarray, threshold: float = 0.8) -> np.ndarray:
    distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    is_edge = ~np.eye(len(positions), dtype=bool)
    sigma = distances[is_edge].std()
    weights = np.exp(-((distances / sigma) ** 2)) if sigma else np.zeros_like(distances)
    return np.where(is_edge & (weights > threshold), weights, 0)


def _einsum(subscripts: str, *operands: np.ndarray) -> np.ndarray:
    return np.einsum(subscripts, *operands, optimize=True)


def compute_activations(
    model: dict, inputs: np.ndarray, edge_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each layer's activations for inputs of shape (samples, turbines, slots, measures)."""
    w1, b1, w2, b2, w3, b3, w4, b4 = (np.array(model[name]) for name in TENSOR_NAMES)
    a = np.maximum(_einsum("hf,nvtf->nvth", w1, inputs) + b1, 0)
    b = np.maximum(_einsum("kt,nvth->nvkh", w2, a) + b2[:, None], 0)
    m = _einsum("uv,nukh->nvkh", edge_weights, b) / (len(edge_weights) - 1)
    c = np.maximum(_einsum("sk,nvkh->nvsh", w3, m) + b3[:, None], 0)
    return a, b, m, c, _einsum("dh,nvsh->nvsd", w4, c) + b4


def forecast(model: dict, inputs: np.ndarray, edge_weights: np.ndarray) -> np.ndarray:
    """Return predictions for the first target, with shape (samples, turbines, steps)."""
    return np.concatenate(
        [
            compute_activations(model, sample[None], edge_weights)[-1][..., 0]
            for sample in inputs
        ]
    )


def error_gradient(
    model: dict, inputs: np.ndarray, edge_weights: np.ndarray, labels: np.ndarray
) -> dict:
    """Compute the gradient of the sum of squared errors."""
    a, b, m, c, out = compute_activations(model, inputs, edge_weights)
    d_out = 2 * (out - labels[..., None])
    d_c = _einsum("nvsd,dh->nvsh", d_out, np.array(model["w4"])) * (c > 0)
    d_m = _einsum("nvsh,sk->nvkh", d_c, np.array(model["w3"]))
    d_b = (
        _einsum("nvkh,uv->nukh", d_m, edge_weights) / (len(edge_weights) - 1) * (b > 0)
    )
    d_a = _einsum("nvkh,kt->nvth", d_b, np.array(model["w2"])) * (a > 0)
    return {
        "w1": _einsum("nvth,nvtf->hf", d_a, inputs),
        "b1": d_a.sum(axis=(0, 1, 2)),
        "w2": _einsum("nvkh,nvth->kt", d_b, a),
        "b2": d_b.sum(axis=(0, 1, 3)),
        "w3": _einsum("nvsh,nvkh->sk", d_c, m),
        "b3": d_c.sum(axis=(0, 1, 3)),
        "w4": _einsum("nvsd,nvsh->dh", d_out, c),
        "b4": d_out.sum(axis=(0, 1, 2)),
    }


def parse_message(body: str | None, measures: list[str] = MEASURES) -> dict | str:
    """Parse a message body into a reading, or return the rejection reason if it is invalid."""
    try:
        fields = json.loads(body)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    if not {"timestamp", "turb_id", *measures} <= set(fields):
        return "missing_key"
    raw_ts = fields["timestamp"]
    turb_id = fields["turb_id"]
    try:
        if type(raw_ts) is int:
            ts = datetime.fromtimestamp(raw_ts, UTC)
        else:
            ts = datetime.strptime(raw_ts + "Z", "%Y-%m-%dT%H:%M:%S%z")
    except (TypeError, ValueError, OverflowError):
        return "bad_timestamp"
    if ts.year < 1970:
        return "bad_timestamp"
    if type(turb_id) not in (int, str) or turb_id == "":
        return "bad_turb_id"
    raw_values = [
        fields[name] if isinstance(fields[name], str) else json.dumps(fields[name])
        for name in measures
    ]
    if not all(
        re.fullmatch(NUMERIC_PATTERN, text) or text in ("NaN", "Infinity", "-Infinity")
        for text in raw_values
    ):
        return "bad_measure"
    values = [
        value if math.isfinite(value) else None for value in map(float, raw_values)
    ]
    return {"turb_id": str(turb_id), "ts": ts, **dict(zip(measures, values))}


class ReferenceResults:
    """Expected test results for one data directory, computed without Spark."""

    def __init__(self, data_dir: str):
        self.db = connect(data_dir)

    def rows(self, query: str) -> list[dict]:
        return self.db.sql(query).to_arrow_table().to_pylist()

    def messages(self, measures: list[str] = MEASURES) -> tuple[list[dict], list[dict]]:
        """Return the accepted readings and rejected messages, ordered by message ID."""
        accepted, rejected = [], []
        for row in self.rows(
            "SELECT DISTINCT * FROM reading_messages ORDER BY message_id"
        ):
            if isinstance(result := parse_message(row["body"], measures), dict):
                accepted.append({"message_id": row["message_id"], **result})
            else:
                rejected.append({**row, "reason": result})
        return accepted, rejected

    @cached_property
    def merged_points(self) -> list[dict]:
        """The contents of the raw store after upserting the accepted messages."""
        key_cols = ("measurement", "turb_id", "ts", "field_name")
        raw_points = self.rows(
            "SELECT * FROM raw_points WHERE isfinite(val) ORDER BY seq"
        )
        store = {
            tuple(row[name] for name in key_cols): (row["val"], None)
            for row in raw_points
        }
        for reading in self.messages()[0]:
            for name in MEASURES:
                if reading[name] is not None:
                    store["turb_ts", reading["turb_id"], reading["ts"], name] = (
                        reading[name],
                        reading["message_id"],
                    )
        return [
            dict(zip((*key_cols, "val", "message_id"), key + latest))
            for key, latest in store.items()
        ]

    @cached_property
    def models(self) -> list[dict]:
        """The valid model checkpoints, oldest first."""
        rows = self.rows(f"{VALID_CHECKPOINTS} ORDER BY saved_at, model_id")
        return [
            row | {name: np.array(row[name]) for name in TENSOR_NAMES} for row in rows
        ]

    def in_force(self, origin: datetime) -> dict | None:
        return next(
            (model for model in reversed(self.models) if model["saved_at"] < origin),
            None,
        )

    @cached_property
    def farms(self) -> dict[int, pd.DataFrame]:
        """Turbine coordinates, indexed by turbine ID, for each farm with enough turbines to form a graph."""
        sites_pdf = (
            self.db.sql(f"SELECT * FROM {SITED} ORDER BY turb_id")
            .df()
            .set_index("turb_id")
        )
        return {
            farm_id: farm[["x", "y"]]
            for farm_id, farm in sites_pdf.groupby("farm_id")
            if len(farm) > 1
        }

    def weights(self, farm_id: int, threshold: float = 0.8) -> np.ndarray:
        return compute_edge_weights(self.farms[farm_id].to_numpy(), threshold)

    def forecasts(self, look_back_sql: str, model: dict | None = None) -> list[dict]:
        """Compute forecasts from SQL that returns 144 rows per ``origin`` and turbine, skipping incomplete farms."""
        rows = []
        for origin, series in (
            self.db.sql(f"SELECT * FROM {look_back_sql} ORDER BY ts")
            .df()
            .groupby("origin")
        ):
            windows = {
                turb_id: window[MEASURES].to_numpy()
                for turb_id, window in series.groupby("turb_id")
            }
            active_model = model or self.in_force(origin)
            for farm_id, farm in self.farms.items():
                if active_model and set(farm.index) <= set(windows):
                    inputs = np.array([[windows[turb_id] for turb_id in farm.index]])
                    (predictions,) = forecast(
                        active_model, inputs, self.weights(farm_id)
                    )
                    rows += [
                        {
                            "turb_id": farm.index[turbine_idx],
                            "step": step,
                            "farm_id": farm_id,
                            "issued_at": origin,
                            "ts": origin + pd.Timedelta(minutes=10 * step),
                            "model_id": active_model["model_id"],
                            "patv": value,
                        }
                        for (turbine_idx, step), value in np.ndenumerate(predictions)
                    ]
        return rows

    @cached_property
    def samples(self) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Inputs (samples, turbines, 144, 10) and labels (samples, turbines, 12) for each dataset with samples."""
        prepared_pdf = self.db.sql(
            f"SELECT * FROM ({PREPARED_SERIES}) ORDER BY turb_id, pos"
        ).df()
        samples = {}
        for (farm_id, file_no), rows in prepared_pdf.groupby(["farm_id", "file_no"]):
            series = (
                rows[MEASURES]
                .to_numpy()
                .reshape(len(self.farms[farm_id]), -1, len(MEASURES))
            )
            if series.shape[1] >= 156:
                windows = np.lib.stride_tricks.sliding_window_view(
                    series, 156, axis=1
                ).transpose(1, 0, 3, 2)
                samples[int(farm_id), int(file_no)] = (
                    windows[:, :, :144],
                    windows[:, :, 144:, -1],
                )
        return samples

    def files(self, file_no: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {
            farm_id: arrays
            for (farm_id, number), arrays in self.samples.items()
            if number == file_no
        }

    def errors(
        self, model: dict, farm_id: int, file_no: int, threshold: float = 0.8
    ) -> np.ndarray:
        inputs, labels = self.samples[farm_id, file_no]
        return forecast(model, inputs, self.weights(farm_id, threshold)) - labels

    def mse(
        self,
        model: dict,
        file_no: int,
        farm_id: int | None = None,
        threshold: float = 0.8,
    ) -> float | None:
        """Return the MSE on ``file_no`` for one farm or pooled across all farms, or None if there are no samples."""
        farms = [farm for farm in self.files(file_no) if farm_id in (None, farm)]
        errors = [
            self.errors(model, farm, file_no, threshold).ravel() for farm in farms
        ]
        return float(np.mean(np.concatenate(errors) ** 2)) if errors else None

    def gradient(self, model: dict) -> dict:
        """Compute the gradient of the MSE pooled across all training files."""
        grad_sums, label_count = dict.fromkeys(TENSOR_NAMES, 0), 0
        for farm_id, (inputs, labels) in self.files(1).items():
            for start in range(0, len(inputs), 16):
                batch_grad = error_gradient(
                    model,
                    inputs[start : start + 16],
                    self.weights(farm_id),
                    labels[start : start + 16],
                )
                grad_sums = {
                    name: grad_sums[name] + batch_grad[name] for name in TENSOR_NAMES
                }
            label_count += labels.size
        return {name: total / label_count for name, total in grad_sums.items()}


@cache
def folder(data_dir: str) -> ReferenceResults:
    return ReferenceResults(data_dir)


def pick(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
