"""Model scoring: forecasts from look-back windows, and predictions, errors and gradients on historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.config import (
    EDGE_THRESHOLD,
    HELD_OUT_FILE,
    TRAINING_FILE,
    RecordType,
    Windows,
)
from gustline.model.network import Network
from gustline.model.patches import Patch, Patches, ForecastRequest, build_patches
from gustline.operators.graph import FarmGraph
from gustline.runtime import aggregate
from gustline.sources.checkpoints import Checkpoint, to_network

#: SQL aggregate for the MSE over ``sample_errors`` rows, weighting every forecast value equally.
POOLED_MSE = "sum(squared_error) / sum(value_count)"


class Variant(NamedTuple):
    """A network and edge threshold to score."""

    network: Network
    threshold: float = EDGE_THRESHOLD


def forecast_schema(record: RecordType) -> str:
    target_fields = ", ".join(f"{name} array<double>" for name in record.targets)
    return f"origin bigint, farm_id bigint, turb_id string, model_id bigint, {target_fields}"


def forecast_columns(
    patch: Patch,
    origins: Sequence[int],
    models: Mapping[int, Checkpoint],
    forecasts: np.ndarray,
) -> dict:
    """Convert the ``forecasts`` for a patch's own turbines, one sample per origin, to ``forecast_schema`` columns."""
    key_columns = {
        "origin": np.repeat(origins, len(patch.own)),
        "farm_id": patch["farm_id"],
        "turb_id": pa.concat_arrays([patch.own.turbine_ids] * len(origins)),
        "model_id": np.repeat(
            [models[origin].model_id for origin in origins], len(patch.own)
        ),
    }
    by_target = forecasts.transpose(3, 0, 2, 1).reshape(
        forecasts.shape[3], -1, forecasts.shape[1]
    )
    return key_columns | dict(zip(patch.record.targets, by_target))


def forecast_look_backs(
    look_backs_df: DataFrame,
    graph: FarmGraph,
    models: Mapping[int, Checkpoint],
    record: RecordType,
    windows: Windows,
) -> DataFrame:
    """Forecast from one series segment per ``origin`` and turbine, using that origin's checkpoint in ``models``.

    The result has ``origin``, ``farm_id``, ``turb_id``, ``model_id`` and an array of steps for each target.
    """
    threshold = graph.threshold

    def forecast_partition(partition: Iterator[Patch]) -> Iterator[dict]:
        for patch in partition:
            model = models[patch["origin"]]
            (forecasts,) = patch.forecasts(
                [ForecastRequest(model.network, threshold, np.zeros(1, int))]
            )
            yield forecast_columns(patch, [patch["origin"]], models, forecasts)

    num_lines = graph.member_count * len(models) * windows.inputs
    return build_patches(
        look_backs_df, graph.members, ["origin"], record, windows, num_lines
    ).map(forecast_partition, forecast_schema(record))


def explode_forecasts(forecasts_df: DataFrame, record: RecordType) -> DataFrame:
    """Explode forecasts to one row per turbine and ``step``. The timestamp of step 0 is the forecast origin."""
    steps_df = forecasts_df.selectExpr(
        "*", f"explode(sequence(0, size({record.targets[0]}) - 1)) AS step"
    )
    return steps_df.selectExpr(
        "turb_id",
        "step",
        "farm_id",
        "timestamp_seconds(origin) AS issued_at",
        f"timestamp_seconds(origin + bigint(step) * {record.slot_seconds}) AS ts",
        "model_id",
        *[f"{name}[step] AS {name}" for name in record.targets],
        "origin",
    )


def _forecast_variants(
    patch: Patch, variants: Mapping[int, Variant], starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        variants,
        patch.forecasts(
            [ForecastRequest(*variant, starts) for variant in variants.values()]
        ),
    )


def predict_variants(patches: Patches, variants: Mapping[int, Variant]) -> DataFrame:
    """Return the ``forecast``, labels (``target``) and targets' ``last_input`` per ``variant``, sample and turbine."""

    def predict_partition(partition: Iterator[Patch]) -> Iterator[dict]:
        for patch in partition:
            starts = np.arange(patch["samples"])
            num_rows = len(starts) * len(patch.own)
            for variant_id, forecasts in _forecast_variants(patch, variants, starts):
                yield {
                    "farm_id": patch["farm_id"],
                    "file_no": patch["file_no"],
                    "variant": variant_id,
                    "sample_id": np.repeat(
                        patch["first_sample"] + starts, len(patch.own)
                    ),
                    "turb_id": pa.concat_arrays([patch.own.turbine_ids] * len(starts)),
                    "forecast": forecasts.swapaxes(1, 2).reshape(num_rows, -1),
                    "target": patch.labels.swapaxes(1, 2).reshape(num_rows, -1),
                    "last_input": patch.targets[
                        starts + patch.windows.inputs - 1
                    ].reshape(num_rows, -1),
                }

    return patches.map(
        predict_partition,
        "farm_id bigint, file_no int, variant bigint, sample_id bigint, turb_id string, "
        "forecast array<double>, target array<double>, last_input array<double>",
    )


def sample_errors(
    patches: Patches,
    variants: Mapping[int, Variant] | Callable[[Patch], Mapping[int, Variant]],
    stride: Callable[[int], int] = lambda num_samples: 1,
) -> DataFrame:
    """Compute the ``squared_error`` summed over ``value_count`` forecast values, per tile, sample and ``variant``.

    All variants are scored in a single pass over each patch. ``stride`` maps a dataset's sample count to
    k, and only every k-th sample is scored.
    """

    def score_partition(partition: Iterator[Patch]) -> Iterator[dict]:
        for patch in partition:
            num_samples = patch["positions"] - patch.windows.span + 1
            step = stride(num_samples)
            starts = np.arange(
                (step // 2 - patch["first_sample"]) % step, patch["samples"], step
            )
            if not len(starts):
                continue
            key_columns = {
                name: patch[name] for name in ("farm_id", "file_no", "turbines", "tile")
            }
            for variant_id, forecasts in _forecast_variants(
                patch, variants(patch) if callable(variants) else variants, starts
            ):
                errors = (forecasts - patch.labels[starts]).reshape(len(starts), -1)
                yield key_columns | {
                    "samples": num_samples,
                    "variant": variant_id,
                    "sample_id": patch["first_sample"] + starts,
                    "squared_error": np.square(errors).sum(axis=1),
                    "value_count": errors.shape[1],
                }

    return patches.map(
        score_partition,
        "farm_id bigint, file_no int, turbines bigint, samples bigint, tile bigint, variant bigint, "
        "sample_id bigint, squared_error double, value_count bigint",
    )


def variants_from_patch_weights(
    threshold: float,
) -> Callable[[Patch], Mapping[int, Variant]]:
    """Return a function that builds a variant from a patch's own weight columns, ``w1`` to ``b4``."""
    return lambda patch: {0: Variant(to_network(patch), threshold)}


def file_errors(errors_df: DataFrame, key: str) -> DataFrame:
    """Aggregate ``sample_errors`` into ``fit_mse`` for the training files and ``test_mse`` for the held-out files.

    ``samples`` and ``test_samples`` are the sample counts of the largest training file and held-out file.
    """
    train_filter, test_filter = (
        f"FILTER (WHERE file_no = {file_no})"
        for file_no in (TRAINING_FILE, HELD_OUT_FILE)
    )
    return aggregate(
        errors_df,
        [key],
        f"sum(squared_error) {train_filter} / sum(value_count) {train_filter} AS fit_mse",
        f"sum(squared_error) {test_filter} / sum(value_count) {test_filter} AS test_mse",
        f"max(samples) {train_filter} AS samples",
        f"coalesce(max(samples) {test_filter}, 0) AS test_samples",
    )


def batch_errors(errors_df: DataFrame, batch_size: int) -> DataFrame:
    """Aggregate ``sample_errors`` over consecutive batches of samples. Only the last batch may be partial."""
    batches_df = aggregate(
        errors_df,
        [
            "farm_id",
            "file_no",
            "turbines",
            "samples",
            "variant",
            f"sample_id div {batch_size} AS batch_no",
        ],
        "sum(squared_error) AS squared_error",
        "sum(value_count) AS value_count",
    )
    return batches_df.selectExpr(
        "*",
        f"int(least({batch_size}, samples - batch_no * {batch_size})) AS batch_size",
        "squared_error / value_count AS batch_mse",
    )


class Loss(NamedTuple):
    """A pooled mean squared error and, if requested, its flattened gradient."""

    mse: float
    gradient: np.ndarray


def losses_by_file(
    patches: Patches, variant: Variant, *, differentiate: bool
) -> dict[int, Loss]:
    """Compute the exact loss per ``file_no`` in one pass. Gradients are computed only for the training files."""

    def compute_partition_losses(
        partition: Iterator[Patch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for patch in partition:
            requests = [ForecastRequest(*variant, np.arange(patch["samples"]))]
            if differentiate and patch["file_no"] == TRAINING_FILE:
                ((error, gradient),) = patch.gradients(requests)
            else:
                error = np.square(next(patch.forecasts(requests)) - patch.labels).sum()
                gradient = []
            yield patch["file_no"], np.concatenate(
                [[patch.labels.size, error], gradient]
            )

    totals = patches.sum(compute_partition_losses, visits=1 + differentiate)
    return {
        file_no: Loss(float(sums[1] / sums[0]), sums[2:] / sums[0])
        for file_no, sums in totals.items()
    }
