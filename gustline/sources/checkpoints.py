"""Model checkpoint validation, selection and conversion to and from tables.

A checkpoint is valid (``sound``) if its hidden sizes are positive and its eight tensors contain only finite values
and have exactly the shapes required by those sizes, the record type and the windows. Invalid ones are never used.
"""

from __future__ import annotations

import time
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gustline.config import TURBINE, DEFAULT_WINDOWS, RecordType, Windows
from gustline.functions.numbers import is_finite
from gustline.functions.time import EPOCH
from gustline.model.network import Network, layer_shapes
from gustline.operators.quality import DataQualityError, require_no_violations
from gustline.runtime import aggregate, create_local_df
from gustline.sources.tables import SCHEMAS, read_table

TENSOR_NAMES = Network._fields

#: Maximum number of networks a job holds or sends to its tasks at once; larger sets take multiple passes.
MODELS_PER_PASS = 32


class Checkpoint(NamedTuple):
    model_id: int
    network: Network


def new_model_id() -> int:
    """Return the current epoch microseconds, so ids differ even for models trained before either is published."""
    return time.time_ns() // 1_000


def to_network(row: dict) -> Network:
    return Network(*(np.array(row[name], dtype=np.float64) for name in TENSOR_NAMES))


def to_weight_fields(network: Network) -> dict:
    """Convert the hidden sizes and tensors of ``network`` to checkpoint row fields."""
    tensors = {name: tensor.tolist() for name, tensor in zip(TENSOR_NAMES, network)}
    return {"hidden_dim": len(network.b1), "hidden_win": len(network.b2), **tensors}


def to_checkpoint_row(checkpoint: Checkpoint, saved_at: int | None = None) -> dict:
    """Build a ``model_checkpoints`` row. ``saved_at`` is in epoch seconds and defaults to the current time."""
    timestamp = (
        datetime.now(UTC) if saved_at is None else EPOCH + timedelta(seconds=saved_at)
    )
    return {
        "model_id": checkpoint.model_id,
        "saved_at": timestamp,
        **to_weight_fields(checkpoint.network),
    }


def create_checkpoint_df(
    spark: SparkSession, checkpoint: Checkpoint, saved_at: int | None = None
) -> DataFrame:
    return create_local_df(
        spark, [to_checkpoint_row(checkpoint, saved_at)], SCHEMAS["model_checkpoints"]
    )


@dataclass(frozen=True)
class CheckpointTable:
    """A table with the ``model_checkpoints`` schema, validated against a record type and a pair of windows."""

    table: DataFrame
    record: RecordType = TURBINE
    windows: Windows = DEFAULT_WINDOWS

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, record: RecordType = TURBINE
    ) -> CheckpointTable:
        return cls(read_table(spark, data_dir, "model_checkpoints"), record)

    @cached_property
    def _judged(self) -> DataFrame:
        def build_check(tensor: str, shape_ok: str, entries: str) -> str:
            non_finite = f"filter({entries}, entry -> {is_finite('entry')} IS NOT TRUE)"
            return f"""struct('{tensor}' AS tensor, ({shape_ok}) IS TRUE AS shape_ok,
                coalesce(array_size({entries}), 0L) AS entries, coalesce(array_size({non_finite}), 0L) AS bad_entries)"""

        checks = []
        for layer, (num_rows, num_cols) in enumerate(
            layer_shapes(self.record, self.windows, "hidden_dim", "hidden_win"), 1
        ):
            w, b = f"w{layer}", f"b{layer}"
            weight_shape_ok = f"array_size({w}) = {num_rows} AND forall({w}, line -> array_size(line) = {num_cols})"
            checks.append(
                build_check(
                    w,
                    weight_shape_ok,
                    f"flatten(filter({w}, line -> line IS NOT NULL))",
                )
            )
            checks.append(build_check(b, f"array_size({b}) = {num_rows}", b))
        return self.table.selectExpr(
            "*", f"array({', '.join(checks)}) AS findings"
        ).selectExpr(
            "*",
            "hidden_dim > 0 AND hidden_win > 0 AND forall(findings, f -> f.shape_ok AND f.bad_entries = 0) AS sound",
        )

    def shape_report(self) -> DataFrame:
        """Return ``shape_ok``, ``entries`` and ``bad_entries`` for each tensor, with its checkpoint's ``sound`` flag."""
        return self._judged.selectExpr("model_id", "inline(findings)", "sound")

    def faults(self) -> DataFrame:
        """Return the tensors that fail validation."""
        return (
            self.shape_report()
            .where("NOT shape_ok OR bad_entries > 0 OR entries = 0")
            .drop("sound")
        )

    def require_sound(self) -> None:
        """Raise unless every checkpoint is valid for the record type's dimensions and the windows."""
        require_no_violations(
            self.faults(), "weights do not fit the data or are not finite"
        )

    @cached_property
    def sound(self) -> DataFrame:
        return self._judged.where("sound").drop("findings", "sound")

    def newest(self, before: int | None = None) -> Checkpoint | None:
        """Return the latest valid checkpoint, optionally saved strictly ``before`` a time. Break ties by highest id."""
        valid_df = (
            self.sound
            if before is None
            else self.sound.where(f"saved_at < timestamp_seconds({before})")
        )
        row = valid_df.orderBy(["saved_at", "model_id"], ascending=False).first()
        return row and Checkpoint(row.model_id, to_network(row))

    def catalog(self) -> list[tuple[int, int]]:
        """List the save time (epoch microseconds) and id of each valid checkpoint, oldest first, without weights."""
        return sorted(
            map(
                tuple,
                self.sound.selectExpr("unix_micros(saved_at)", "model_id").collect(),
            )
        )

    def ids_in_force(self, origins: Iterable[int]) -> dict[int, int]:
        """Map each origin to the id of the latest checkpoint saved strictly before it, omitting origins with none."""
        catalog = self.catalog()
        prior_counts = {
            origin: bisect_left(catalog, (origin * 1_000_000,)) for origin in origins
        }
        return {
            origin: catalog[count - 1][1]
            for origin, count in prior_counts.items()
            if count
        }

    def in_force(self, origins: Sequence[int]) -> dict[int, Checkpoint]:
        """Like ``ids_in_force``, but also load the weights."""
        if len(origins) == 1:
            checkpoint = self.newest(before=origins[0])
            return {origins[0]: checkpoint} if checkpoint else {}
        ids_by_origin = self.ids_in_force(origins)
        checkpoints = self.load(set(ids_by_origin.values()))
        return {
            origin: checkpoints[model_id] for origin, model_id in ids_by_origin.items()
        }

    def load(self, model_ids: Iterable[int]) -> dict[int, Checkpoint]:
        """Load the valid checkpoints for at most ``MODELS_PER_PASS`` ids. Raise if two of them share an id."""
        sorted_ids = sorted(model_ids)
        if len(sorted_ids) > MODELS_PER_PASS:
            raise ValueError(f"load at most {MODELS_PER_PASS} checkpoints at a time")
        rows = (
            self.sound.where(
                f"model_id IN ({', '.join(map(str, sorted_ids))})"
            ).collect()
            if sorted_ids
            else []
        )
        if len(rows) > len({row.model_id for row in rows}):
            raise DataQualityError(
                f"several checkpoints share an id among {sorted_ids}"
            )
        return {row.model_id: Checkpoint(row.model_id, to_network(row)) for row in rows}

    def next_id(self) -> int:
        """Return an id not used by any checkpoint, valid or invalid."""
        return self.table.selectExpr("coalesce(max(model_id), 0) + 1").first()[0]


def to_parameters(checkpoints: DataFrame) -> DataFrame:
    """Explode checkpoints to one row per parameter: ``layer``, ``kind``, ``row_no``, ``col_no`` and ``val``."""
    tensor_structs = ", ".join(
        f"struct({n} AS layer, '{kind}' AS kind, {matrix} AS matrix)"
        for n in (1, 2, 3, 4)
        for kind, matrix in (
            ("weight", f"w{n}"),
            ("bias", f"transform(b{n}, b -> array(b))"),
        )
    )
    return (
        checkpoints.selectExpr(
            "model_id", "saved_at", f"inline(array({tensor_structs}))"
        )
        .selectExpr("*", "posexplode(matrix) AS (row_no, line)")
        .selectExpr(
            "model_id",
            "layer",
            "kind",
            "row_no",
            "posexplode(line) AS (col_no, val)",
            "saved_at",
        )
    )


def from_parameters(parameters: DataFrame) -> DataFrame:
    """Rebuild checkpoints from the output of ``to_parameters``, regardless of row order."""
    model_keys = ["model_id", "saved_at"]
    tensor_keys = [*model_keys, "layer", "kind"]
    matrix_rows = aggregate(
        parameters,
        [*tensor_keys, "row_no"],
        "sort_array(collect_list(struct(col_no, val))).val AS line",
    )
    matrices = aggregate(
        matrix_rows,
        tensor_keys,
        "sort_array(collect_list(struct(row_no, line))).line AS matrix",
    )
    tensor_exprs = []
    for n in (1, 2, 3, 4):
        tensor_exprs.append(
            f"any_value(if(layer = {n} AND kind = 'weight', matrix, NULL), true) AS w{n}"
        )
        tensor_exprs.append(
            f"flatten(any_value(if(layer = {n} AND kind = 'bias', matrix, NULL), true)) AS b{n}"
        )
    checkpoints = aggregate(matrices, model_keys, *tensor_exprs)
    return checkpoints.selectExpr(
        *model_keys, "size(b1) AS hidden_dim", "size(b2) AS hidden_win", *TENSOR_NAMES
    )
