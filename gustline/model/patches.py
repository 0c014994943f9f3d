"""Partitioning of the network's computation across Spark tasks.

A *patch* is one tile of a farm over one time range. The network uses one-hop message passing, so a tile's
forecasts and gradients depend only on its own turbines and their incoming neighbours, and patches can be
processed independently. A task receives a patch as consecutive rows, one *part* per source tile. It keeps the
tile's own part in memory and accumulates messages from the other parts one at a time. Row size and task memory
therefore do not grow with farm size or history length, and overlapping windows exist only as NumPy views.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DEFAULT_WINDOWS, RecordType, Windows
from gustline.model.network import Network
from gustline.operators.datasets import Datasets
from gustline.operators.graph import TILE_SIZE, FarmGraph
from gustline.operators.samples import build_sample_chunks
from gustline.operators.sites import group_turbines
from gustline.operators.strips import pack_segments
from gustline.runtime import aggregate, ddl_to_arrow_schema, limit_arrow_batch_size

#: Bounds on patch size (turbines times samples). Small patches balance load better; large ones overlap less.
MIN_PATCH_WORK, MAX_PATCH_WORK = 2_048, 16_384
MIN_PATCH_SAMPLES, MAX_PATCH_SAMPLES = 24, 1_024
PATCHES_PER_TASK = 4

#: Patches differ in cost, so each core gets several tasks to balance the load.
TASKS_PER_CORE = 2

#: Lines (one per turbine and position) per task: the minimum that justifies its overhead, and the maximum average.
MIN_TASK_LINES, MAX_TASK_LINES = 4_096, 500_000

#: Partial sums from up to this many tasks are collected directly; above that, Spark aggregates them first.
MAX_FETCHED_PARTIALS = 32

#: Columns that identify a historical patch's time range: its file, the file's length, and its sample range.
SAMPLE_PERIOD = ("file_no", "positions", "first_sample", "samples")


class ForecastRequest(NamedTuple):
    """A network and edge threshold to apply to the samples that begin at the positions ``starts`` of a patch."""

    network: Network
    threshold: float
    starts: np.ndarray


class PatchPart:
    """Series segments (``pieces``) for a set of turbines. Turbines are sorted by id, regardless of shuffle order."""

    def __init__(self, pieces: pa.StructArray, measures: Sequence[str]):
        self.pieces, self.measures = pieces, measures
        self.turbine_ids = pc.unique(pieces.field("turb_id")).sort()
        self.turbine_of_piece = pc.index_in(
            pieces.field("turb_id"), self.turbine_ids
        ).to_numpy()
        self._first_pieces = np.unique(self.turbine_of_piece, return_index=True)[1]
        self.wired: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return len(self.turbine_ids)

    def per_turbine(self, name: str) -> pa.Array:
        """Return one value per turbine for a field that is constant across the turbine's segments."""
        return self.pieces.field(name).take(self._first_pieces)

    @cached_property
    def series(self) -> np.ndarray:
        """The measures, with shape (positions, turbines, measures)."""
        lengths = self.pieces.field(self.measures[0]).value_lengths().to_numpy()
        offsets = self.pieces.field("first_pos").to_numpy() - (
            np.cumsum(lengths) - lengths
        )
        pos = np.repeat(offsets, lengths) + np.arange(lengths.sum())
        if len(pos) != (pos.max() + 1) * len(self):
            raise ValueError(
                f"turbine {self.turbine_ids[0]} and its neighbours have series of different lengths"
            )
        row_indices = pos * len(self) + np.repeat(self.turbine_of_piece, lengths)
        series = np.zeros((len(row_indices), len(self.measures)))
        for column, name in zip(series.T, self.measures):
            column[row_indices] = self.pieces.field(name).flatten().to_numpy()
        return series.reshape(-1, len(self), len(self.measures))


def _serialize_parts(parts: pa.Array) -> pa.Array:
    """Serialize each part's segments to one Arrow IPC binary value, avoiding per-element conversion in Spark."""
    serialized = []
    for segments in parts:
        batch = pa.RecordBatch.from_struct_array(segments.values)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        serialized.append(sink.getvalue().to_pybytes())
    return pa.array(serialized, pa.binary())


def _deserialize_pieces(row: pa.RecordBatch) -> pa.StructArray:
    """Return the segments in one row, deserializing them if needed."""
    (segments,) = row["pieces"]
    if isinstance(segments, pa.BinaryScalar):
        return (
            pa.ipc.open_stream(segments.as_buffer()).read_next_batch().to_struct_array()
        )
    return segments.values


class Patch:
    """One patch inside a task. ``patch[name]`` reads a column of its rows.

    Neighbour parts are streamed, so a patch that has any supports only one call to ``forecasts`` or ``gradients``
    unless ``held`` has loaded them into memory.
    """

    def __init__(
        self, rows: Iterator[pa.RecordBatch], record: RecordType, windows: Windows
    ):
        self.row = next(rows)
        self.record = record
        self.windows = windows
        self.own = PatchPart(_deserialize_pieces(self.row), record.measures)
        self._visits = groupby(rows, lambda row: row["visit"][0].as_py())
        self._has_neighbours = False
        self._held: list[PatchPart] | None = None

    def __getitem__(self, name: str):
        return self.row[name][0].as_py()

    def neighbours(self) -> Iterator[PatchPart]:
        """Iterate over the neighbour parts, using the next of the ``visits`` passes requested in ``Patches.map``."""
        if self._held is not None:
            return iter(self._held)
        pass_no, rows = next(self._visits, (None, ()))
        if pass_no is None and self._has_neighbours:
            raise RuntimeError("the other parts of this patch have already gone by")
        self._has_neighbours = pass_no is not None
        return (
            PatchPart(_deserialize_pieces(row), self.record.measures) for row in rows
        )

    def held(self) -> Patch:
        """Load all parts into memory for repeated passes and return this patch. The caller must ensure they fit."""
        self._held = list(self.neighbours())
        return self

    @cached_property
    def targets(self) -> np.ndarray:
        """The targets of this tile's turbines, with shape (positions, receivers, targets)."""
        return self.own.series[
            :, :, [self.record.measures.index(name) for name in self.record.targets]
        ]

    @cached_property
    def labels(self) -> np.ndarray:
        """The labels of this tile's turbines, with shape (samples, steps, receivers, targets)."""
        future_targets = self.targets[self.windows.inputs :]
        return np.moveaxis(
            sliding_window_view(future_targets, self.windows.outputs, axis=0), -1, 1
        )

    def _weights(self, part: PatchPart) -> np.ndarray:
        """Return (receivers, senders) edge weights, read from a saved graph or computed from coordinates and sigma."""
        weights = np.zeros((len(self.own), len(part)))
        if self["sigma"] is None:
            edges = part.per_turbine("links")
            receiver_indices, saved_weights = (
                edges.flatten().field(name).to_numpy() for name in ("seat", "weight")
            )
            weights[receiver_indices, edges.value_parent_indices().to_numpy()] = (
                saved_weights
            )
        elif self["sigma"] > 0:
            offsets = (
                np.subtract.outer(self.own.per_turbine(axis), part.per_turbine(axis))
                for axis in "xy"
            )
            weights = np.exp(-np.square(np.hypot(*offsets) / self["sigma"]))
        return weights

    def wiring(
        self, part: PatchPart, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of turbines in ``part`` with an edge into this tile, and their edge weights.

        The weights are normalized by N - 1 and have shape (receivers, senders).
        """
        weights = self._weights(part)
        weights[weights <= threshold] = 0
        if part is self.own:
            np.fill_diagonal(weights, 0)
        senders = (
            np.flatnonzero(weights.any(axis=0)) if weights.any() else np.zeros(1, int)
        )
        return senders, np.ascontiguousarray(weights[:, senders]) / (
            self["turbines"] - 1
        )

    def _inputs(
        self, part: PatchPart, request: ForecastRequest
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the series, sample starts and adjacency matrix for ``part``, in the network's precision."""
        cache_key = threshold, dtype = request.threshold, request.network.w1.dtype
        if cache_key not in part.wired:
            senders, adjacency = self.wiring(part, threshold)
            series = (
                part.series
                if len(senders) == len(part)
                else part.series.take(senders, axis=1)
            )
            part.wired[cache_key] = series.astype(dtype, copy=False), adjacency.astype(
                dtype, copy=False
            )
        series, adjacency = part.wired[cache_key]
        return series, request.starts, adjacency

    def _inflows(self, requests: Sequence[ForecastRequest]) -> list[np.ndarray | None]:
        inflows = [None] * len(requests)
        for part in self.neighbours():
            for index, request in enumerate(requests):
                messages = request.network.inflow(*self._inputs(part, request))
                inflows[index] = (
                    messages if inflows[index] is None else inflows[index] + messages
                )
        return inflows

    def forecasts(self, requests: Sequence[ForecastRequest]) -> Iterator[np.ndarray]:
        """Yield this tile's forecasts for each request, with shape (samples, steps, receivers, targets)."""
        for request, inflow in zip(requests, self._inflows(requests)):
            yield request.network.forecast(*self._inputs(self.own, request), inflow)

    def gradients(
        self, requests: Sequence[ForecastRequest]
    ) -> list[tuple[float, np.ndarray]]:
        """Return this tile's squared error and its flattened gradient for each request. Needs two neighbour passes."""
        inflows = self._inflows(requests)
        results = [
            request.network.error_gradient(
                *self._inputs(self.own, request), self.labels[request.starts], inflow
            )
            for request, inflow in zip(requests, inflows)
        ]
        for part in self.neighbours():
            for request, d_inflow, (_, gradient) in zip(requests, inflows, results):
                gradient += request.network.sender_gradient(
                    *self._inputs(part, request), lambda idx, _: d_inflow[idx]
                )
        return results


def _to_arrow_array(value: object, length: int, data_type: pa.DataType) -> pa.Array:
    if isinstance(value, np.ndarray) and value.ndim > 1:
        return pa.FixedSizeListArray.from_arrays(
            value.ravel(), value.size // length
        ).cast(data_type)
    if isinstance(value, list | np.ndarray | pa.Array):
        return pa.array(value, data_type)
    return pa.repeat(pa.scalar(value, data_type), length)


def _process_partition(
    work: Callable,
    open_patch: Callable,
    key: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    patches = groupby(rows, lambda row: [row[name][0].as_py() for name in key])
    for columns in work(open_patch(parts) for _, parts in patches):
        length = max(
            len(value)
            for value in columns.values()
            if isinstance(value, list | np.ndarray | pa.Array)
        )
        yield pa.record_batch(
            [
                _to_arrow_array(columns[field.name], length, field.type)
                for field in schema
            ],
            schema=schema,
        )


def _sum_partition_vectors(work: Callable, patches: Iterator[Patch]) -> Iterator[dict]:
    totals = defaultdict(float)
    for key, vector in work(patches):
        totals[key] += vector
    for key, total in totals.items():
        yield {"key": key, "vector": total[None]}


def sum_vectors_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Sum the equal-length ``vector`` arrays element-wise per ``key``, with map-side combining."""
    elements_df = rows.selectExpr(key, "posexplode(vector) AS (pos, number)")
    return pack_segments(
        aggregate(elements_df, [key, "pos"], "sum(number) AS vector"), [key], ["vector"]
    )


@dataclass(frozen=True)
class Patches:
    """A DataFrame with one row per patch part, split into ``tasks`` partitions by the patch's ``key`` columns."""

    rows: DataFrame
    key: tuple[str, ...]
    tasks: int
    record: RecordType
    windows: Windows

    def where(self, condition: str) -> Patches:
        return replace(self, rows=self.rows.where(condition))

    def with_columns_of(self, other_df: DataFrame, *keys: str) -> Patches:
        """Inner-join the patches to ``other_df`` on ``keys``, adding its remaining columns."""
        return replace(
            self,
            rows=self.rows.join(other_df.hint("merge"), list(keys)).repartition(
                self.tasks, *self.key
            ),
        )

    @contextmanager
    def cached(self) -> Iterator[Patches]:
        """Persist the patches in serialized form for multiple passes. Lost blocks are recomputed from lineage.

        Adds each part's ``senders`` count and a ``digest`` of its contents.
        """
        annotated_df = self.rows.selectExpr(
            "*",
            "size(array_distinct(pieces.turb_id)) AS senders",
            "xxhash64(sort_array(pieces)) AS digest",
        )
        cached_df = (
            limit_arrow_batch_size(annotated_df)
            .withColumn("pieces", F.arrow_udf(_serialize_parts, "binary")("pieces"))
            .persist()
        )
        try:
            yield replace(self, rows=cached_df)
        finally:
            cached_df.unpersist()

    def map(
        self,
        work: Callable[[Iterator[Patch]], Iterable[dict]],
        schema: str,
        visits: int = 1,
        *,
        barrier: bool = False,
    ) -> DataFrame:
        """Apply ``work`` to each partition's patches. It yields dicts of column name to equal-length array or constant.

        Neighbour parts are streamed ``visits`` times. With ``barrier``, all tasks start and fail together.
        """
        visit_expr = (
            f"explode(if(tile = other_tile, array(0), sequence(1, {visits}))) AS visit"
        )
        parts_df = self.rows.selectExpr("*", visit_expr).sortWithinPartitions(
            *self.key, "visit", "other_tile"
        )
        open_patch = partial(Patch, record=self.record, windows=self.windows)
        partition_fn = partial(
            _process_partition, work, open_patch, self.key, ddl_to_arrow_schema(schema)
        )
        return limit_arrow_batch_size(parts_df).mapInArrow(
            partition_fn, schema, barrier
        )

    def sum(
        self,
        work: Callable[[Iterator[Patch]], Iterable[tuple[int, np.ndarray]]],
        visits: int = 1,
    ) -> dict[int, np.ndarray]:
        """Sum the model-sized vectors yielded by ``work`` per key. Results are collected, so keys should be few."""
        partials_df = self.map(
            partial(_sum_partition_vectors, work),
            "key bigint, vector array<double>",
            visits,
        )
        table = (
            sum_vectors_by_key(partials_df, "key")
            if self.tasks > MAX_FETCHED_PARTIALS
            else partials_df
        ).toArrow()
        totals = defaultdict(float)
        for key, vector in zip(table["key"].to_pylist(), table["vector"]):
            totals[key] += vector.values.to_numpy()
        return dict(totals)


def _task_count(spark: SparkSession, lines: int) -> int:
    target_parallelism = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        min(target_parallelism, lines // MIN_TASK_LINES), lines // MAX_TASK_LINES + 1
    )


def build_patches(
    pieces: DataFrame,
    members_df: DataFrame,
    period_cols: Sequence[str],
    record: RecordType,
    windows: Windows,
    lines: int,
) -> Patches:
    """Group the series segments in ``pieces`` into one patch per tile of ``members_df`` and value of ``period_cols``.

    ``lines`` is the approximate total number of positions across all segments. It determines the number of tasks.
    """
    num_tasks = _task_count(pieces.sparkSession, lines)
    payload_cols = [
        name for name in pieces.columns if name not in ("farm_id", *period_cols)
    ]
    key = ("farm_id", "tile", *period_cols)
    joined_df = (
        pieces.select(*period_cols, *payload_cols)
        .join(members_df, "turb_id")
        .repartition(num_tasks, *key)
    )
    graph_cols = [name for name in ("x", "y", "links") if name in members_df.columns]
    collect_expr = (
        f"collect_list(struct({', '.join(payload_cols + graph_cols)})) AS pieces"
    )
    parts_df = aggregate(
        joined_df, [*key, "other_tile", "turbines", "sigma"], collect_expr
    )
    # If a key column is constant, Spark reshuffles for the aggregation. Otherwise this repartition moves no data.
    return Patches(
        parts_df.repartition(num_tasks, *key), key, num_tasks, record, windows
    )


def build_sample_patches(
    datasets: Datasets,
    graph: FarmGraph | None,
    windows: Windows = DEFAULT_WINDOWS,
    *,
    run_length: int | str | None = None,
) -> Patches:
    """Build patches that together cover every (sample, turbine) pair in the datasets exactly once.

    Without a ``graph``, tiles are arbitrary groups of turbines and have no neighbours.
    """
    if graph:
        members_df = graph.members
        tile_size = graph.tile_size
    else:
        isolated_tile_exprs = [
            "group_no AS tile",
            "group_no AS other_tile",
            "0D AS sigma",
            "inline(sites)",
        ]
        tile_size = TILE_SIZE
        members_df = group_turbines(datasets.sited, tile_size).selectExpr(
            "farm_id", "turbines", *isolated_tile_exprs
        )
    num_lines = sum(datasets.lines_by_file.values())
    num_patches = (
        _task_count(datasets.strips.sparkSession, num_lines) * PATCHES_PER_TASK
    )
    target_samples_expr = f"{min(max(num_lines // num_patches, MIN_PATCH_WORK), MAX_PATCH_WORK)} div least(turbines, {tile_size})"
    chunk_length = (
        run_length
        or f"least(greatest({target_samples_expr}, {MIN_PATCH_SAMPLES}), {MAX_PATCH_SAMPLES})"
    )
    chunks_df = build_sample_chunks(datasets, windows.span, chunk_length)
    return build_patches(
        chunks_df, members_df, SAMPLE_PERIOD, datasets.record, windows, num_lines
    )
