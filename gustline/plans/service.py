"""Forecast service stages that read and write the raw, series and forecast stores.

Every stage is idempotent and writes batches named after its forecast origin. Retries, reruns and
restarts are therefore safe without tracking the progress of earlier attempts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from gustline.config import (
    EDGE_THRESHOLD,
    TURBINE,
    DEFAULT_MAINTENANCE,
    DEFAULT_WINDOWS,
    RecordType,
    Upkeep,
    Windows,
)
from gustline.functions.time import END, Span, Time, format_iso, coarse_span_filter
from gustline.model.replay import forecast_sums
from gustline.model.scoring import forecast_look_backs, explode_forecasts
from gustline.operators.graph import FarmGraph
from gustline.operators.origins import floor_to_slot, latest_origin
from gustline.operators.series import (
    ORIGINS_PER_SCAN,
    fill_look_backs,
    compute_look_back_sums,
    regularize,
)
from gustline.operators.sites import (
    get_roster,
    get_sited_turbines,
    find_undersized_farms,
)
from gustline.operators.strips import pack_segments
from gustline.runtime import run_concurrently, create_local_df, union_all, with_retries
from gustline.sources.checkpoints import Checkpoint, CheckpointTable
from gustline.sources.stores import (
    Store,
    open_forecast_store,
    get_look_back_batch_names,
    open_raw_store,
    open_series_store,
)
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace, materialize

#: Maps each store to the table in the data directory that holds its existing write log.
WRITE_LOGS = {"raw": "raw_points", "series": "series_log", "forecast": "forecast_log"}


@dataclass(frozen=True)
class ServiceConfig:
    """Forecast settings and store locations. Jobs with the same configuration consume each other's output.

    If a store has no directory, jobs read its write log from the data directory and write to their own workspace.
    ``graph_dir`` caches the turbine graph for each version of the locations, so that it is computed only once.
    """

    record: RecordType = TURBINE
    windows: Windows = DEFAULT_WINDOWS
    threshold: float = EDGE_THRESHOLD
    raw_dir: str | None = None
    series_dir: str | None = None
    forecast_dir: str | None = None
    graph_dir: str | None = None

    def store(self, workspace: Workspace, name: str) -> Store:
        """Open one of the stores in ``WRITE_LOGS`` for writing."""
        spark = workspace.spark
        return {
            "raw": open_raw_store(spark, self.raw_dir or workspace.path("raw")),
            "series": open_series_store(
                spark, self.series_dir or workspace.path("series"), self.record
            ),
            "forecast": open_forecast_store(
                spark, self.forecast_dir or workspace.path("forecasts"), self.record
            ),
        }[name]

    def shared(self, spark: SparkSession, name: str) -> Store | None:
        """Return the named store, or None if it has no configured directory."""
        store_dir = getattr(self, f"{name}_dir")
        return self.store(Workspace(spark, store_dir), name) if store_dir else None

    def read(
        self, spark: SparkSession, data_dir: str, name: str, *span: int
    ) -> DataFrame:
        """Read all row versions in a store, optionally limited to the half-open time range ``span``."""
        if span:
            return self.read_within(spark, data_dir, name, [span])
        store = self.shared(spark, name)
        return store.log() if store else read_table(spark, data_dir, WRITE_LOGS[name])

    def read_within(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        spans: Sequence[Span],
        known_at: int = END,
    ) -> DataFrame:
        """Read a superset of the row versions within ``spans``. See ``Store.within`` for ``known_at``."""
        if store := self.shared(spark, name):
            return store.within(spans, known_at)
        return self.read(spark, data_dir, name).where(coarse_span_filter("ts", spans))

    def read_last_day(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read at least the latest date's row versions. A write log has no date partitions, so it is read in full."""
        store = self.shared(spark, name)
        return store.last_day() if store else self.read(spark, data_dir, name)

    def look_back_span(self, origins: Sequence[int]) -> tuple[int, int]:
        """Return the (start, stop) time range covered by the look-back windows of ``origins``."""
        return (
            (
                min(origins) - self.windows.inputs * self.record.slot_seconds,
                max(origins),
            )
            if origins
            else (0, 0)
        )

    def origins(
        self, spark: SparkSession, data_dir: str, target: Time | None = None
    ) -> list[int]:
        """Return a list holding the slot-aligned ``target`` or else the latest origin; empty if no cycle is due."""
        if target is not None:
            return [floor_to_slot(target, self.record.slot_seconds)]
        origin = latest_origin(
            read_table(spark, data_dir, "cycle_ticks"), self.record.slot_seconds
        )
        return [] if origin is None else [origin]


DEFAULT_SERVICE = ServiceConfig()


class ForecastService:
    """Runs forecast cycles for the farms in ``sites`` using the models in ``checkpoints``."""

    def __init__(
        self,
        workspace: Workspace,
        sites: DataFrame,
        checkpoints: DataFrame,
        config: ServiceConfig = DEFAULT_SERVICE,
    ):
        self.workspace = workspace
        self.sites = sites
        self.config = config
        self.record = config.record
        self.windows = config.windows
        graph_dir = config.graph_dir or (
            workspace.path("graphs") if workspace.lasting else None
        )
        self.graph = FarmGraph(
            get_sited_turbines(sites), config.threshold, folder=graph_dir
        )
        self.checkpoints = CheckpointTable(checkpoints, config.record, config.windows)
        self.raw, self.series, self.forecasts = (
            config.store(workspace, name) for name in WRITE_LOGS
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        config: ServiceConfig = DEFAULT_SERVICE,
    ) -> ForecastService:
        """Create a service from the turbine sites and model checkpoints currently in ``data_dir``."""
        sites, checkpoints = (
            read_table(spark, data_dir, name)
            for name in ("turbine_sites", "model_checkpoints")
        )
        return cls(Workspace(spark, out_dir), sites, checkpoints, config)

    def stored_points(self, origins: Sequence[int]) -> DataFrame:
        """Read the raw points covered by the look-back windows of ``origins``."""
        return self.raw.between(*self.config.look_back_span(origins))

    def _series_batches(self, origins: Iterable[int]) -> dict[int, str]:
        return get_look_back_batch_names(
            origins, self.windows.inputs, self.record.slot_seconds
        )

    def _store_series(self, series: DataFrame, origins: Sequence[int]) -> None:
        batches = self._series_batches(origins)
        with_retries(
            "preprocessing",
            lambda: self.series.write_runs(series, batches, gather=False),
        )

    def _store_merged_series(self, sums: DataFrame, origins: Sequence[int]) -> None:
        series = fill_look_backs(
            sums,
            get_roster(self.sites),
            origins,
            self.record,
            self.windows.inputs,
            merged=True,
        )
        self._store_series(series, origins)

    def _store_forecasts(
        self, forecasts: DataFrame, origins: Iterable[int], *, overrule: bool = False
    ) -> None:
        exploded_df = explode_forecasts(forecasts, self.record)
        batches = {origin: str(origin) for origin in origins}
        with_retries(
            "forecasting",
            lambda: self.forecasts.write_runs(exploded_df, batches, overrule=overrule),
        )

    def preprocess(
        self,
        points: DataFrame,
        origins: Sequence[int],
        *,
        as_known: bool = False,
        merged: bool = False,
    ) -> None:
        """Write each origin's look-back window to the series store. See ``run_cycles`` for ``merged``."""
        look_back_args = self.record, self.windows.inputs
        if merged and len(origins) > 1:
            self._store_merged_series(
                compute_look_back_sums(
                    points, origins, *look_back_args, as_known=as_known
                ),
                origins,
            )
        else:
            self._store_series(
                regularize(
                    points,
                    get_roster(self.sites),
                    origins,
                    *look_back_args,
                    as_known=as_known,
                ),
                origins,
            )

    def predict(
        self,
        look_backs: DataFrame,
        models: Mapping[int, Checkpoint],
        *,
        overrule: bool = False,
    ) -> None:
        """Compute and store forecasts from gap-free rows keyed by ``origin``, turbine and ``pos``."""
        segments = pack_segments(
            look_backs, ["origin", "turb_id"], self.record.measures
        )
        forecasts = forecast_look_backs(
            segments, self.graph, models, self.record, self.windows
        )
        self._store_forecasts(forecasts, models, overrule=overrule)

    def report_skipped(self, *other_skipped: DataFrame) -> None:
        """Write the skipped farms with their ``reason``: those too small for a graph, plus ``other_skipped``."""
        skipped_df = union_all([find_undersized_farms(self.sites), *other_skipped])
        with_retries(
            "reporting", lambda: self.workspace.save("skipped_farms", skipped_df)
        )

    def _beside_graph[T](self, action: Callable[[], T]) -> T:
        """Run ``action`` concurrently with building the graph and reporting skipped farms."""
        build_graph = partial(with_retries, "building the graph", self.graph.build)
        return run_concurrently(
            self.workspace.spark, action, self.report_skipped, build_graph
        )[0]

    def run_cycles(
        self,
        points: DataFrame,
        origins: Sequence[int],
        *,
        as_known: bool = False,
        merged: bool = False,
    ) -> list[int]:
        """Preprocess and forecast a small batch of origins, and return those that have an active checkpoint.

        With ``merged``, look-back windows are written to the series store already compacted, so the output size
        barely grows with the number of origins. A merged batch may only be rerun as a whole.
        """
        if not (models := self.checkpoints.in_force(origins)):
            return []
        if merged and len(models) > 1:
            lazy_sums = compute_look_back_sums(
                points,
                list(models),
                self.record,
                self.windows.inputs,
                as_known=as_known,
            )
            sums = self._beside_graph(
                partial(with_retries, "preprocessing", partial(materialize, lazy_sums))
            )
            self._store_merged_series(sums, list(models))
            self._store_forecasts(
                forecast_sums(sums, self.graph, models, self.record, self.windows),
                models,
            )
        else:
            self._beside_graph(
                lambda: self.preprocess(points, list(models), as_known=as_known)
            )
            pos_expr = f"(unix_seconds(ts) - origin) div {self.record.slot_seconds} + {self.windows.inputs} AS pos"
            self.predict(
                self.series.batches(self._series_batches(models).values()).selectExpr(
                    "*", pos_expr
                ),
                models,
            )
        return list(models)

    def issued(self, origins: Sequence[int]) -> DataFrame:
        """Return the stored forecasts for ``origins``, including those superseded by later runs."""
        return self.forecasts.batches(map(str, origins)).drop("origin", "seq")

    def answer(self, origins: Sequence[int]) -> DataFrame:
        """Return every farm's current forecasts over the horizons of ``origins``, with ``time_text`` for clients."""
        horizon = self.windows.outputs * self.record.slot_seconds
        start, stop = (min(origins), max(origins) + horizon) if origins else (0, 0)
        latest_df = self.forecasts.current(self.forecasts.between(start, stop))
        return latest_df.selectExpr(
            "farm_id",
            "turb_id",
            "ts",
            f"{format_iso('ts')} AS time_text",
            *self.record.targets,
        )

    def answers_as_of(self, origins: Sequence[int]) -> DataFrame:
        """For a small batch of origins, return the forecasts over each horizon as of that origin (``asked_at``)."""
        horizon = self.windows.outputs * self.record.slot_seconds
        versions = self.forecasts.between(
            min(origins), max(origins) + horizon, known_at=min(origins)
        )
        is_visible = f"issued_at <= timestamp_seconds(t) AND unix_seconds(ts) >= t AND unix_seconds(ts) < t + {horizon}"
        as_of_expr = f"explode(filter(array({', '.join(f'{origin}L' for origin in origins)}), t -> {is_visible})) AS asked_at"
        return self.forecasts.current(
            self.forecasts.by_key(versions).selectExpr("*", as_of_expr), by=["asked_at"]
        )


def run_pending_origins(
    workspace: Workspace,
    origins: Sequence[int],
    process_batch: Callable[[Sequence[int]], None],
    upkeep: Upkeep = DEFAULT_MAINTENANCE,
) -> None:
    """Call ``process_batch`` on small batches of unfinished origins, marking each batch as finished.

    The progress store is compacted periodically, so its file count grows with elapsed time rather than cycle count.
    """
    if not origins:
        return
    progress = Store(
        workspace.spark, workspace.path("finished_origins"), "ts timestamp", ("ts",)
    )
    finished = {
        origin
        for (origin,) in progress.between(min(origins), END)
        .selectExpr("unix_seconds(ts)")
        .collect()
    }
    for batch in batched(sorted(set(origins) - finished), ORIGINS_PER_SCAN):
        process_batch(batch)
        batch_df = create_local_df(
            workspace.spark, [{"origin": origin} for origin in batch], "origin bigint"
        )
        progress.write(
            batch_df.selectExpr("timestamp_seconds(origin) AS ts"), str(batch[0])
        )
        if (
            len({segment.batch for segment in progress.contents().segments})
            > upkeep.compact_every
        ):
            progress.tidy(upkeep)
