"""End-to-end streaming service: ingestion, a forecast cycle per slot with messages, serving and maintenance.

Stream time is driven by the messages' ``received_at``, and files must arrive in that order. Progress is tracked as the
last origin whose answer is stored. The service keeps a retention hold on all three stores at that origin, so
compaction by this or any other job cannot merge versions that a later cycle or answer still needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import HOUR, Upkeep
from gustline.operators.series import ORIGINS_PER_SCAN
from gustline.plans.ingest import merge_messages, open_quarantine
from gustline.plans.service import (
    DEFAULT_SERVICE,
    WRITE_LOGS,
    ForecastService,
    ServiceConfig,
)
from gustline.runtime import run_concurrently, with_retries
from gustline.sources.stores import open_delivery_log
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace
from gustline.streaming.runner import CATCH_UP, Clock, Pace, stream_name

__all__ = ["stream_live_service", "stream_live_service_to_end"]


class LiveService:
    """Streaming service backed by the stores in ``config``.

    Each cycle reloads turbine locations and model checkpoints from ``data_dir``. Initialization restores the retention
    holds of previous runs and, on the first run, bootstraps the raw store from its write log.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        config: ServiceConfig,
        upkeep: Upkeep,
        maintain_every: int,
    ):
        if maintain_every < 1:
            raise ValueError("maintenance needs a positive interval")
        self.workspace = workspace
        self.data_dir = data_dir
        self.config = config
        self.upkeep = upkeep
        self.maintain_every = maintain_every
        self.name = stream_name(workspace)
        self.clock = Clock(workspace, config.record.slot_seconds)
        self.answers = open_delivery_log(
            workspace.spark, workspace.path("answers"), config.record
        )
        self.stores = {name: config.store(workspace, name) for name in WRITE_LOGS}
        self._finish(self.answers.hold(self.name))
        self.stores["raw"].take_over(
            read_table(workspace.spark, data_dir, "raw_points")
        )

    def _finish(self, origin: int) -> None:
        """Commit progress to the answer store first, so a partial failure retains too much data, not too little."""
        for store in (self.answers, *self.stores.values()):
            store.hold(self.name, origin)
        self.finished = origin

    def _serve(self, origins: Sequence[int], *, final: bool = False) -> None:
        """Run the cycles for ``origins`` in one pass, each on the data known at its origin, and store their answers.

        ``final`` cycles are committed together, so their series versions are merged unless another reader holds them.
        """
        service = ForecastService.open(
            self.workspace.spark, self.data_dir, self.workspace.folder, self.config
        )
        points_df = service.raw.between(
            *self.config.look_back_span(origins), known_at=origins[0]
        )
        # Points without a message ID predate the stream, regardless of their write time.
        points_df = points_df.withColumn(
            "written_at", F.expr("if(message_id IS NULL, ts, written_at)")
        ).drop("message_id")
        merge_versions = final and not service.series.held_by_others(
            self.name, origins[-1]
        )
        if served_origins := service.run_cycles(
            points_df, origins, as_known=True, merged=merge_versions
        ):
            answers_df = (
                service.answers_as_of(served_origins)
                .drop("seq")
                .withColumn("origin", F.col("asked_at"))
            )
            self.answers.write_runs(
                answers_df, {origin: str(origin) for origin in served_origins}
            )

    def take(self, messages_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, serve the origins that stream time has passed, and run store maintenance if due."""
        run_concurrently(
            self.workspace.spark,
            lambda: merge_messages(
                self.workspace, messages_df, self.config.record, self.stores["raw"]
            ),
            lambda: self.clock.note(messages_df, batch_id, "received_at"),
        )
        prev_origin = self.finished
        cutoff = self.clock.passed()
        for origins in batched(
            [end for end in self.clock.slot_ends(prev_origin) if end <= cutoff],
            ORIGINS_PER_SCAN,
        ):
            self._serve(origins, final=True)
            self._finish(origins[-1])
        if self.finished // self.maintain_every > prev_origin // self.maintain_every:
            self.maintain()

    def serve_the_rest(self) -> None:
        """Serve the pending origins without committing progress, since more messages may still arrive."""
        for origins in batched(self.clock.slot_ends(self.finished), ORIGINS_PER_SCAN):
            self._serve(origins)

    def maintain(self) -> None:
        """Remove superseded versions that are not under a retention hold by this or any other stream."""
        tasks = [partial(store.tidy, self.upkeep) for store in self.stores.values()]
        run_concurrently(
            self.workspace.spark,
            *[partial(with_retries, "maintenance", task) for task in tasks],
        )


def stream_live_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    ends: bool = False,
    maintain_every: int = HOUR,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Run the end-to-end service on the message stream and return all answers served.

    At the end of each slot that received a message, a cycle runs on the initial points and the messages received so
    far. The forecast store is then queried as of that time (``asked_at``) for the cycle's forecast horizon. Store
    maintenance runs whenever the cycles cross a multiple of ``maintain_every`` seconds.
    """
    workspace = Workspace(spark, out_dir)
    service = LiveService(workspace, data_dir, config, pace.upkeep, maintain_every)
    log_stores = [
        service.answers,
        service.clock.store,
        open_quarantine(workspace, config.record),
    ]
    pace.run(
        pace.read(spark, data_dir, "reading_messages"),
        workspace,
        service.take,
        stores=log_stores,
    )
    if ends:
        service.serve_the_rest()
    columns = [
        "timestamp_seconds(origin) AS asked_at",
        "turb_id",
        "ts",
        "model_id",
        *config.record.targets,
    ]
    return service.answers.log().selectExpr(*columns)


def stream_live_service_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Run the service on bounded input, including the last slot, whose end stream time never passes."""
    return stream_live_service(
        spark, data_dir, out_dir, pace=pace, ends=True, config=config
    )
