"""Keyed state for the recent buckets that receive most points, evicted by an event-time watermark.

Recomputing a bucket's mean requires all of its current points. While a bucket is *open*, they are kept in Spark's
state store, keyed by bucket and turbine shard, and each micro-batch emits all of them for the turbines it updates.
The state times out when the watermark passes the bucket's end. Points for a *closed* bucket pass through unchanged,
and the caller loads the remaining points from storage. This keeps state size bounded without dropping late data.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gustline.config import TURBINE
from gustline.functions.time import BEGINNING, bucket_index
from gustline.operators.origins import floor_to_slot
from gustline.operators.points import filter_record_points
from gustline.sources.files import Folder
from gustline.sources.workspace import Workspace

_POINT_KEY = ["turb_id", "micros", "field_no"]
_POINT_COLUMNS = [*_POINT_KEY, "seq", "val"]
_TRACKED_POINTS_SCHEMA = "turb_id string, micros bigint, field_no int, seq bigint, val double, complete boolean"

# Cap event time at the write time so that clock skew on one device cannot close buckets early for all turbines.
_EVENT_TIME_EXPR = "least(ts, written_at)"


def _update_bucket_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bucket_end_ms = (int(key[0]) + 1) * TURBINE.slot_seconds * 1_000
    if state.hasTimedOut:
        state.remove()
    elif bucket_end_ms <= state.getCurrentWatermarkMs():
        state.remove()
        yield from (pdf[_POINT_COLUMNS].assign(complete=False) for pdf in arrivals)
    else:
        state_pdf = pa.ipc.deserialize_pandas(state.get[0]) if state.exists else None
        updated_turbines = set()
        for pdf in arrivals:
            state_pdf = (
                pd.concat([state_pdf, pdf[_POINT_COLUMNS]])
                .sort_values("seq")
                .drop_duplicates(_POINT_KEY, keep="last")
            )
            updated_turbines.update(pdf["turb_id"])
        state.update(
            (pa.ipc.serialize_pandas(state_pdf, preserve_index=False).to_pybytes(),)
        )
        state.setTimeoutTimestamp(bucket_end_ms)
        yield state_pdf[state_pdf["turb_id"].isin(updated_turbines)].assign(
            complete=True
        )


@dataclass(frozen=True)
class OpenBuckets:
    """Keeps buckets open for ``open_seconds`` after they end. Buckets before ``closed_before`` are always closed."""

    open_seconds: int
    shards: int
    closed_before: int = BEGINNING

    def __post_init__(self) -> None:
        if self.open_seconds < 0 or self.shards < 1:
            raise ValueError(
                "the state needs at least one shard, and buckets cannot close before their end"
            )

    @classmethod
    def of_stream(
        cls,
        workspace: Workspace,
        open_seconds: int,
        shards: int,
        backlog_df: DataFrame | None,
    ) -> OpenBuckets:
        """Persist the settings on the first run and reuse them on restart, since the stream's state depends on them.

        The watermark only advances between micro-batches. If the first micro-batch reads all of ``backlog_df``, the
        buckets it would close are marked closed up front to keep the backlog out of the state store.
        """
        folder = Folder(workspace.spark, workspace.folder)
        filename = "open_buckets.json"
        if not folder.has(filename):
            max_event_time = (
                None
                if backlog_df is None
                else backlog_df.selectExpr(
                    f"unix_seconds(max({_EVENT_TIME_EXPR}))"
                ).first()[0]
            )
            closed_before = (
                BEGINNING
                if max_event_time is None
                else floor_to_slot(max_event_time - open_seconds)
            )
            folder.publish(
                filename, json.dumps(asdict(cls(open_seconds, shards, closed_before)))
            )
        return cls(**json.loads(folder.read(filename)))

    def complete(self, points_df: DataFrame) -> DataFrame:
        """Expand each update to a turbine's open bucket into all of its current points, flagged as ``complete``."""
        before_cutoff_expr = f"ts < timestamp_seconds({self.closed_before})"
        # Spark drops rows that are behind the watermark, so duplicate each point: one copy advances the watermark,
        # and only the other, with a null event time, continues downstream.
        duplicated_df = filter_record_points(
            points_df.where(f"NOT {before_cutoff_expr}")
        ).selectExpr(
            "*",
            "unix_micros(ts) AS micros",
            f"{bucket_index('ts', TURBINE.slot_seconds)} AS bucket",
            f"pmod(xxhash64(turb_id), {self.shards}) AS shard",
            f"explode(array({_EVENT_TIME_EXPR}, NULL)) AS event_time",
        )
        keyed_df = duplicated_df.select(
            "bucket", "shard", "event_time", *_POINT_COLUMNS
        )
        keyed_df = keyed_df.withWatermark(
            "event_time", f"{self.open_seconds} seconds"
        ).where("event_time IS NULL")
        tracked_df = keyed_df.groupBy("bucket", "shard").applyInPandasWithState(
            _update_bucket_state,
            _TRACKED_POINTS_SCHEMA,
            "points binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        recent_df = tracked_df.selectExpr(
            f"'{TURBINE.measurement}' AS measurement",
            "timestamp_micros(micros) AS ts",
            f"array{TURBINE.measures}[field_no] AS field_name",
            "* EXCEPT (micros, field_no)",
        )
        return recent_df.unionByName(
            points_df.where(before_cutoff_expr).selectExpr(
                "* EXCEPT (written_at)", "false AS complete"
            )
        )
