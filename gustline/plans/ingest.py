"""Jobs that ingest turbine JSON messages into the reading and raw point stores."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import TURBINE, RecordType
from gustline.operators.points import to_points
from gustline.plans.service import DEFAULT_SERVICE, ServiceConfig
from gustline.runtime import run_concurrently
from gustline.sources.messages import (
    get_accepted_readings,
    parse_messages,
    get_rejected_messages,
)
from gustline.sources.stores import (
    FIRST_GENERATED_SEQ,
    Store,
    open_quarantine_store,
    open_raw_store,
    open_reading_store,
)
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "ingest_readings",
    "quarantine_messages",
    "custom_record_ingest",
    "upsert_raw_store",
]

#: A meter that reports wind speed, reactive power and active power. Both power measures are forecast targets.
POWER_METER = RecordType(
    "meter_ts", measures=("wspd", "prtv", "patv"), targets=("prtv", "patv")
)


def open_quarantine(workspace: Workspace, record: RecordType = TURBINE) -> Store:
    """Open the quarantine store for messages that fail validation against ``record``."""
    return open_quarantine_store(
        workspace.spark, workspace.path(f"quarantine/{record.measurement}")
    )


def ingest_to_sinks(
    workspace: Workspace,
    messages: DataFrame,
    record: RecordType,
    *sinks: Callable[[DataFrame], None],
) -> None:
    """Parse ``messages`` once, write valid readings to all ``sinks`` and quarantine the rest without duplicates."""
    parsed = workspace.save("parsed_messages", parse_messages(messages, record))
    run_concurrently(
        workspace.spark,
        *[partial(sink, get_accepted_readings(parsed, record)) for sink in sinks],
        lambda: open_quarantine(workspace, record).append_unseen(
            get_rejected_messages(parsed)
        ),
    )


def _append_new_points(raw: Store, record: RecordType, readings: DataFrame) -> None:
    writes = readings.selectExpr(
        "*",
        "received_at AS written_at",
        f"try_add(message_id, {FIRST_GENERATED_SEQ}) AS seq",
    )
    raw.append_unseen(
        to_points(writes, record), ["measurement", "message_id", "field_name"]
    )


def merge_messages(
    workspace: Workspace, messages: DataFrame, record: RecordType, raw: Store
) -> None:
    """Merge the points from ``messages`` into the raw store. Merges are idempotent and order-independent."""
    ingest_to_sinks(
        workspace, messages, record, partial(_append_new_points, raw, record)
    )


def open_readings(workspace: Workspace, config: ServiceConfig) -> Store:
    return open_reading_store(
        workspace.spark, workspace.path("readings"), config.record
    )


def store_readings(
    workspace: Workspace, messages: DataFrame, config: ServiceConfig
) -> None:
    """Store valid messages as typed readings, and merge them into the shared raw store if one is configured."""
    raw_sinks = (
        [partial(_append_new_points, config.store(workspace, "raw"), config.record)]
        if config.raw_dir
        else []
    )
    ingest_to_sinks(
        workspace,
        messages,
        config.record,
        open_readings(workspace, config).append_unseen,
        *raw_sinks,
    )


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Store valid messages as deduplicated, typed readings, and quarantine the rest with a rejection reason.

    If ``config.raw_dir`` is set, the readings are also written to that raw store for the next cycle to read.
    """
    workspace = Workspace(spark, out_dir)
    store_readings(workspace, read_table(spark, data_dir, "reading_messages"), config)
    return open_readings(workspace, config).log().drop("date", "batch")


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid message with its body and the first matching rejection reason."""
    workspace = Workspace(spark, out_dir)
    ingest_to_sinks(workspace, read_table(spark, data_dir, "reading_messages"), TURBINE)
    return open_quarantine(workspace).log().drop("date", "batch")


def custom_record_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    record: RecordType = POWER_METER,
) -> DataFrame:
    """Ingest messages using a custom record type, storing them as points under that type's measurement."""
    workspace = Workspace(spark, out_dir)
    raw = open_raw_store(spark, workspace.path("raw"))
    merge_messages(
        workspace, read_table(spark, data_dir, "reading_messages"), record, raw
    )
    points = raw.log().where(
        f"measurement = '{record.measurement}' AND message_id IS NOT NULL"
    )
    is_target = F.col("field_name").isin(list(record.targets)).alias("is_target")
    return points.select("message_id", "field_name", "turb_id", "ts", "val", is_target)


def upsert_raw_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Upsert new messages into the raw store at field level, and return the store's full current state."""
    workspace = Workspace(spark, out_dir)
    raw = config.store(workspace, "raw")
    run_concurrently(
        spark,
        lambda: raw.take_over(read_table(spark, data_dir, "raw_points")),
        lambda: merge_messages(
            workspace,
            read_table(spark, data_dir, "reading_messages"),
            config.record,
            raw,
        ),
    )
    return raw.current().select(*raw.keys, "val", "message_id")
