"""Test the live service against a reference that runs each cycle sequentially."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustline.config import Upkeep
from gustline.plans.ingest import open_quarantine
from gustline.plans.operation import maintain_stores
from gustline.plans.service import ForecastService, ServiceConfig
from gustline.plans.terms_sql import TURBINE_WRITES, floor_time, look_backs
from gustline.sources.workspace import Workspace
from gustline.streaming import live
from tests import brute_force, fleet
from tests.compare import assert_tables_equal
from tests.fleet import MEASURES, at, make_message, epoch_seconds_at

IMMEDIATE_MAINTENANCE = Upkeep(compact_every=1, grace_seconds=0)


def _answers(data_dir: str) -> list[dict]:
    reference = brute_force.folder(data_dir)
    reference.db.register("readings", pa.Table.from_pylist(reference.messages()[0]))
    writes_sql = f"""(
        SELECT turb_id, ts, field_name, val, seq::HUGEINT AS seq, TIMESTAMPTZ '-infinity' AS written_at
        FROM {TURBINE_WRITES}
        UNION SELECT turb_id, ts, field_name, val, message_id + {2**64}::HUGEINT, received_at
        FROM (UNPIVOT readings ON {", ".join(MEASURES)} INTO NAME field_name VALUE val)
        JOIN reading_messages USING (message_id))"""
    origins_sql = f"(SELECT DISTINCT {floor_time('received_at')} + INTERVAL 10 MINUTE AS origin FROM reading_messages)"
    forecasts = reference.forecasts(
        look_backs(origins_sql, as_known=True, writes=writes_sql)
    )
    columns = ("asked_at", "turb_id", "ts", "model_id", "patv")
    return brute_force.pick(
        [row | {"asked_at": row["issued_at"]} for row in forecasts], *columns
    )


def test_live_cycles_are_point_in_time_correct(spark, data_dir):
    assert_tables_equal(
        live.stream_live_service_to_end(spark, data_dir), _answers(data_dir)
    )


def test_batched_cycles_deduplicate_series_writes_unless_reader_has_hold(
    spark, tmp_path
):
    arrivals = [("1", 15), ("unlisted", 25), ("01", 35), ("1", 55), ("1", 65)]
    messages = [
        (
            message_id,
            at(minute),
            make_message(
                turb_id=f'"{turb_id}"',
                timestamp=str(epoch_seconds_at(minute - 12)),
                patv=str(message_id),
            ),
        )
        for message_id, (turb_id, minute) in enumerate(arrivals)
    ]
    tables = {
        "turbine_sites": fleet.SITES,
        "model_checkpoints": [fleet.make_checkpoint(1, at(0))],
    }
    data_dir = fleet.write_tables(
        tmp_path / "tables", reading_messages=messages, **tables
    )
    service_without_hold, service_with_hold = (
        live.LiveService(
            Workspace(spark), data_dir, ServiceConfig(), IMMEDIATE_MAINTENANCE, 1
        )
        for _ in range(2)
    )
    service_with_hold.stores["series"].hold("another reader")
    for service in (service_without_hold, service_with_hold):
        service.maintain = lambda: None
        service.take(spark.read.parquet(f"{data_dir}/reading_messages.parquet"), 0)
    deduplicated_store = service_without_hold.stores["series"]
    versioned_store = service_with_hold.stores["series"]
    assert (
        deduplicated_store.log().count()
        == deduplicated_store.current().count()
        < versioned_store.log().count() / 3
    )
    assert_tables_equal(
        deduplicated_store.current(), versioned_store.current().toArrow()
    )
    assert_tables_equal(
        service_without_hold.answers.log(), service_with_hold.answers.log().toArrow()
    )
