"""Test message parsing, the raw store and JSON export. All bodies are synthetic, many deliberately malformed."""

import json
import random
from datetime import UTC, datetime

import pytest

from gustline.config import TURBINE, RecordType
from gustline.plans import ingest, raw_store, raw_store_sql
from gustline.sources import stores
from gustline.sources.messages import (
    IS_FAST_PATH,
    get_accepted_readings,
    parse_messages,
    get_rejected_messages,
    route_messages,
)
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.fleet import MEASURES, make_arrow_table, at, make_message

VALID_CASES = [
    (make_message(), "ts", at(0)),
    (make_message(timestamp='"2025-03-09T02:30:00"'), "ts", at(150)),
    (make_message(timestamp="0"), "ts", datetime(1970, 1, 1, tzinfo=UTC)),
    (
        make_message(timestamp="253402300799"),
        "ts",
        datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    ),
    (make_message(turb_id="-12"), "turb_id", "-12"),
    (make_message(turb_id="9" * 5_000), "turb_id", "9" * 5_000),
    (make_message(turb_id='" S\\u00fcd "'), "turb_id", " Süd "),
    (make_message(wspd='" +3.5e1 "'), "wspd", 35.0),
    (make_message(wspd='".5"'), "wspd", 0.5),
    (make_message(wspd="7"), "wspd", 7.0),
    *[
        (make_message(wspd=text), "wspd", None)
        for text in ("NaN", "-Infinity", '"Infinity"', "1e999", "9" * 5_000)
    ],
    (make_message(extra='{"wspd": [null]}'), "wspd", 1.5),
    ('{"wspd": "junk", ' + make_message()[1:], "wspd", 1.5),
    (f"\n {make_message().replace(', ', ',\r\n\t')} ", "wspd", 1.5),
]

INVALID_MESSAGES_BY_REASON = {
    "bad_json": [
        *[
            None,
            "",
            "null",
            "[" * 100_000,
            f"[{make_message()}]",
            make_message()[:-1],
            make_message() + " x",
            make_message() * 2,
        ],
        *[
            make_message().replace('"', "'"),
            make_message(wspd="+1"),
            make_message(wspd="01"),
            make_message(wspd="nan"),
            make_message(x='"\n"'),
        ],
    ],
    "missing_key": [
        make_message(patv=None),
        make_message(patv=None, Patv="1"),
        make_message(timestamp="null", turb_id=None),
    ],
    "bad_timestamp": [
        make_message(timestamp=text, turb_id="null")
        for text in (
            "null",
            "true",
            "-1",
            "1.0",
            "1e9",
            '"1741478400"',
            "253402300800",
            "9" * 400,
            '"2025-3-9T0:0:0"',
        )
        + (
            '"1969-12-31T23:59:59"',
            '"2025-02-30T00:00:00"',
            '"2025-03-09T00:00:00Z"',
            '"2025-03-09T24:00:00"',
        )
    ],
    "bad_turb_id": [
        make_message(turb_id=text, wspd="null")
        for text in ("null", '""', "1.0", "true", "[1]", '"\\ud800"')
    ],
    "bad_measure": [
        *[
            make_message(wspd=text)
            for text in (
                "null",
                "true",
                '""',
                '"1,5"',
                '"nan"',
                '" NaN"',
                '"1_0"',
                '"3\\n"',
                "[1]",
            )
        ],
        make_message()[:-1] + ', "wspd": "junk"}',
    ],
}


def _parse(spark, bodies):
    table = make_arrow_table(
        "reading_messages",
        [(message_id, at(0), body) for message_id, body in enumerate(bodies)],
    )
    return parse_messages(spark.createDataFrame(table))


def test_accepts_lenient_message_formats(spark):
    readings = (
        get_accepted_readings(_parse(spark, [body for body, *_ in VALID_CASES]))
        .toArrow()
        .sort_by("message_id")
        .to_pylist()
    )
    actual = [
        reading[column]
        for reading, (_, column, _) in zip(readings, VALID_CASES, strict=True)
    ]
    assert actual == [value for *_, value in VALID_CASES]


def test_rejects_invalid_messages_with_first_matching_reason(spark):
    cases = [
        (reason, body)
        for reason, bodies in INVALID_MESSAGES_BY_REASON.items()
        for body in bodies
    ]
    rejected_rows = collect_sorted_rows(
        get_rejected_messages(_parse(spark, [body for _, body in cases])),
        "message_id",
        "reason",
        "body",
    )
    assert [row[1:] for row in rejected_rows] == cases


def test_fast_path_stays_in_jvm_and_matches_slow_path(spark, monkeypatch):
    rng = random.Random(0)
    seed_bodies = [
        make_message(),
        make_message(
            turb_id="12", wspd="NaN", wdir="-Infinity", patv="1e999", other="-0.5E-3"
        ),
    ]
    seed_bodies += [
        make_message().replace(" ", ""),
        make_message(patv=None),
        make_message()[:-1] + ', "wspd": 2, "turb_id": 8}',
    ]
    bodies = list(seed_bodies)
    for body in seed_bodies * 600:
        index = rng.randrange(len(body))
        bodies.append(
            body[:index]
            + rng.choice(["", *'019.-+eE" ,:{}\\é\t'])
            + body[index + rng.randrange(2) :]
        )
    messages_df = spark.createDataFrame(
        make_arrow_table(
            "reading_messages",
            [(message_id, at(0), body) for message_id, body in enumerate(bodies)],
        )
    )
    fast_path_df = messages_df.repartition(2).where(IS_FAST_PATH)
    slow_rows = sorted(route_messages(fast_path_df, ordinary="false").collect())
    monkeypatch.setattr("gustline.sources.messages._read_body", None)
    fast_rows = sorted(route_messages(fast_path_df).collect())
    assert (
        fast_rows == slow_rows
        and len(fast_rows) > 500
        and [row["message_id"] for row in fast_rows[: len(seed_bodies)]]
        == [0, 1, 2, 3, 4]
    )


def test_bodies_are_scanned_and_routed_once(spark, made_up_dir, capsys):
    parse_messages(read_table(spark, made_up_dir, "reading_messages")).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator)
        for operator in ("FileScan", "RLIKE", "from_json", "ArrowEvalPython")
    ] == [1, 1, 1, 1]


def test_rejects_non_utf8_body(spark):
    messages_df = spark.sql(
        "SELECT 1L AS message_id, now() AS received_at, string(X'7BFF7D') AS body"
    )
    assert collect_sorted_rows(
        get_rejected_messages(parse_messages(messages_df)), "reason", "hex(body)"
    ) == [("bad_json", "7BFF7D")]


def test_messages_are_stored_or_quarantined_exactly_once_across_reruns(
    spark, data_dir, tmp_path
):
    readings, rejected_rows = brute_force.folder(data_dir).messages()
    ingest.ingest_readings(spark, data_dir, tmp_path)
    assert_tables_equal(ingest.ingest_readings(spark, data_dir, tmp_path), readings)
    assert_tables_equal(
        ingest.quarantine_messages(spark, data_dir, tmp_path), rejected_rows
    )
    assert_tables_equal(ingest.quarantine_messages(spark, data_dir), rejected_rows)
    assert {path.name for path in tmp_path.glob("readings/**/date=*")} == {
        f"date={r['ts'].date()}" for r in readings
    }


def test_custom_record_type_requires_only_declared_measures(spark, data_dir):
    measures = list(ingest.POWER_METER.measures)
    readings, _ = brute_force.folder(data_dir).messages(measures)
    expected = [
        {**key, "field_name": name, "val": reading[name], "is_target": name != "wspd"}
        for reading, key in zip(
            readings, brute_force.pick(readings, "message_id", "turb_id", "ts")
        )
        for name in measures
        if reading[name] is not None
    ]
    assert_tables_equal(ingest.custom_record_ingest(spark, data_dir), expected)


def test_upsert_overwrites_stored_points_per_field(spark, data_dir):
    assert_tables_equal(
        ingest.upsert_raw_store(spark, data_dir),
        brute_force.folder(data_dir).merged_points,
    )


def test_out_of_order_incremental_merge_matches_full_merge(
    spark, made_up_dir, tmp_path
):
    newer_messages_df = read_table(spark, made_up_dir, "reading_messages").where(
        "message_id >= 150"
    )
    workspace = Workspace(spark, tmp_path)
    ingest.merge_messages(
        workspace,
        newer_messages_df,
        TURBINE,
        stores.open_raw_store(spark, workspace.path("raw")),
    )
    reference = brute_force.folder(made_up_dir)
    assert_tables_equal(
        ingest.upsert_raw_store(spark, made_up_dir, tmp_path), reference.merged_points
    )
    assert ingest.open_quarantine(workspace).log().count() == len(
        reference.messages()[1]
    )


def test_exported_readings_match_ingest_format(spark, data_dir, tmp_path):
    exported_rows = (
        raw_store.export_readings_json(spark, data_dir, tmp_path).toArrow().to_pylist()
    )
    readings = brute_force.folder(data_dir).rows(raw_store_sql.COMPACTED_READINGS)
    readings_by_key = {(row["turb_id"], row["ts"]): row for row in readings}
    assert len(exported_rows) == len(readings_by_key)
    for row in exported_rows:
        fields = json.loads(row["body"], parse_constant={"NaN": None}.__getitem__)
        values = [readings_by_key[row["turb_id"], row["ts"]][name] for name in MEASURES]
        assert list(fields) == ["timestamp", "turb_id", *MEASURES]
        assert list(fields.values()) == [
            row["ts"].timestamp() // 1,
            row["turb_id"],
            *values,
        ]
        assert (row["epoch_seconds"], row["missing_measures"]) == (
            fields["timestamp"],
            values.count(None),
        )
        assert "null" not in row["body"]
    lines = [
        line
        for path in tmp_path.glob("readings_json/date=*/*.txt")
        for line in path.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(row["body"] for row in exported_rows)


@pytest.mark.parametrize(
    "measures, targets",
    [((), ()), (("a", "A"), ()), (("a b",), ()), (("ts",), ()), (("a",), ("b",))],
)
def test_rejects_invalid_record_type(measures, targets):
    with pytest.raises(ValueError):
        RecordType("custom", measures, targets)
