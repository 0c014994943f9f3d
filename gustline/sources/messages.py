"""Strict parsing and serialization of JSON device messages.

A message is one JSON object with ``timestamp`` (epoch seconds or an ISO string), ``turb_id`` and every measure
of its record type. Spark's JSON readers cannot enforce these rules alone: ``from_json`` hides whether a
value was quoted, absent or null, ``parse_json`` rejects NaN and duplicate keys, and both ignore trailing text. Each
body is therefore routed to one of two parsers in a single scan. The *fast path* handles flat objects of simple
literals, which ``from_json`` parses exactly. Only the few remaining bodies leave the JVM for Python's standard
decoder. Redeliveries are deduplicated after parsing, so accepted bodies are never shuffled.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import TURBINE, RecordType
from gustline.functions.numbers import is_finite, full_match
from gustline.functions.time import ISO_TIME, epoch_seconds
from gustline.sources.tables import columns_ddl

_MAX_EPOCH_SECONDS = epoch_seconds("9999-12-31T23:59:59")
_ISO_TIME_RE = re.compile(ISO_TIME)
# A decimal number with optional sign, exponent and padding spaces, or one of the three non-finite literals.
_MEASURE_RE = re.compile(
    r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+|NaN|-?Infinity"
)
# Any text encodable as UTF-8. Excludes unpaired surrogates, which JSON escapes can produce.
_TURBINE_ID_RE = re.compile(r"[^\ud800-\udfff]+")

_MAX_FAST_PATH_BYTES = 4_096
_SIMPLE_STRING_PATTERN = r'"[ !#-&(-\[\]-~]++"'
_SIMPLE_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,30}+)?+(?:[eE][+-]?[0-9]{1,3}+)?+|NaN|-?Infinity"
_FAST_PATH_MEMBER_PATTERN = (
    r'(?>"timestamp": ?(?:0|[1-9][0-9]{0,10}+)'
    rf'|"turb_id": ?(?:{_SIMPLE_STRING_PATTERN}|0|[1-9][0-9]{{0,17}}+)'
    rf'|(?!"timestamp"|"turb_id"){_SIMPLE_STRING_PATTERN}: ?(?:{_SIMPLE_NUMBER_PATTERN}))'
)
_FAST_PATH_BODY_PATTERN = (
    rf"\{{{_FAST_PATH_MEMBER_PATTERN}(?:, ?{_FAST_PATH_MEMBER_PATTERN}){{0,99}}+\}}"
)
IS_FAST_PATH = f"(octet_length(body) <= {_MAX_FAST_PATH_BYTES} AND {full_match('body', _FAST_PATH_BODY_PATTERN)})"


class _InvalidMessageError(Exception):
    """Raised with the rejection reason when a message is invalid."""


class _JsonInteger(str):
    """A JSON integer stored as a string, so it can have any length and stays distinct from ``true``."""


def _parse_timestamp(value: object) -> int:
    seconds = -1
    if type(value) is _JsonInteger:
        seconds = float(value)
    elif type(value) is str and _ISO_TIME_RE.fullmatch(value):
        try:
            seconds = epoch_seconds(value)
        except ValueError:
            raise _InvalidMessageError("bad_timestamp") from None
    if not 0 <= seconds <= _MAX_EPOCH_SECONDS:
        raise _InvalidMessageError("bad_timestamp")
    return int(seconds)


def _parse_turbine_id(value: object) -> str:
    if type(value) is _JsonInteger:
        return "0" if value == "-0" else str(value)
    if type(value) is str and _TURBINE_ID_RE.fullmatch(value):
        return value
    raise _InvalidMessageError("bad_turb_id")


def _parse_measure(value: object) -> float | None:
    if type(value) is not float:
        if not (isinstance(value, str) and _MEASURE_RE.fullmatch(value)):
            raise _InvalidMessageError("bad_measure")
        value = float(value)
    return value if math.isfinite(value) else None


def _read_body(body: bytes, decoder: json.JSONDecoder, keys: tuple[str, ...]) -> tuple:
    try:
        fields = decoder.decode(body.decode())
    except (ValueError, RecursionError):
        raise _InvalidMessageError("bad_json") from None
    if type(fields) is not dict:
        raise _InvalidMessageError("bad_json")
    try:
        timestamp, turbine_id, *measures = [fields[key] for key in keys]
    except KeyError:
        raise _InvalidMessageError("missing_key") from None
    return (
        _parse_timestamp(timestamp),
        _parse_turbine_id(turbine_id),
        *map(_parse_measure, measures),
    )


def decode_bodies(bodies: pa.Array, measures: tuple[str, ...]) -> pa.StructArray:
    """Decode each body to a ``reading`` or a rejection ``reason``, preserving nulls. Bad input never fails the job."""
    decoder = json.JSONDecoder(parse_int=_JsonInteger)
    keys = ("timestamp", "turb_id", *measures)
    reading_type = pa.struct(
        zip(keys, [pa.int64(), pa.string(), *[pa.float64()] * len(measures)])
    )
    results = []
    for body in bodies.drop_null().to_pylist():
        try:
            results.append((_read_body(body, decoder, keys), None))
        except _InvalidMessageError as error:
            results.append((None, str(error)))
    not_null = bodies.is_valid().to_numpy(zero_copy_only=False)
    decoded = pa.array(
        results, pa.struct({"reading": reading_type, "reason": pa.string()})
    )
    return decoded.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))


def route_messages(
    messages: DataFrame, record: RecordType = TURBINE, ordinary: str = IS_FAST_PATH
) -> DataFrame:
    """Parse each delivery into a ``reading`` or a ``refusal``. Fast-path bodies are only rejected for missing keys."""
    measures = record.measures
    reading_type = f"struct<timestamp bigint, turb_id string, {columns_ddl(measures)}>"
    decode_udf = F.arrow_udf(
        lambda bodies: decode_bodies(bodies, measures),
        f"reading {reading_type}, reason string",
    )
    parsed_df = messages.selectExpr(
        "message_id", "received_at", "body", f"{ordinary} AS ordinary"
    ).select(
        "*",
        F.expr(f"from_json(if(ordinary, body, NULL), '{reading_type}') AS sent"),
        decode_udf(F.expr("if(ordinary, NULL, binary(coalesce(body, '')))")).alias(
            "decoded"
        ),
    )
    has_all_keys = " AND ".join(
        f"sent.{key} IS NOT NULL" for key in ("timestamp", "turb_id", *measures)
    )
    finite_measures = ", ".join(
        f"if({is_finite(f'sent.{m}')}, sent.{m}, NULL) AS {m}" for m in measures
    )
    validated_df = parsed_df.selectExpr(
        "*",
        f"if(ordinary AND NOT ({has_all_keys}), 'missing_key', decoded.reason) AS reason",
    )
    return validated_df.selectExpr(
        "message_id",
        "received_at",
        f"if(ordinary AND reason IS NULL, struct(sent.timestamp, sent.turb_id, {finite_measures}), decoded.reading) AS reading",
        "if(reason IS NULL, NULL, struct(reason, binary(body) AS body)) AS refusal",
    )


def parse_messages(messages: DataFrame, record: RecordType = TURBINE) -> DataFrame:
    """Parse and deduplicate messages to one row per ``message_id``, with either a ``reading`` or a ``refusal``."""
    return route_messages(messages, record).distinct()


def get_accepted_readings(
    parsed_df: DataFrame, record: RecordType = TURBINE
) -> DataFrame:
    """Return the typed readings of accepted messages. NaN and infinite measures are null."""
    return parsed_df.where("reading IS NOT NULL").selectExpr(
        "message_id",
        "received_at",
        "reading.turb_id",
        "timestamp_seconds(reading.timestamp) AS ts",
        *[f"reading.{name}" for name in record.measures],
    )


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected messages, each with its original body and the first applicable rejection reason."""
    return parsed_df.where("refusal IS NOT NULL").selectExpr(
        "message_id", "received_at", "refusal.reason", "string(refusal.body) AS body"
    )


def message_body_sql(record: RecordType = TURBINE) -> str:
    """Return SQL that serializes a wide-format reading as a message body.

    ``to_json`` alone would drop or quote the NaN that represents a missing measure.
    """
    json_prefix = "trim(TRAILING '}' FROM to_json(named_struct('timestamp', unix_seconds(ts), 'turb_id', turb_id)))"
    measure_exprs = ", ".join(
        f"""',"{name}":', coalesce(string({name}), 'NaN')""" for name in record.measures
    )
    return f"concat({json_prefix}, {measure_exprs}, '}}')"
