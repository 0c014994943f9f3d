"""Small input tables for the tests. All IDs, messages and corrupted cells are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gustline.config import TURBINE, WEATHER_MAST
from gustline.sources.tables import SCHEMAS

MEASURES = TURBINE.measures
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on a DST transition day in the session time zone."""
    return datetime(2025, 3, 9, tzinfo=UTC) + timedelta(minutes=minutes)


def epoch_seconds_at(minutes: float) -> int:
    return int(at(minutes).timestamp())


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_message(**overrides: str | None) -> str:
    """Build a message body from valid defaults. Each override is raw JSON text, or None to omit the field."""
    fields = {
        "timestamp": str(epoch_seconds_at(0)),
        "turb_id": '"7"',
        **dict.fromkeys(MEASURES, "1.5"),
        **overrides,
    }
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in fields.items() if text is not None
        )
        + "}"
    )


def make_checkpoint(
    model_id: int,
    saved_at: datetime,
    hidden_dim: int = 3,
    hidden_win: int = 5,
    seed: int = 0,
    **overrides,
):
    rng = np.random.default_rng(seed or model_id)
    params = {}
    for layer, shape in enumerate(
        [(hidden_dim, 10), (hidden_win, 144), (12, hidden_win), (1, hidden_dim)], 1
    ):
        params[f"w{layer}"] = (
            rng.uniform(-1, 1.4, shape) / math.sqrt(shape[1] or 1)
        ).tolist()
        params[f"b{layer}"] = rng.uniform(-1, 1, shape[0]).tolist()
    return (model_id, saved_at, hidden_dim, hidden_win, *(params | overrides).values())


SITES = [
    *[
        ("1", 1, 0.0, 0.0),
        ("01", 1, 0.0, 0.0),
        ("1 ", 1, 300.0, 40.0),
        ("10", 1, 650.0, -20.0),
    ],
    *[
        ('Süd, "2"', 1, 1000.0, 90.0),
        ("", 1, 4000.0, 3000.0),
        ("1", 1, 0.0, 0.0),
        (None, 1, 5.0, 5.0),
    ],
    *[
        ("a", 2, 0.0, 0.0),
        ("b", 2, 10.0, 0.0),
        ("moved", 2, 1.0, 1.0),
        ("moved", 2, 2.0, 1.0),
    ],
    *[("alone", 3, 1.0, 2.0), ("shared", 3, 7.0, 7.0), ("shared", 4, 7.0, 7.0)],
    *[
        ("lost", 4, NAN, 1.0),
        ("blank", 4, 1.0, None),
        ("far", 4, -INF, 0.0),
        (None, 4, None, None),
    ],
    *[
        ("T1", -5, 0.0, 0.0),
        ("t1", -5, 3.0, 4.0),
        ("2", -5, 6.0, 8.0),
        ("#3\\", -5, 30.0, 40.0),
    ],
]
FARMS = {
    1: ["1", "01", "1 ", "10", 'Süd, "2"', ""],
    2: ["a", "b"],
    3: ["alone"],
    -5: ["T1", "t1", "2", "#3\\"],
}
TURBINES = [turbine for farm in FARMS.values() for turbine in farm]

#: The latest forecast origin of the synthetic fleet, in minutes.
LATEST_ORIGIN_MINUTES = 2_030

INVALID_CELLS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "1,5",
    "7 kW",
    "1d",
    "0x1p3",
    "3\n",
    "\t3",
    ".",
    "-",
    "1e",
    "٣",
]
INVALID_CELLS += ['say "hi", twice\\', "two\r\nlines", "\\N", "1 2"]


def _generate_value(rng: random.Random, measure: str, minutes: float) -> float:
    periodic_factor = 1.2 + math.sin(minutes / 230)
    return round(
        (600 if measure == "patv" else 8) * periodic_factor + rng.gauss(0, 4), 2
    )


def _generate_raw_points(rng: random.Random) -> list[tuple]:
    points = []

    def add_point(turbine, minutes, field, value, delay=0.2, measurement="turb_ts"):
        points.append(
            (
                at(min(max(minutes + delay, 0), 2_200)),
                measurement,
                turbine,
                at(minutes),
                field,
                value,
            )
        )

    for turbine in [
        *(name for name in TURBINES if name not in ("10", "b")),
        "moved",
        "stranger",
    ]:
        for bucket in range(40 if turbine == "t1" else 220):
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 2]) * (3 if turbine == "2" else 1)
            ):
                minutes = bucket * 10 + rng.choice([0, rng.uniform(0, 10)])
                delay = rng.choice([0, 0.2, 0.2, 0.2, 0.2, 10, 10.02, -25, 95, 1_500])
                for field in MEASURES:
                    if rng.random() < 0.9 and (turbine, field) != ("01", "etmp"):
                        add_point(
                            turbine,
                            minutes,
                            field,
                            value := _generate_value(rng, field, minutes),
                            delay,
                        )
                        while rng.random() < 0.06:
                            resent_value = rng.choice([value, value + 50, NAN, INF])
                            add_point(
                                turbine,
                                minutes,
                                field,
                                resent_value,
                                rng.uniform(0, 400),
                            )
    for minutes in range(3, 2_200, 47):
        for field in (*WEATHER_MAST.measures, "patv"):
            add_point("1", minutes, field, rng.uniform(0, 99), measurement="mast_ts")
        add_point("10", minutes, rng.choice(["gbox", "PATV"]), 1.0)
    add_point("b", LATEST_ORIGIN_MINUTES - 1, "patv", 8.0)
    add_point("b", LATEST_ORIGIN_MINUTES, "wspd", 999.0)
    add_point("b", LATEST_ORIGIN_MINUTES - 1_440, "wdir", 3.0)
    add_point("latecomer", 1_000, "patv", 5.0, delay=1_100)
    add_point("1", -30_000_000.01, "wspd", 2.0, delay=30_000_500)
    points.sort(key=lambda row: row[0] + timedelta(minutes=rng.uniform(0, 30)))
    return [(seq - 100, *row) for seq, row in enumerate(points)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(400):
        minutes = rng.randrange(150, 226) * 10
        values = {
            name: rng.choice(
                [*[str(_generate_value(rng, name, minutes))] * 8, "NaN", '" 2.5"']
            )
            for name in MEASURES
        }
        values |= {
            "timestamp": str(epoch_seconds_at(minutes)),
            "turb_id": json.dumps(rng.choice(TURBINES)),
        }
        faults = [
            dict.fromkeys(MEASURES, "NaN"),
            {"itmp": None},
            {"wdir": "true"},
            {"patv": '""'},
        ]
        fault = rng.choice([*[{}] * 12, *faults])
        body = rng.choice([*[make_message(**values | fault)] * 20, None, "{", "[]"])
        rows += [(message_id, at(2_200 + message_id / 7), body)] * rng.choice(
            [1, 1, 1, 3]
        )
    return rng.sample(rows, len(rows))


def _generate_series_log(rng: random.Random) -> list[tuple]:
    rows = []
    for turbine in [*TURBINES, "stranger"]:
        for slot in range({"b": 10, "alone": 100}.get(turbine, 175)):
            for _ in range(rng.choice([0, *[1] * 12, 2, 3])):
                cells = [
                    rng.choice(
                        [*[_generate_value(rng, name, slot * 10)] * 9, None, NAN]
                    )
                    for name in MEASURES
                ]
                cells[0] = None if turbine == "01" else cells[0]
                rows.append(
                    (turbine, at(slot * 10 + rng.choice([*[0] * 15, 3.001])), *cells)
                )
    return [(seq, *row) for seq, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_forecast_log(rng: random.Random) -> list[tuple]:
    rows = [
        (at(1_400), "1", at(-900_000), 1.0),
        (at(1_405), "2", at(1_400), 2.0),
        (at(1_400), "2", at(1_413.005), 3.0),
    ]
    for origin in (1_380, 1_390, 1_420, 1_400, 1_440, 1_390, 1_450):
        for turbine in [*TURBINES, "moved"]:
            values = [
                rng.choice([*[rng.uniform(-50, 900)] * 12, NAN, -INF])
                for _ in range(12)
            ]
            forecasts = [
                (at(origin), turbine, at(origin + 10 * step), kw)
                for step, kw in enumerate(values)
            ]
            rows += [row for row in forecasts if rng.random() < 0.9]
    return [(seq * 9_000, *row) for seq, row in enumerate(rows)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    invalid_bounds = [
        None,
        "",
        "2025-02-30T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60",
        "2025-03-09 23:00:00",
    ]
    invalid_bounds += [
        " 2025-03-09T23:00:00",
        "2025-03-09T23:00:00Z",
        "2025-03-09T23:00:00\n",
        "0000-01-01T00:00:00",
    ]
    edge_case_bounds = [
        "0001-01-01T00:00:00",
        "2025-03-09T02:30:00",
        "9999-12-31T23:59:59",
    ]

    def generate_bound(low: int, high: int) -> str | None:
        valid_bound = at(rng.randrange(low, high, 5)).strftime("%Y-%m-%dT%H:%M:%S")
        return rng.choice(
            [
                valid_bound,
                valid_bound,
                valid_bound,
                valid_bound,
                rng.choice(invalid_bounds),
                rng.choice(edge_case_bounds),
            ]
        )

    rows = [
        (
            request_id,
            at(rng.randrange(1_370, 1_470, 5)),
            rng.choice([*FARMS, 99]),
            generate_bound(1_360, 1_500),
            generate_bound(1_400, 1_600),
        )
        for request_id in range(120)
    ]
    return rows + rows[:15]


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = []
    # Starting on day -1 makes a dataset span two time blocks.
    files = {
        (1, 1): (-1, 200),
        (1, 2): (7, 165),
        (2, 1): (3, 160),
        (2, 2): (5, 90),
        (3, 1): (1, 20),
    }
    files |= {
        (-5, 1): (40, 215),
        (-5, 2): (50, 170),
        (-5, 3): (60, 20),
        (-5, 4): (70, 20),
    }
    for (farm, file_no), (first_day, length) in files.items():
        slots = [slot for slot in range(length + 3) if slot not in (5, 6, 17)]
        for turbine in [*FARMS[farm], "stranger"]:
            if (file_no, turbine) == (4, "2"):
                continue
            for slot in slots + [17] * (turbine == "stranger"):
                for _ in range(rng.choice([0, *[1] * 14, 2])):
                    cells = [
                        str(_generate_value(rng, name, slot * 10)) for name in MEASURES
                    ]
                    cells = [
                        rng.choice(
                            [
                                *[c] * 12,
                                f" +{c}e0 ",
                                "5.",
                                ".5",
                                rng.choice(INVALID_CELLS),
                            ]
                        )
                        for c in cells
                    ]
                    if (
                        turbine == "01"
                        and 100 < slot < 170
                        or turbine == "10"
                        and slot < 150
                    ):
                        cells[2] = None
                    time_of_day = f"{slot % 144 // 6:02}:{slot % 6}0"
                    rows.append(
                        (
                            farm,
                            file_no,
                            turbine,
                            first_day + slot // 144,
                            time_of_day,
                            *cells,
                        )
                    )
                    if (file_no, turbine) == (3, "2"):
                        rows.append((*rows[-1][:-1], "dead"))
    valid_cells = ["1"] * len(MEASURES)
    rows += [
        (1, 2, "1", 4, time_of_day, *valid_cells)
        for time_of_day in ("24:00", "7:30", "08:15", " 09:20", "09:20\n", "", None)
    ]
    rows += [
        (1, 1, None, 0, "00:00", *valid_cells),
        (1, 1, "1", None, "00:00", *valid_cells),
        (9, 1, *[None] * 13),
    ]
    return [(line_id, *row) for line_id, row in zip(count(1, 3), rows)]


def _generate_checkpoints() -> list[tuple]:
    return [
        make_checkpoint(7, at(1_390)),
        make_checkpoint(3, at(1_700), hidden_dim=4, hidden_win=2),
        make_checkpoint(5, at(LATEST_ORIGIN_MINUTES), seed=11),
        make_checkpoint(6, at(LATEST_ORIGIN_MINUTES), seed=11),
        make_checkpoint(20, at(1_395), b4=[NAN]),
        make_checkpoint(21, at(1_800), w1=[[0.5] * 9] * 3),
        make_checkpoint(22, at(2_100), w3=[None, [1.0, None]], b3=None),
        make_checkpoint(23, at(2_100), hidden_dim=0),
    ]


def generate_edge_case_fleet() -> dict[str, list[tuple]]:
    """Generate all input tables for a few small farms, covering every data quality issue the jobs must handle."""
    rng = random.Random(4)
    return {
        "turbine_sites": SITES,
        "raw_points": _generate_raw_points(rng),
        "reading_messages": _generate_messages(rng),
        "series_log": _generate_series_log(rng),
        "forecast_log": _generate_forecast_log(rng),
        "forecast_requests": _generate_requests(rng),
        "history_rows": _generate_history(rng),
        "model_checkpoints": _generate_checkpoints(),
        "cycle_ticks": list(
            enumerate(
                map(
                    at,
                    [
                        LATEST_ORIGIN_MINUTES + 4,
                        1_390,
                        1_503,
                        1_500,
                        LATEST_ORIGIN_MINUTES - 0.01,
                    ],
                )
            )
        ),
    }
