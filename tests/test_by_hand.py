"""Test the monitoring jobs on small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from gustline.plans import checkpoints, graph, raw_store, series
from tests import fleet
from tests.compare import collect_sorted_rows
from tests.fleet import NAN, at


def _make_raw_points(*writes: tuple) -> list[tuple]:
    """Build raw point rows from (turbine, event minute, arrival minute, field, value) tuples."""
    return [
        (seq, at(arrival_minute), "turb_ts", turbine, at(event_minute), field, value)
        for seq, (turbine, event_minute, arrival_minute, field, value) in enumerate(
            writes
        )
    ]


def test_fill_provenance(spark, tmp_path):
    """Power is observed in time buckets 3 and 10, wind speed in 140 and 144 (dropped), wind direction only in 144."""
    readings = [
        ("patv", 25),
        ("patv", 95),
        ("wspd", 1_395),
        ("wspd", 1_435),
        ("wdir", 1_439),
    ]
    points = _make_raw_points(
        *[("1", minute, 0, field, 0.0) for field, minute in readings]
    )
    counts_df = series.fill_provenance(
        spark,
        fleet.write_tables(tmp_path, raw_points=points, cycle_ticks=[(1, at(1_440))]),
    )
    assert collect_sorted_rows(
        counts_df.where("measure IN ('etmp', 'patv', 'wdir', 'wspd')").drop("turb_id")
    ) == [
        ("etmp", 0, 0, 0, 0, 144),
        ("patv", 2, 6, 133, 3, 0),
        ("wdir", 0, 0, 0, 0, 144),
        ("wspd", 1, 3, 0, 140, 0),
    ]


def test_late_data_repair(spark, tmp_path):
    """A late value of 40 in bucket 143 also updates the two gap-filled buckets after the value 10 in bucket 140.

    A late duplicate changes nothing.
    """
    points = _make_raw_points(
        *[(turbine, 1_395, 1_400, "patv", 10.0) for turbine in "12"],
        ("1", 1_425, 1_441, "patv", 40.0),
        ("2", 1_395, 1_500, "patv", 10.0),
    )
    repairs_df = series.late_data_repair(
        spark,
        fleet.write_tables(tmp_path, raw_points=points, cycle_ticks=[(1, at(1_440))]),
    )
    expected_updates = [(1_410, 20), (1_420, 30), (1_430, 40)]
    assert collect_sorted_rows(repairs_df) == [
        (at(1_440), "1", at(minute), "patv", 10, new_value)
        for minute, new_value in expected_updates
    ]


def test_raw_write_health(spark, tmp_path):
    """One of three overwritten values differs from the latest version. A delay of exactly ten minutes is not late."""
    versions = [
        ("1", 60, arrival, "patv", kw)
        for arrival, kw in [(59, 5.0), (70, 6.0), (71, 5.0), (1_501, 5.0)]
    ]
    points = _make_raw_points(
        *versions,
        ("1", 60, 2_000, "patv", NAN),
        ("1", 60, 60, "gbox", 1.0),
        ("1", 1_440, 1_440, "wspd", 1.0),
    )
    assert collect_sorted_rows(
        raw_store.raw_write_health(
            spark, fleet.write_tables(tmp_path, raw_points=points)
        )
    ) == [
        ("1", date(2025, 3, 9), 4, 3, 1, 2, 1, 1, 86_460),
        ("1", date(2025, 3, 10), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_reporting_gaps(spark, tmp_path):
    readings = [(0, 1.0), (19, 1.0), (35, NAN), (50, 1.0), (79, 1.0)]
    points = _make_raw_points(
        *[("1", minute, 0, "patv", kw) for minute, kw in readings],
        ("2", 30, 0, "patv", 1.0),
    )
    gaps_df = raw_store.reporting_gaps(
        spark, fleet.write_tables(tmp_path, raw_points=points)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("1", at(20), at(50), 3),
        ("1", at(60), at(70), 1),
    ]


def test_model_as_of(spark, tmp_path):
    valid_checkpoints = [
        fleet.make_checkpoint(*args) for args in [(9, at(10)), (3, at(20)), (4, at(20))]
    ]
    input_dir = fleet.write_tables(
        tmp_path,
        model_checkpoints=[
            *valid_checkpoints,
            fleet.make_checkpoint(5, at(25), b4=[NAN]),
        ],
        forecast_log=[
            (seq, at(minute), "1", at(99), 1.0)
            for seq, minute in enumerate([10, 20, 30, 30])
        ],
    )
    assert collect_sorted_rows(
        checkpoints.model_as_of(spark, input_dir).drop("turb_id")
    ) == [
        (at(10), 1, None, None),
        (at(20), 1, 9, at(10)),
        (at(30), 2, 4, at(20)),
    ]


def test_neighbour_mean_power(spark, tmp_path):
    """The pairwise distances 1, 9 and 10 have variance 146/9, so only the closest pair forms an edge."""
    input_dir = fleet.write_tables(
        tmp_path,
        turbine_sites=[("a", 1, 0.0, 0.0), ("b", 1, 1.0, 0.0), ("c", 1, 10.0, 0.0)],
        series_log=[
            (seq, turbine, at(0), *[None] * 9, kw)
            for seq, (turbine, kw) in enumerate([("a", 1.0), ("a", 100.0), ("c", 7.0)])
        ],
    )
    assert collect_sorted_rows(
        graph.neighbour_mean_power(spark, input_dir),
        "turb_id",
        "own_patv",
        "neighbour_patv",
    ) == [
        ("a", 100, 0),
        ("b", None, pytest.approx(100 * math.exp(-9 / 146) / 2)),
        ("c", 7, 0),
    ]
