"""Test time bucketing, gap filling and the series store on cases that can be verified by hand."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from gustline.operators.fill import densify, fill_grid
from gustline.plans import series
from gustline.sources.stores import open_series_store
from tests import fleet
from tests.compare import collect_sorted_rows
from tests.fleet import at


def _folder(path, readings, roster="1234"):
    points = [
        (seq, at(0), "turb_ts", turb_id, at(minute), "patv", kw)
        for seq, (turb_id, minute, kw) in enumerate(readings)
    ]
    return fleet.write_tables(
        path,
        raw_points=points,
        turbine_sites=[(turb_id, 1, 0.0, 0.0) for turb_id in roster],
    )


def _collect_power_by_turbine(df) -> dict[str, list[float]]:
    power_pdf = pd.DataFrame(collect_sorted_rows(df, "turb_id", "ts", "round(patv, 9)"))
    return power_pdf.groupby(0)[2].agg(list).to_dict()


@pytest.fixture
def one_hour(tmp_path):
    turbine_1_readings = [
        ("1", 1, 10.0),
        ("1", 9, 20.0),
        ("1", 30, 45.0),
        ("1", 55, 65.0),
        ("1", 60, 999.0),
    ]
    return _folder(
        tmp_path / "in",
        [*turbine_1_readings, ("2", 25, 7.0), ("4", 52, 8.0), ("9", 5, 1.0)],
    )


def test_end_labels_drop_last_bucket_but_use_it_for_interpolation(spark, one_hour):
    assert _collect_power_by_turbine(
        series.preprocess_window(spark, one_hour, start=at(0), slots=6)
    ) == {
        "1": [15, 15, 25, 35, 45, 55],
        "2": [7] * 6,
        "3": [0] * 6,
        "4": [0] * 6,
        "9": [1] * 6,
    }


def test_start_labels_keep_all_buckets(spark, one_hour):
    day_power = _collect_power_by_turbine(series.backfill_daily_series(spark, one_hour))
    assert day_power["1"] == [15, 25, 35, 45, 55, 65] + [999] * 138
    assert (day_power["3"], day_power["4"]) == ([0] * 144, [8] * 144)
    hour_power = _collect_power_by_turbine(
        series.preprocess_window(
            spark, one_hour, start=at(0), slots=6, end_labels=False
        )
    )
    assert hour_power == {turb_id: values[:6] for turb_id, values in day_power.items()}


@pytest.mark.parametrize(
    "settings",
    [{"start": at(5)}, {"start": at(0.01)}, {"slots": 0}, {"slot_seconds": 0}],
)
def test_rejects_unaligned_or_empty_window(spark, one_hour, settings):
    with pytest.raises(ValueError):
        series.preprocess_window(spark, one_hour, **settings)


def test_rerun_overwrites_only_its_own_rows(spark, tmp_path):
    original_dir, updated_dir = (
        _folder(tmp_path / str(kw), [("1", 1, kw), ("1", 21, kw)], roster="")
        for kw in (1.0, 2.0)
    )
    for data_dir, start in [(original_dir, 0), (original_dir, 20), (updated_dir, 0)]:
        series.preprocess_window(spark, data_dir, tmp_path, start=at(start), slots=3)
    store = open_series_store(spark, f"{tmp_path}/series")
    assert store.log().count() == 6
    assert _collect_power_by_turbine(store.current()) == {"1": [2, 2, 1, 1, 1]}


def test_single_day_backfill_leaves_other_partitions_unchanged(spark, tmp_path):
    original_dir, updated_dir = (
        _folder(tmp_path / str(kw), [("1", 1, kw), ("1", 1_441, kw)], roster="")
        for kw in (1.0, 2.0)
    )
    series.backfill_daily_series(spark, original_dir, tmp_path)
    first_day_files = set(tmp_path.glob("daily_series/**/date=2025-03-09/*/*"))
    backfilled_df = series.backfill_daily_series(
        spark, updated_dir, tmp_path, day="2025-03-10"
    )
    assert _collect_power_by_turbine(backfilled_df) == {"1": [1] * 144 + [2] * 144}
    assert first_day_files and first_day_files == set(
        tmp_path.glob("daily_series/**/date=2025-03-09/*/*")
    )


def _fill_gaps_with_pandas(values: np.ndarray, interpolate: bool = True) -> np.ndarray:
    """Fill gaps in a (series, slots) array. The last slot is used only for interpolation and is then dropped."""
    series_pdf = pd.DataFrame(values.T)
    interpolated_pdf = (
        series_pdf.interpolate(limit_area="inside") if interpolate else series_pdf
    )
    return interpolated_pdf[:-1].ffill().bfill().fillna(0).to_numpy().T


def test_gap_filling_matches_pandas_for_all_gap_patterns(spark):
    """Cover every combination of populated, null and missing rows across seven slots."""
    states = np.array(list(np.ndindex(*[3] * 7)))[1:]
    values = np.where(states == 2, np.arange(1, 8) ** 2, np.nan)
    nullable_values = np.where(states == 2, values, None)
    rows = [
        (key, slot, nullable_values[key, slot])
        for key, slot in np.argwhere(states).tolist()
    ]
    df = spark.createDataFrame(rows, "key int, slot int, kw double")

    def collect_matrix(result_df):
        return np.array(
            [row[2] for row in collect_sorted_rows(result_df)], dtype=float
        ).reshape(-1, 6)

    for interpolate in (True, False):
        filled_df = fill_grid(df, ["key"], ["kw"], 6, interpolate=interpolate)
        np.testing.assert_allclose(
            collect_matrix(filled_df), _fill_gaps_with_pandas(values, interpolate)
        )
    np.testing.assert_array_equal(
        collect_matrix(densify(df, ["key"], ["kw"], 6)), values[:, :6]
    )


_MEAN_STRATEGY = st.one_of(st.just(np.nan), st.floats(-1e6, 1e6))
