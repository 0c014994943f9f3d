"""Test the CLI, the shared folder and the structure of physical query plans."""

import re
from types import SimpleNamespace

import pytest

from gustline import cli
from gustline.config import Training
from gustline.plans import accuracy, graph, raw_store, series, series_sql
from gustline.sources.workspace import Workspace, materialize, shared_folder
from tests.compare import assert_tables_equal, run_sql


def _capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_cli_runs_job_with_custom_record_type(spark, made_up_dir, tmp_path):
    cli.main(
        [
            "custom_record_series",
            made_up_dir,
            "--measures",
            '["pres", "wspd"]',
            "--save",
            f"{tmp_path}/result",
        ]
    )
    expected = run_sql(
        made_up_dir,
        f"SELECT turb_id, ts, pres, wspd FROM ({series_sql.MAST_LOOK_BACK})",
    )
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_cli_passes_options_to_job_settings(spark, monkeypatch):
    captured_args = {}

    def job(spark, data_dir, out_dir=None, *, strict=False, settings=Training()):
        """Record the settings."""
        captured_args.update(out_dir=out_dir, strict=strict, settings=settings)
        return spark.range(1)

    monkeypatch.setitem(cli.JOBS, "job", job)
    cli.main(
        [
            "job",
            "in",
            "--out-dir",
            "out",
            "--strict",
            "--rate",
            "0.5",
            "--patience",
            "null",
        ]
    )
    assert captured_args == {
        "out_dir": "out",
        "strict": True,
        "settings": Training(rate=0.5, patience=None),
    }


def test_intermediate_files_are_written_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert shared_dir in Workspace(spark).folder
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookback_filters_are_pushed_down_to_scan(spark, made_up_dir, capsys):
    plan = _capture_query_plan(raw_store.scan_raw_window(spark, made_up_dir), capsys)
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts",
            "LessThan(ts",
            "EqualTo(measurement,turb_ts)",
        )
    )
    assert "written_at" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job", [series.latest_feature_window, accuracy.worst_forecast_turbines]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, made_up_dir, capsys, job):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        _capture_query_plan(job(spark, made_up_dir), capsys),
    )


@pytest.mark.parametrize(
    "job",
    [series.late_data_repair, raw_store.silent_turbines, graph.neighbour_mean_power],
)
def test_plans_use_only_equi_joins(spark, made_up_dir, capsys, job):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin",
        _capture_query_plan(job(spark, made_up_dir), capsys),
    )
