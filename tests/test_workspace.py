"""Tests for staging table cleanup and write-once outputs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from gustline import cli
from gustline.sources.workspace import Workspace, materialize, scratch


def _input_files_exist(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scratch_removes_only_its_own_tables_even_on_failure(spark):
    before_df = materialize(spark.range(1))
    with scratch(spark):
        outer_df = materialize(spark.range(2))
        with pytest.raises(TimeoutError), scratch(spark):
            inner_df = materialize(spark.range(3))
            raise TimeoutError
        assert _input_files_exist(outer_df) and not _input_files_exist(inner_df)
    after_df = materialize(spark.range(4))
    assert not _input_files_exist(outer_df) and (
        before_df.count(),
        after_df.count(),
    ) == (1, 4)


def test_cli_saves_result_and_removes_staging_tables(spark, tmp_path, monkeypatch):
    staged_dfs = []

    def job(spark, data_dir):
        """Materialize a staging table."""
        staged_dfs.append(materialize(spark.range(3)))
        return staged_dfs[0]

    monkeypatch.setitem(cli.JOBS, "job", job)
    cli.main(["job", "in", "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(
        f"{tmp_path}/result"
    ).count() == 3 and not _input_files_exist(staged_dfs[0])


def test_once_reuses_only_completed_attempts(spark, tmp_path):
    def fail_mid_write(path):
        Path(path).mkdir(parents=True)
        Path(path, "part-0.parquet").touch()
        raise TimeoutError

    workspace = Workspace(spark, tmp_path)
    with pytest.raises(TimeoutError):
        workspace.once("numbers", fail_mid_write)
    path = workspace.once("numbers", spark.range(5).write.parquet)
    assert (
        workspace.once("numbers", fail_mid_write) == path
        and spark.read.parquet(path).count() == 5
    )
