"""Shared fixtures for the Spark session and test data directories.

Tests that use ``data_dir`` run on a small synthetic fleet with many edge cases. ``--tables NAME`` runs them on
that subdirectory of ``$TEST_DATA_DIR`` instead, and may be repeated.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import fleet

SYNTHETIC = "made_up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", action="append", help="a folder of $TEST_DATA_DIR, such as sf0.01"
    )
    parser.addoption(
        "--batches",
        type=int,
        default=20,
        help="micro-batches over which stream state must stay level",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", None) or [SYNTHETIC]
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a half-hour offset with daylight saving to verify that results don't depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    return fleet.write_tables(
        tmp_path_factory.mktemp(SYNTHETIC), **fleet.generate_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_dir")
    return str(request.getfixturevalue("given_tables") / request.param)
