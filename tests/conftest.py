"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from terroir import cli
from terroir.session import build_session
from terroir.workspace import materialize
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Some tests read files with accented names, which the JVM can only resolve under a Unicode locale.
    os.environ["LC_ALL"] = "C.UTF-8"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        "spark.buffer.pageSize": "2m",
        # A large UTC offset and daylight saving time expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("terroir-tests", "local[*,2]", spark_conf)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case values."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a function that runs a CLI command in the test Spark session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for a single test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        overridden_keys.extend(overrides)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def materialized(monkeypatch):
    """Provide a function that spies on a module's `materialize` calls and records the DataFrames in a list."""

    def spy_on(module) -> list:
        captured_dfs = []
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
        return captured_dfs

    return spy_on


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs run across many tasks, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
