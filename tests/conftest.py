"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clickledger.session import build_session
from tests import odd_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames with an input table's schema; omitted columns are null."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))
