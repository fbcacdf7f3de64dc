"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest
from pyspark import cloudpickle

import tests
from embedmill.session import build_session
from tests.awkward_tables import write_tables

# Pickle by value because model test doubles run on executors, which cannot import this package.
cloudpickle.register_pickle_by_value(tests)

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    # A UTC+05:45 offset exposes any date, hour or name that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    """A Spark session that allows two attempts per task, so tests can simulate task failures."""
    session = build_session("local[*,2]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """The folder of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """A folder of small edge-case tables with ties, gaps, nulls and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """A folder of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture
def output(tmp_path):
    """An output path that does not exist yet and contains a space to exercise path handling."""
    return str(tmp_path / "job output")
