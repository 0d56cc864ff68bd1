"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from blotter import build_session
from blotter.queries.shared import create_run_database
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, since results must not depend on the zone.

    Failed tasks are retried once to mimic cluster behavior.
    """
    settings = {
        "spark.master": "local[8,2]",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("blotter-tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def database(spark):
    return create_run_database(spark)


@pytest.fixture
def stored(spark, target):
    """Return a function that reads a table from the test's target directory."""
    return lambda name: spark.read.parquet(f"{target}/{name}")


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
