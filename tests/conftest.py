"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from hoopline.operators.skew import MAX_GROUP_ROWS_SETTING
from hoopline.session import build_session
from tests.awkward_data import write_edge_case_dataset
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def small_groups(spark):
    """Treat any group of more than 100 rows as oversized."""
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: 100}):
        yield
