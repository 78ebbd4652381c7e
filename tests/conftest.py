"""Session-scoped fixtures for Spark and the standard test data directories."""

import os

import pytest

from dosetrail.session import get_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def standard_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return standard_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return standard_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return standard_tables("sf0.1")
