import os
from pathlib import Path

import pytest

from lendlake.session import build_session
from lendlake.sources.lake import Lake
from tests.support import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="the folder in $TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lendlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def landed(request) -> DataFolder:
    """Return the shared test dataset, which has realistic data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return DataFolder(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set"))
    )


@pytest.fixture
def own_data(tmp_path) -> DataFolder:
    """Create an empty directory for test-specific tables."""
    (tmp_path / "data").mkdir()
    return DataFolder(tmp_path / "data")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
