"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import LandingZone, changed_settings
from trilane import build_session


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to catch results that depend on the session time zone.
    session = build_session(
        "trilane-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that resolves a dataset name to its path under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])

    def get_dataset_path(name):
        if not (root / name).is_dir():
            pytest.skip(f"no data set {name} in {root}")
        return str(root / name)

    return get_dataset_path


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def tiny_slices(settings):
    """Lower the skew threshold so that small test inputs trigger hot-key handling."""
    settings({"spark.trilane.minSliceRows": "4"})


@pytest.fixture
def landing(spark, tmp_path):
    """Return an empty landing zone for the test's input tables."""
    return LandingZone(spark, tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
