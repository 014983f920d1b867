"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import build_session, temporary_settings
from playfactor.sources.folder import DataFolder
from tests import odd_tables
from tests.strategies import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("playfactor tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def as_large_data(spark):
    """Force salted joins, sharded catalogs and shuffled solves."""
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request):
    """Run a test once with the default thresholds and once with the large-data settings."""
    if request.param == "shuffled":
        request.getfixturevalue("as_large_data")


@pytest.fixture(scope="session")
def small(spark):
    """Dataset with about 150 users and 100 tracks."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    """Dataset with about 1,500 users and 1,000 tracks, so a top-500 list does not cover the whole catalog."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large(spark):
    """Dataset with about 15,000 users and 10,000 tracks."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Small dataset with every kind of edge-case row."""
    return DataFolder(
        spark,
        odd_tables.write_folder(tmp_path_factory.mktemp("odd"), odd_tables.rows()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Dataset in which every table is empty."""
    empty_tables = dict.fromkeys(odd_tables.rows(), [])
    return DataFolder(
        spark, odd_tables.write_folder(tmp_path_factory.mktemp("empty"), empty_tables)
    )
