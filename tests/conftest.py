"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import cache
from pathlib import Path

import pytest

from shelfcast.cli import list_queries
from shelfcast.session import get_session
from tests import odd_tables
from tests.support import daily_history, to_pandas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("shelfcast tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def set_conf(settings):
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
        if key in original_conf:
            spark.conf.set(key, original_conf[key])


@pytest.fixture(scope="session")
def chain_dir():
    """Return the directory with five years of seasonal sales data for a ten-store chain."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def chain_history(chain_dir):
    return daily_history(chain_dir)


@pytest.fixture(scope="session")
def odd_history(odd_dir):
    return daily_history(odd_dir)


@pytest.fixture(scope="session")
def run(spark):
    """Return a function that runs a named query on a data directory and caches the result."""
    queries = {query.__name__: query for query in list_queries()}
    return cache(lambda name, data_dir: to_pandas(queries[name](spark, data_dir)))
