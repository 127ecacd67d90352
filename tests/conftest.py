"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from flatworth.runtime import build_session
from flatworth.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(key, value):
            cleanup.callback(spark.conf.unset, key)
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def many_slices(setting):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Set the broadcast row threshold to zero so summary tables are not broadcast."""
    monkeypatch.setattr("flatworth.operators.lookup.MAX_BROADCAST_ROWS", 0)
