"""Shared fixtures for Spark sessions and feed directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.messy_feeds import write_messy_feeds
from tests.support import write_feeds
from tiffin.plans.tables import Layers, open_layers
from tiffin.session import STARTUP_SETTINGS, configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def wide_spark(spark) -> SparkSession:
    """Create a session with auto-broadcast joins and partition coalescing disabled to simulate large inputs."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_feeds() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_feeds() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_feeds(spark, tmp_path_factory) -> str:
    return write_messy_feeds(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_feeds(spark, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def layers(spark, root) -> Layers:
    return open_layers(spark, root)
