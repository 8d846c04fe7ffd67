"""Shared fixtures: local Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tilekin.operators.skew import BROADCAST_LIMIT_SETTING, SLICE_LIMIT_SETTING
from tilekin.session import LOCAL_STARTUP_SETTINGS, configure


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(map=LOCAL_STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with broadcast joins disabled and a very low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(SLICE_LIMIT_SETTING, "8")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return configure(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("tiny"), samples.make_tiny_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), {"lsh_configs": [(1, 4, 135)]}
    )
