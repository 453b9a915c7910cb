"""Shared pytest fixtures. TEST_DATA_DIR must point to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tillhouse.session import build_session, local_settings
from tillhouse.sources.catalog import Warehouse


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
    }
    return build_session(local_settings(8) | settings)


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing off, to mimic cluster plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    # The path deliberately contains a space, which Spark escapes in some paths but not in others.
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def small_tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
