"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a large UTC offset so every test also checks independence from the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001", returncode=4)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
