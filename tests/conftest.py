"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from candlemill.session import start_session
from tests.awkward_market import write_edge_case_market
from tests.builders import LARGE_SCALE_SETTINGS, settings

pytest.register_assert_rewrite("tests.comparison")

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    # Start Spark in a temp directory so that workers can't import the package from the working
    # directory, matching a cluster where it isn't installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = start_session("candlemill-tests", **local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with ties, duplicates, nulls and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward-market")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large inputs."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test on both the small-input and large-input code paths."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "huge" else {}):
        yield
