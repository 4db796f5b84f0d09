"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from minutemill.session import build_session
from tests.awkward import write_edge_case_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "minutemill tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample archive of realistic traffic."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small archive of edge cases and return its path."""
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def home(tmp_path) -> str:
    """Return an empty base directory for a job."""
    return str(tmp_path)
