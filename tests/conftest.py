"""Shared fixtures for the Spark session and the test input directories."""

import multiprocessing
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_fleet
from tests.support import nothing_is_small, start_spark, write_inputs


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that use the ``comparisons`` fixture last, since they wait on a second process."""
    items.sort(key=lambda item: "comparisons" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with start_spark(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample fleet at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data: Path) -> str:
    """An input directory with a fleet of 16 stations."""
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An input directory with a small edge-case dataset: ties, boundary values, nulls and duplicates."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_fleet.tables())


@pytest.fixture(scope="session")
def large(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A second copy of the edge-case dataset, used to compare queries on their large-input code paths."""
    return write_inputs(tmp_path_factory.mktemp("large"), **awkward_fleet.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An input directory with empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with nothing_is_small(spark):
        yield
