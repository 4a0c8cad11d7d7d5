from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbstone.operators.timeline import SLICE_ROWS_SETTING
from kerbstone.session import build_session, setting
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the
    # package from the working directory.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Like ``sample_dir``, with enough laps and sessions for model fitting."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def data(spark: SparkSession, tmp_path: Path) -> DataFolder:
    """Empty input tables for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the timeline slice size so that a few rows trigger hot-key handling."""
    with setting(spark, SLICE_ROWS_SETTING, "3"):
        yield
