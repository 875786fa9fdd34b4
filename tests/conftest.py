"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorloom.session import start_session
from sensorloom.sources.scratch import CHECKPOINT_SETTING
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root folder of the test datasets, with one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root: Path) -> str:
    """Path to a dataset large enough to train the models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root: Path) -> str:
    """Path to a dataset with over 100 failed drives. Models trained on fewer generalise poorly to other drives."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset with nulls, duplicates and handwritten edge cases, shuffled across several files."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.001", folder)
    return str(folder)
