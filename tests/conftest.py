"""Shared fixtures: a local Spark session and the test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from tests.odd_shop import write_edge_case_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the paths of the smallest provided dataset and a generated edge-case dataset."""
    edge_case_folder = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_shop(edge_case_folder)
    return {"plain": str(data_root / "sf0.001"), "odd": str(edge_case_folder)}


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return the path of an empty storage root."""
    return str(tmp_path / "lake")
