"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic feeds for about a thousand customers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of feeds with nulls, ties, duplicates, boundary timestamps and one hot customer in half the rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def silent_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of feeds with two allocated customers and no activity."""
    return write_tables(
        tmp_path_factory.mktemp("silent"),
        allocation_rows=[{"customer_id": "1"}, {"customer_id": "2"}],
    )


@pytest.fixture
def tables_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Factory that writes the given rows as tables in a new directory; unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
