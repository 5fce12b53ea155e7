"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pointsmith.operators.sizing import MIN_SLICE_ROWS_SETTING
from tests.awkward import generate_edge_case_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession. Its time zone has daylight saving, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: shuffle joins, salting and slicing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_SETTING: "3",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def get_sample_tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to a dataset with about 4,000 transactions from fewer than 100 customers."""
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset with about 40,000 transactions."""
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a dataset with about 400,000 transactions, enough to test estimates and models."""
    return get_sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    """Path to the small dataset with nulls, duplicate rows and duplicate keys; skips if missing."""
    if not Path(get_sample_tables_path("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables.")
    return get_sample_tables_path("odd")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
