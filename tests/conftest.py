"""Shared fixtures for the Spark session and test input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.sources.lake import Lake
from tests.builders import write_edge_case_tables, write_empty_tables

pytest.register_assert_rewrite("tests.comparing")

# Tests run thousands of tiny jobs. These settings reduce per-job overhead without changing plans.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone, since results must be time zone independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SMALL_JOB_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest realistic dataset."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the directory of a realistic dataset with enough trips to evaluate a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write edge-case tables and return their directory."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables and return their directory."""
    directory = tmp_path_factory.mktemp("empty")
    write_empty_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path):
    """Create an empty landing directory."""
    directory = tmp_path / "landing"
    directory.mkdir()
    return str(directory)


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty data lake."""
    return Lake(spark, str(tmp_path / "lake"))


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"Set TEST_DATA_DIR to the folder that holds {scale_factor}")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
