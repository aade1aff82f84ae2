"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from matchrank import build_session
from matchrank.scaling.joins import HOT_KEY_SETTING
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose accidental dependencies on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The tests run thousands of tiny jobs, so tune for start-up time.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session("matchrank-tests", settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession, test_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the sf0.001 tables plus the edge-case rows from :mod:`tests.made_up`, and return their directory."""
    rows_by_table = {
        name: pq.read_table(test_data / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_case_rows
        for name, edge_case_rows in made_up.EDGE_CASE_ROWS.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)


@pytest.fixture(scope="session")
def tables_without_games(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write a dataset with matchups and run requests, but no games, reports or league files."""
    rows_by_table = {
        name: made_up.EDGE_CASE_ROWS[name] for name in ("matchups", "run_requests")
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **rows_by_table)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: no broadcast joins, salted keys, and multiple shuffle partitions."""
    large_data_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        HOT_KEY_SETTING: "8",
    }
    with configured(spark, large_data_settings):
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
