"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from jointstats.runtime import create_local_dataframe
from jointstats.session import build_session
from tests import tables
from tests.comparison import recording_writer

# The suite runs thousands of short queries, which are faster without the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session", autouse=True)
def sample_secrets() -> Iterator[None]:
    with mock.patch.dict(os.environ, tables.SAMPLE_SECRETS):
        yield


@pytest.fixture
def no_secrets(monkeypatch) -> None:
    """Unset the secret environment variables so jobs only see explicitly passed secrets."""
    for env_var in tables.SAMPLE_SECRETS:
        monkeypatch.delenv(env_var)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "jointstats tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with mock.patch.object(type(session.range(0)), "write", property(recording_writer)):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory for small DataFrames: `frame("a int, b string", (1, "x"), (2, None))`."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with added nulls, duplicates, hot keys and edge cases."""
    return tables.write_dirty_tables(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def make_tables(small_dir, tmp_path) -> Callable[..., str]:
    """Return a function that writes source tables: `make_tables(merchant_users=[{"id": 1}])`.

    Omitted tables are empty and omitted columns null. Later calls add a file to each named table.
    """
    return lambda **rows_by_table: tables.append_rows(
        small_dir, tmp_path / "tables", rows_by_table
    )
