"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ebbwatch.session import build_session
from tests.large_paths import large_input_paths
from tests.made_up import write_dirty_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST transitions, which must not affect any result."""
    config = {
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session(cores=8, config=config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run the test with many shards and salted joins, regardless of input size."""
    with large_input_paths(spark):
        yield


@pytest.fixture
def shuffled_writes(monkeypatch: pytest.MonkeyPatch) -> dict[str, list[bool]]:
    """Record whether each Parquet write's plan contains a shuffle, keyed by output path."""
    original_parquet = DataFrameWriter.parquet
    writes = {}

    def parquet_spy(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        writes.setdefault(path, []).append("Exchange hashpartitioning" in plan)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writes


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables with nulls, ties, duplicates and boundary values."""
    return str(write_dirty_tables(tmp_path_factory.mktemp("odd")))
