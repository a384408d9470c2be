"""Catalog of the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.logs import read_log, read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its stored schema."""
    return read_parquet(spark, table_path(data_dir, name))


def train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log used for analysis and model training."""
    return read_log(spark, table_path(data_dir, "train_log"))


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log of the users to be scored."""
    return read_log(spark, table_path(data_dir, "score_log"))
