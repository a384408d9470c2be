"""Exact and approximate profiling queries on the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import profile, sketches
from ebbwatch.plans.upkeep import refresh_distinct_counts
from ebbwatch.sources.catalog import train_log
from ebbwatch.sources.scratch import new_scratch_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profile.table_shape(train_log(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, role (categorical or continuous) and non-null count."""
    return profile.column_roles(train_log(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of missing and distinct values for each column."""
    return profile.distinct_counts(train_log(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute correlation between each pair of continuous columns."""
    log = train_log(spark, data_dir)
    return profile.correlation_matrix(log, profile.continuous_columns(log))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of each continuous column."""
    log = train_log(spark, data_dir)
    return profile.histograms(log, profile.continuous_columns(log))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for each continuous column."""
    log = train_log(spark, data_dir)
    return profile.numeric_profile(log, profile.continuous_columns(log))


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, cardinality, length statistics and mode of each string column."""
    log = train_log(spark, data_dir)
    return profile.text_profile(log, profile.text_columns(log))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile report's table of numeric or string statistics for every data column."""
    return profile.column_profile(train_log(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of duplicate events."""
    duplicates = profile.duplicate_rows(train_log(spark, data_dir))
    return duplicates.select(
        "first_event_id", "last_event_id", "user_id", "ts", "page", "copies"
    )


def page_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and category of each page, ranked by descending frequency."""
    return profile.page_frequencies(train_log(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, by date and overall, from persisted daily sketches."""
    return refresh_distinct_counts(
        train_log(spark, data_dir), new_scratch_path(spark, "sketches")
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each continuous column in a single pass with bounded memory."""
    log = train_log(spark, data_dir)
    return sketches.approx_quantiles(log, profile.continuous_columns(log))
