"""Cancellation audits and queries on cancelled and retained users in the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cancellations
from ebbwatch.sources.catalog import train_log


def cancellation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cancellation events."""
    return cancellations.cancellation_events(train_log(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs."""
    return cancellations.distinct_users(train_log(spark, data_dir))


def ever_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user 1 if they cancelled at any point in the log, otherwise 0."""
    return cancellations.label_cancelled_users(train_log(spark, data_dir))


def retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who never cancelled."""
    return cancellations.retained_users(train_log(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of users who cancelled."""
    return cancellations.cancellation_rate(train_log(spark, data_dir))


def repeat_cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any user cancelled more than once."""
    return cancellations.repeat_cancellation_audit(train_log(spark, data_dir))


def leaver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for users who cancelled at any point."""
    return cancellations.cancelled_user_events(train_log(spark, data_dir))


def post_cancellation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events after each user's first cancellation, with a count of prior cancellations."""
    return cancellations.post_cancellation_events(train_log(spark, data_dir))


def post_cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any user was active after cancelling."""
    return cancellations.post_cancellation_audit(train_log(spark, data_dir))


def cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 users to cancel and the first 100 retained users seen in the log."""
    return cancellations.cohort_sample(
        train_log(spark, data_dir), cancelled=100, retained=100
    )
