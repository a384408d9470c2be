"""Queries on user behaviour in the training log over a ten-day lookback window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import behaviour, lookback, panel, sessions
from ebbwatch.operators.behaviour import user_features
from ebbwatch.sources.catalog import train_log


def _load_cohort(spark: SparkSession, data_dir: str) -> lookback.Cohort:
    return lookback.Cohort.of(train_log(spark, data_dir))


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessions, plays and active days between cancelled and retained users."""
    return behaviour.cohort_overview(_load_cohort(spark, data_dir))


def user_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's anchor time: their first cancellation, or else the end of the log."""
    return lookback.user_anchors(train_log(spark, data_dir))


def anchored_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events starting ten days before their anchor time."""
    return lookback.anchored_lookback(train_log(spark, data_dir))


def activity_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine activity counts per user and day offset from the anchor time."""
    return behaviour.activity_by_offset(_load_cohort(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's start, end, plays and depth from events in the lookback window."""
    return sessions.session_rollup(anchored_lookback(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each user's consecutive session starts in the lookback window."""
    return sessions.session_gaps(session_rollup(spark, data_dir))


def active_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, sessions and actions per user and active date, with a zero-based day index."""
    return behaviour.active_day_index(_load_cohort(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five summary activity metrics per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.SUMMARY)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven listening volume and frequency features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.ACTIVITY)


def page_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fifteen page visit features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.PAGE_VISITS)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five tier, gender and tenure features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.DEMOGRAPHICS)


def diversity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five listening diversity features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.DIVERSITY)


def session_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six session length and depth features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.SESSION_QUALITY)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine daily activity trend features per user."""
    return user_features(_load_cohort(spark, data_dir), behaviour.TRENDS)


def first_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's last five active days with their first five."""
    return user_features(_load_cohort(spark, data_dir), behaviour.FIRST_LAST_CHANGE)


def user_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and all 47 features for each user."""
    return behaviour.user_feature_matrix(_load_cohort(spark, data_dir).materialized())


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eighteen metrics per user and active calendar date."""
    return panel.daily_panel(_load_cohort(spark, data_dir).materialized())


def cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average nine daily metrics by days before the anchor, for cancelled and retained users."""
    return panel.cohort_curves(daily_panel(spark, data_dir))


def cohort_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each metric curve for cancelled users."""
    return panel.cohort_trend_lines(cohort_curves(spark, data_dir))
