"""Queries for sliding training windows and their model features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import decisions, sketches, windows
from ebbwatch.operators import window_features as features
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid
from ebbwatch.plans import refresh
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources.catalog import score_log, table_path, train_log
from ebbwatch.sources.scratch import new_scratch_path


def _load_log_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WindowGrid]:
    log = train_log(spark, data_dir)
    return log, WindowGrid.over(log)


def window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training log's complete windows: 20-day observation, 10-day label, 7-day stride."""
    return windows.describe_windows(*_load_log_and_grid(spark, data_dir))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to every window whose observation or label period contains it."""
    log, grid = _load_log_and_grid(spark, data_dir)
    return windows.assign_windows(log.select("event_id", "user_id", "ts"), grid)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 38 features per window and user active in its observation period."""
    return features.window_features(*_load_log_and_grid(spark, data_dir))


def window_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, listening time, latest tier and tenure per window and user."""
    log, grid = _load_log_and_grid(spark, data_dir)
    features_df = features.window_features(features.without_songs(log), grid)
    return features_df.select(*WINDOW_KEYS, *features.BASE_FEATURES)


def daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in each six-hour daypart and on weekends, per window and user."""
    return window_features(spark, data_dir).select(
        *WINDOW_KEYS, *features.DAYPART_FEATURES
    )


def page_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for each of the model's eight pages, per window and user."""
    return window_features(spark, data_dir).select(
        *WINDOW_KEYS, *features.PAGE_FEATURES
    )


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1/3/7/14-day sessions, songs, listening time and actions per window."""
    return window_features(spark, data_dir).select(
        *WINDOW_KEYS, *features.TRAILING_FEATURES
    )


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed ratios and the short-term drop in sessions, per window and user."""
    columns = [*WINDOW_KEYS, *features.RATIO_FEATURES, features.ACTIVITY_FLAG]
    return window_features(spark, data_dir).select(columns)


def approx_trailing_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine distinct-count features with bounded memory."""
    return sketches.approx_trailing_distincts(*_load_log_and_grid(spark, data_dir))


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user active in a window's label period by whether they cancelled during it."""
    return windows.window_labels(*_load_log_and_grid(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and features for users active in both the observation and label periods."""
    return features.training_set(*_load_log_and_grid(spark, data_dir))


def refresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted training table after merging all feed batches into the log."""
    log_path = table_path(data_dir, "train_log")
    feed_path = table_path(data_dir, "log_feed")
    out_dir = new_scratch_path(spark, "refreshed")
    return refresh.refresh_training_set(spark, log_path, feed_path, out_dir)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and cancellation rate of each window's training rows."""
    return features.class_balance(training_set(spark, data_dir))


def inactive_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate of users active in the label but not the observation period."""
    examples = features.training_set(
        *_load_log_and_grid(spark, data_dir), include_inactive=True
    )
    return decisions.inactive_cancellation_rate(examples)


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 38 features for every user in the scoring log as of the scoring time."""
    return features.scoring_frame(
        score_log(spark, data_dir), WindowGrid.ending_at(DEFAULT_SETTINGS.as_of)
    )
