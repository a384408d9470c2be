"""Queries that read, filter, sort and ingest event logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.pages import PAGES
from ebbwatch.functions.times import elapsed_days, on_weekend
from ebbwatch.operators import events
from ebbwatch.operators.reshape import union_with_source
from ebbwatch.plans import feeds, upkeep
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources.catalog import read_table, score_log, table_path, train_log
from ebbwatch.sources.feed import get_accepted_rows, read_feed
from ebbwatch.sources.scratch import new_scratch_path


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated, typed training log, with NaN lengths replaced by null."""
    return train_log(spark, data_dir)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest events in the training log."""
    return events.preview(train_log(spark, data_dir))


def registered_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training events for users registered by the signup cutoff, so they have a history."""
    return events.filter_registered_by(
        train_log(spark, data_dir), DEFAULT_SETTINGS.sequences.signup_cutoff
    )


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each training event as play, cancellation, good, bad, help or other."""
    categorized_df = events.with_page_category(train_log(spark, data_dir))
    return categorized_df.select("event_id", "user_id", "page", "category")


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring events in the 20 days before the as-of time.

    Adds calendar columns, event age and account age.
    """
    end = DEFAULT_SETTINGS.as_of
    start = end - timedelta(days=DEFAULT_SETTINGS.windows.observe_days)
    events_df = score_log(spark, data_dir).select(
        "event_id", "user_id", "ts", "page", "registration"
    )
    return events.with_calendar(
        events.filter_time_range(events_df, start, end), end
    ).drop("registration")


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event history of each user on the watch list, numbered chronologically."""
    return events.get_user_histories(
        train_log(spark, data_dir), read_table(spark, data_dir, "watch_list")
    )


def min_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least four active days, measured as offsets from the as-of time."""
    day_offset = elapsed_days("ts", DEFAULT_SETTINGS.as_of)
    min_days = DEFAULT_SETTINGS.sequences.min_active_days
    return events.min_active_days(train_log(spark, data_dir), day_offset, min_days)


def first_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last non-null tier, gender and signup time to detect changes."""
    columns = ["level", "gender", "registration"]
    return events.first_last_value(train_log(spark, data_dir), ["user_id"], columns)


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, weekend plays, ads and errors per user and subscription tier."""
    conditions = {
        "plays": PAGES.matches("play"),
        "weekend_plays": PAGES.matches("play") & on_weekend("ts"),
        "ads": PAGES.matches("roll_advert"),
        "errors": PAGES.matches("error"),
    }
    return events.conditional_counts(
        train_log(spark, data_dir), ["user_id", "level"], conditions
    )


def page_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's bad, good and help page views, likes and events across the full log."""
    actions_by_column = {
        "bad_pages_count": PAGES.bad_actions,
        "good_pages_count": PAGES.good_actions,
        "help_pages_count": PAGES.help_actions,
        "num_likes": ["thumbs_up"],
    }
    return events.page_list_counts(
        train_log(spark, data_dir), ["user_id"], actions_by_column
    )


def stack_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training log, scoring log and valid feed rows by column name."""
    sources = {
        "train_log": train_log(spark, data_dir),
        "score_log": score_log(spark, data_dir),
        "log_feed": get_accepted_rows(
            read_feed(spark, table_path(data_dir, "log_feed"))
        ),
    }
    return union_with_source(sources)


def time_ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training log sorted by time and partitioned by date, then read it back."""
    return upkeep.write_time_ordered(
        train_log(spark, data_dir), new_scratch_path(spark, "ordered")
    )


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event and quarantine tables; return all parsed feed rows with validation status."""
    out_dir = new_scratch_path(spark, "normalized")
    return feeds.normalize_feed(spark, table_path(data_dir, "log_feed"), out_dir)


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed batches into a stored copy of the training log and return the result."""
    log_path = table_path(data_dir, "train_log")
    feed_path = table_path(data_dir, "log_feed")
    return feeds.merge_feed_into_log(
        spark, log_path, feed_path, new_scratch_path(spark, "merged")
    )
