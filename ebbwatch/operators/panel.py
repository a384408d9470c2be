"""Daily user activity in the lookback window, and average trends for churned and retained users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    regr_intercept,
    regr_slope,
    when,
)

from ebbwatch.functions.numbers import null_to_zero, ratio_or_zero
from ebbwatch.functions.times import date_of
from ebbwatch.operators.behaviour import COUNTED_ACTIONS
from ebbwatch.operators.lookback import Cohort
from ebbwatch.operators.sessions import session_rollup

# Panel metrics tracked over time in the cohort curves.
CURVE_METRICS = (
    "daily_sessions",
    "daily_songs_played",
    "daily_events",
    "daily_thumbs_up",
    "daily_thumbs_down",
    "daily_bad_pages",
    "avg_session_duration_day",
    "avg_songs_per_session_day",
    "daily_unique_artists",
)


def daily_panel(cohort: Cohort) -> DataFrame:
    """Compute 18 metrics per user and active calendar date. Sessions are split at midnight.

    ``day_before_anchor`` is the number of days from the date's earliest event to the user's anchor.
    """
    key_cols = ["user_id", "date"]
    pages = cohort.pages
    events_df = cohort.lookback.withColumn("date", date_of("ts"))
    is_play = pages.matches("play")
    avg_song_length = when(pages.count("play") > 0, avg(when(is_play, col("length"))))
    thumbs_ratio = ratio_or_zero(pages.count("thumbs_down"), pages.count("thumbs_up"))
    event_stats_df = events_df.groupBy(key_cols).agg(
        F.max("days_before_anchor").alias("day_before_anchor"),
        F.max("cancelled").alias("cancelled"),
        F.max("cancelled").alias("is_leaver"),
        pages.count("play").alias("daily_songs_played"),
        count("*").alias("daily_events"),
        *(pages.count(action).alias(f"daily_{action}") for action in COUNTED_ACTIONS),
        thumbs_ratio.alias("daily_thumbs_ratio"),
        pages.count(*pages.bad_actions).alias("daily_bad_pages"),
        pages.count(*pages.good_actions).alias("daily_good_pages"),
        avg_song_length.otherwise(0).alias("daily_avg_song_length"),
    )
    session_stats_df = (
        session_rollup(events_df, pages, [*key_cols, "session_id"])
        .groupBy(key_cols)
        .agg(
            count("*").alias("daily_sessions"),
            avg("duration_seconds").alias("avg_session_duration_day"),
            avg("songs_played").alias("avg_songs_per_session_day"),
        )
    )
    distinct_counts_df = (
        events_df.filter(is_play)
        .groupBy(key_cols)
        .agg(
            count_distinct("artist").alias("daily_unique_artists"),
            count_distinct("song").alias("daily_unique_songs"),
        )
    )
    nullable_cols = (
        session_stats_df.drop(*key_cols).columns
        + distinct_counts_df.drop(*key_cols).columns
    )
    panel_df = event_stats_df.join(session_stats_df, key_cols, "left").join(
        distinct_counts_df, key_cols, "left"
    )
    return panel_df.withColumns({name: null_to_zero(name) for name in nullable_cols})


def cohort_curves(
    panel: DataFrame, min_days: int = 5, metrics: Sequence[str] = CURVE_METRICS
) -> DataFrame:
    """Compute the mean of each metric per class and day before the anchor.

    Only users with at least ``min_days`` panel rows are included. Inactive days are skipped rather
    than counted as zero.
    """
    active_days = count("*").over(Window.partitionBy("user_id"))
    return (
        panel.withColumn("days", active_days)
        .filter(col("days") >= min_days)
        .groupBy("cancelled", "day_before_anchor")
        .agg(
            count("*").alias("user_days"), *(avg(name).alias(name) for name in metrics)
        )
    )


def cohort_trend_lines(
    curves: DataFrame, metrics: Sequence[str] = CURVE_METRICS
) -> DataFrame:
    """Fit a least-squares line to each churned-user curve that has at least two points."""
    day = col("day_before_anchor")
    metric_window = Window.partitionBy("metric")
    return (
        curves.filter(col("cancelled") == 1)
        .unpivot("day_before_anchor", list(metrics), "metric", "mean_value")
        .select(
            "metric",
            day,
            "mean_value",
            regr_slope("mean_value", day).over(metric_window).alias("slope"),
            regr_intercept("mean_value", day).over(metric_window).alias("intercept"),
        )
        .filter(col("slope").isNotNull())
        .withColumn("fitted_value", col("intercept") + col("slope") * day)
    )
