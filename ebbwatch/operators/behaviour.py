"""Per-user behavioural features over the lookback window: 47 features in six groups.

A *rollup* aggregates a cohort to one row per user via an intermediate grain (sessions, dates,
titles), which distributes a skewed user's events across tasks. A *feature group* declares the
rollups it needs and the expressions on their columns, so groups computed together share rollups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    regr_slope,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from ebbwatch.functions.aggregates import event_order_key, last_value
from ebbwatch.functions.numbers import (
    encode_values,
    null_to_zero,
    ratio_or_infinity,
    ratio_or_zero,
    round_half_even,
)
from ebbwatch.functions.pages import PAGES, Pages
from ebbwatch.functions.times import date_of, elapsed_days, elapsed_seconds
from ebbwatch.operators.events import filter_identified_events
from ebbwatch.operators.lookback import Cohort
from ebbwatch.operators.ranking import unbounded_frame
from ebbwatch.operators.reshape import named
from ebbwatch.operators.sessions import session_rollup

# Actions that become count features, and actions that become binary flags.
COUNTED_ACTIONS = (
    "thumbs_up",
    "thumbs_down",
    "add_friend",
    "add_to_playlist",
    "roll_advert",
    "error",
    "help",
)
VISITED_ACTIONS = ("submit_downgrade", "settings", "save_settings", "about")

DAILY_MEASURES = ("songs", "sessions", "events")
# Number of active days at each end of the lookback window compared by the change features.
EDGE_DAYS = 5

CATEGORICAL_FEATURES = (
    "level",
    "gender",
    "is_paid",
    "is_male",
    *(f"visited_{action}" for action in VISITED_ACTIONS),
)


def activity_by_offset(cohort: Cohort) -> DataFrame:
    """Compute nine activity counts per user and ``days_before_anchor`` offset."""
    pages = cohort.pages
    return cohort.lookback.groupBy("user_id", "cancelled", "days_before_anchor").agg(
        count("page").alias("total_events"),
        pages.count("play").alias("songs_played"),
        pages.count("thumbs_up").alias("likes"),
        pages.count("thumbs_down").alias("dislikes"),
        pages.count("error").alias("errors"),
        pages.count("roll_advert").alias("ads"),
        pages.count(*pages.help_actions).alias("help_about"),
        pages.count(*pages.good_actions).alias("good_events"),
        pages.count(*pages.bad_actions).alias("bad_events"),
    )


def active_day_index(cohort: Cohort) -> DataFrame:
    """Count plays, sessions and events per user and active date, indexing the dates from 0.

    The window runs after aggregation, so it processes one row per date regardless of event volume.
    """
    date_window = Window.partitionBy("user_id").orderBy("date")
    return (
        cohort.lookback.groupBy("user_id", date_of("ts").alias("date"))
        .agg(
            cohort.pages.count("play").alias("songs"),
            count_distinct("session_id").alias("sessions"),
            count("page").alias("events"),
        )
        .withColumns(
            {
                "day_index": row_number().over(date_window) - 1,
                "days_active": count("*").over(unbounded_frame(date_window)),
            }
        )
    )


def user_attributes(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return each user's latest non-null level and gender, and thumbs ratio over the full log."""
    thumbs_ratio = ratio_or_infinity(
        pages.count("thumbs_down"), pages.count("thumbs_up")
    )
    return (
        filter_identified_events(log)
        .groupBy("user_id")
        .agg(
            thumbs_ratio.alias("thumbs_ratio"),
            last_value("level").alias("level"),
            last_value("gender").alias("gender"),
        )
    )


def _page_rollup(cohort: Cohort) -> DataFrame:
    pages = cohort.pages
    return cohort.lookback.groupBy("user_id").agg(
        count("*").alias("events"),
        pages.count("play").alias("plays"),
        avg(when(pages.matches("play"), col("length"))).alias("mean_play_length"),
        *(pages.count(action).alias(f"count_{action}") for action in COUNTED_ACTIONS),
        *(
            pages.visited(action).alias(f"visited_{action}")
            for action in VISITED_ACTIONS
        ),
        pages.count(*pages.bad_actions).alias("total_bad_pages"),
        pages.count(*pages.good_actions).alias("total_good_pages"),
        pages.count(*pages.help_actions).alias("total_help_pages"),
    )


def _session_rollup(cohort: Cohort) -> DataFrame:
    play_count = col("songs_played")
    session_count = count("*")
    # The gaps between consecutive session starts sum to the span from the first to the last.
    span_seconds = elapsed_seconds(F.min("session_start"), F.max("session_start"))
    return (
        session_rollup(cohort.lookback, cohort.pages)
        .groupBy("user_id")
        .agg(
            session_count.alias("num_sessions"),
            avg(play_count).alias("plays_per_session"),
            avg(when(play_count > 0, play_count)).alias("plays_per_playing_session"),
            try_divide(span_seconds, session_count - 1).alias("mean_gap"),
            avg("duration_seconds").alias("avg_session_duration_seconds"),
            F.max("duration_seconds").alias("max_session_duration_seconds"),
            F.sum("duration_seconds").alias("total_session_time_seconds"),
            avg("avg_item").alias("avg_item_in_session"),
            F.max("max_item").alias("max_item_in_session"),
        )
    )


def _date_rollup(cohort: Cohort) -> DataFrame:
    day_index = col("day_index")
    is_early = day_index < EDGE_DAYS
    is_late = day_index >= col("days_active") - EDGE_DAYS
    agg_exprs = {"days_active": count("*")}
    for measure in DAILY_MEASURES:
        value = col(measure)
        change = avg(when(is_late, value)) - avg(when(is_early, value))
        agg_exprs[f"{measure}_per_day_trend"] = regr_slope(value, day_index)
        agg_exprs[f"{measure}_change_first_last"] = when(
            count("*") >= 2 * EDGE_DAYS, change
        )
        agg_exprs[f"{measure}_volatility"] = stddev_pop(value)
    return active_day_index(cohort).groupBy("user_id").agg(*named(agg_exprs))


def _title_rollup(cohort: Cohort) -> DataFrame:
    plays_df = cohort.lookback.filter(cohort.pages.matches("play"))
    grouping_sets = [["user_id", "artist"], ["user_id", "song"]]
    return (
        plays_df.groupingSets(grouping_sets, "user_id", "artist", "song")
        .count()
        .groupBy("user_id")
        .agg(
            count("artist").alias("unique_artists"),
            count("song").alias("unique_songs"),
            F.max(when(col("artist").isNotNull(), col("count"))).alias(
                "top_artist_plays"
            ),
        )
    )


def _user_base(cohort: Cohort) -> DataFrame:
    """Return each user's label and attributes from their first and last events, even if null."""
    user_states_df = cohort.history.groupBy(
        "user_id", "level", "gender", "registration"
    ).agg(
        cohort.pages.visited("cancellation").alias("cancelled"),
        F.min(event_order_key()).alias("first_at"),
        F.max(event_order_key()).alias("last_at"),
        F.max("ts").alias("last_ts"),
    )
    return user_states_df.groupBy("user_id").agg(
        F.max("cancelled").alias("cancelled"),
        max_by("level", "last_at").alias("last_level"),
        min_by("gender", "first_at").alias("first_gender"),
        elapsed_days(min_by("registration", "first_at"), F.max("last_ts")).alias(
            "tenure_days"
        ),
    )


def _zero_filled(*names: str) -> dict[str, Column]:
    return {name: null_to_zero(name) for name in names}


def _volume_features() -> dict[str, Column]:
    return {
        "num_sessions": null_to_zero("num_sessions"),
        "total_songs_played": null_to_zero("plays"),
        "days_active": null_to_zero("days_active"),
    }


def _summary_features() -> dict[str, Column]:
    return {
        **_volume_features(),
        "avg_songs_per_session": round_half_even(null_to_zero("plays_per_session"), 2),
        "avg_time_between_sessions_seconds": round_half_even(col("mean_gap"), 2),
    }


def _activity_features() -> dict[str, Column]:
    songs_per_session = when(col("num_sessions") > 0, col("plays_per_playing_session"))
    return {
        **_volume_features(),
        "avg_songs_per_session": songs_per_session.otherwise(0),
        "avg_time_between_sessions_seconds": col("mean_gap"),
        "songs_per_day": ratio_or_zero("plays", "days_active"),
        "sessions_per_day": ratio_or_zero("num_sessions", "days_active"),
    }


def _page_visit_features() -> dict[str, Column]:
    ratio = ratio_or_infinity(
        null_to_zero("count_thumbs_down"), null_to_zero("count_thumbs_up")
    )
    return {
        **_zero_filled(*(f"count_{action}" for action in COUNTED_ACTIONS)),
        "thumbs_down_to_up_ratio": ratio,
        **_zero_filled(*(f"visited_{action}" for action in VISITED_ACTIONS)),
        **_zero_filled("total_bad_pages", "total_good_pages", "total_help_pages"),
    }


def _demographic_features() -> dict[str, Column]:
    is_active = col("events") > 0
    level = when(is_active, col("last_level"))
    gender = when(is_active, col("first_gender"))
    return {
        "level": level,
        "gender": gender,
        "days_since_registration": when(is_active, col("tenure_days")),
        "is_paid": encode_values(level, {"paid": 1}, default=0),
        "is_male": encode_values(gender, {"M": 1}, default=0),
    }


def _diversity_features() -> dict[str, Column]:
    return {
        **_zero_filled("unique_artists", "unique_songs"),
        "avg_song_length": when(col("plays") > 0, col("mean_play_length")).otherwise(0),
        "top_artist_concentration": ratio_or_zero("top_artist_plays", "plays"),
        "song_repeat_ratio": null_to_zero(1 - try_divide("unique_songs", "plays")),
    }


def _session_quality_features() -> dict[str, Column]:
    return {
        **_zero_filled(
            "avg_session_duration_seconds",
            "max_session_duration_seconds",
            "total_session_time_seconds",
            "avg_item_in_session",
            "max_item_in_session",
        ),
        "events_per_minute": ratio_or_zero(
            "events", col("total_session_time_seconds") / 60
        ),
    }


def _change_features() -> dict[str, Column]:
    names = [f"{measure}_change_first_last" for measure in DAILY_MEASURES]
    return {name: col(name) for name in names}


def _trend_features() -> dict[str, Column]:
    return {
        **_zero_filled(*(f"{measure}_per_day_trend" for measure in DAILY_MEASURES)),
        **_change_features(),
        **_zero_filled(*(f"{measure}_volatility" for measure in DAILY_MEASURES)),
    }


@dataclass(frozen=True)
class FeatureGroup:
    """A set of named feature expressions and the rollups they depend on."""

    formulas: Callable[[], dict[str, Column]]
    rollups: tuple[Callable[[Cohort], DataFrame], ...]


# Volume and frequency. Songs per session counts only sessions with at least one play.
ACTIVITY = FeatureGroup(
    _activity_features, (_page_rollup, _session_rollup, _date_rollup)
)
# Page counts and flags. The thumbs ratio is infinite for a user with only thumbs-down votes.
PAGE_VISITS = FeatureGroup(_page_visit_features, (_page_rollup,))
# Level, gender and tenure from the full history; null if the user has no lookback events.
DEMOGRAPHICS = FeatureGroup(_demographic_features, (_page_rollup,))
# Diversity and repetition of the songs and artists played.
DIVERSITY = FeatureGroup(_diversity_features, (_page_rollup, _title_rollup))
# Session duration, depth and event rate, using only events inside the lookback window.
SESSION_QUALITY = FeatureGroup(
    _session_quality_features, (_page_rollup, _session_rollup)
)
# Slope, first-to-last change and population standard deviation, over active dates only.
TRENDS = FeatureGroup(_trend_features, (_date_rollup,))
ALL_FEATURE_GROUPS = (
    ACTIVITY,
    PAGE_VISITS,
    DEMOGRAPHICS,
    DIVERSITY,
    SESSION_QUALITY,
    TRENDS,
)

# Summary with means rounded to two decimal places. Songs per session counts all sessions here.
SUMMARY = FeatureGroup(_summary_features, ACTIVITY.rollups)
# First-to-last change only; null if the first and last periods would overlap.
FIRST_LAST_CHANGE = FeatureGroup(_change_features, TRENDS.rollups)


def user_features(cohort: Cohort, *families: FeatureGroup) -> DataFrame:
    """Return the label and given feature groups for every user, even with no lookback events."""
    users_df = _user_base(cohort)
    for rollup in dict.fromkeys(
        rollup for group in families for rollup in group.rollups
    ):
        users_df = users_df.join(rollup(cohort), "user_id", "left")
    feature_cols = [column for group in families for column in named(group.formulas())]
    return users_df.select("user_id", "cancelled", *feature_cols)


def user_feature_matrix(cohort: Cohort) -> DataFrame:
    """Compute all 47 features for every user."""
    return user_features(cohort, *ALL_FEATURE_GROUPS)


def cohort_overview(cohort: Cohort) -> DataFrame:
    """Summarize lookback activity, with one row each for cancelled and retained users."""
    return (
        user_features(cohort, SUMMARY)
        .groupBy("cancelled")
        .agg(
            count("*").alias("users"),
            F.sum("num_sessions").alias("sessions"),
            F.sum("total_songs_played").alias("plays"),
            F.sum("days_active").alias("active_days"),
            count_if(col("days_active") == 0).alias("silent_users"),
        )
    )
