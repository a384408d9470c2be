"""Test lookback features against hand-computed values for a nine-row event log."""

import math
from datetime import date, datetime, timedelta

import pytest

from ebbwatch.operators import behaviour, cancellations, sequences
from ebbwatch.operators.lookback import Cohort
from ebbwatch.operators.panel import daily_panel
from ebbwatch.operators.window_features import window_features
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.settings import WindowSpec
from tests.made_up import CANCEL_PAGE, event, make_log_df

# User 1 cancels, user 2's session spans the log's last midnight, and user 3 goes inactive early.
SAMPLE_EVENTS = [
    (3, "01 00:00", 30, 0, "Help", "free", None, None),
    (1, "01 10:00", 10, 0, "NextSong", "free", "one", 200.0),
    (1, "02 09:00", 11, 0, "NextSong", "free", "one", 200.0),
    (1, "02 09:04", 11, 1, "NextSong", "free", "one", 100.0),
    (1, "02 09:06", 11, 2, "Thumbs Down", "free", None, None),
    (1, "12 09:00", 12, 0, CANCEL_PAGE, "paid", None, None),
    (1, "12 09:01", 12, 1, "Home", None, None, None),
    (2, "13 23:50", 20, 0, "NextSong", "paid", "two", 300.0),
    (2, "14 00:10", 20, 1, "Thumbs Up", "paid", None, None),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(
        spark,
        (
            event(
                user_id,
                f"2024-01-{day_and_time}",
                page,
                session_id=session_id,
                item_in_session=item,
                level=level,
                gender="M" if user_id == 1 else "F",
                registration=datetime(2023, 12, 31, 12),
                artist=title,
                song=title,
                length=length,
            )
            for user_id, day_and_time, session_id, item, page, level, title, length in SAMPLE_EVENTS
        ),
    )


@pytest.fixture(scope="module")
def cohort(log):
    return Cohort.of(log)


@pytest.fixture(scope="module")
def matrix(cohort):
    return collect_sorted_by_user(behaviour.user_feature_matrix(cohort))


def collect_sorted_by_user(df, *sort_columns):
    return df.orderBy("user_id", *sort_columns).toArrow().to_pydict()


def test_lookback_has_inclusive_start_and_no_upper_bound(cohort):
    assert collect_sorted_by_user(cohort.lookback, "ts")["days_before_anchor"] == [
        10,
        9,
        9,
        0,
        -1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("feature", "expected"),
    {
        "cancelled": [1, 0, 0],
        "num_sessions": [2, 1, 0],
        "total_songs_played": [2, 1, 0],
        "days_active": [2, 2, 0],
        "avg_songs_per_session": [2, 1, 0],
        "avg_time_between_sessions_seconds": [864_000, None, None],
        "thumbs_down_to_up_ratio": [math.inf, 0, 0],
        "level": [None, "paid", None],
        "is_male": [1, 0, 0],
        "days_since_registration": [11, 13, None],
        "avg_song_length": [150, 300, 0],
        "song_repeat_ratio": [0.5, 0, 0],
        "top_artist_concentration": [1, 1, 0],
        "avg_session_duration_seconds": [210, 1200, 0],
        "max_session_duration_seconds": [360, 1200, 0],
        "total_session_time_seconds": [420, 1200, 0],
        "avg_item_in_session": [0.75, 0.5, 0],
        "events_per_minute": [5 / 7, 0.1, 0],
        "songs_per_day_trend": [-2, -1, 0],
        "events_per_day_trend": [-1, 0, 0],
        "songs_volatility": [1, 0.5, 0],
        "events_volatility": [0.5, 0, 0],
    }.items(),
)
def test_feature_values(matrix, feature, expected):
    assert matrix[feature] == pytest.approx(expected)


def test_matrix_has_47_features(matrix):
    assert len(matrix.keys() - {"user_id", "cancelled"}) == 47


def test_summary_averages_over_all_sessions(cohort):
    summary = collect_sorted_by_user(behaviour.user_features(cohort, behaviour.SUMMARY))
    assert summary["avg_songs_per_session"] == [1, 1, 0]


def test_daily_panel_splits_sessions_at_midnight(cohort):
    panel = collect_sorted_by_user(daily_panel(cohort), "date")
    assert panel["date"] == [date(2024, 1, day) for day in (2, 12, 13, 14)]
    assert panel["day_before_anchor"] == [10, 0, 0, 0]
    assert panel["avg_session_duration_day"] == [360, 60, 0, 0]


def test_sampled_cohort_preserves_anchors_from_full_log(log, cohort):
    sample_df = cancellations.cohort_sample(log, cancelled=1, retained=1)
    features = collect_sorted_by_user(
        behaviour.user_features(cohort.only(sample_df), behaviour.ACTIVITY)
    )
    assert (features["user_id"], features["days_active"]) == ([1, 3], [2, 0])


def test_mask_flags_only_days_with_listening(log):
    filled_df = sequences.fill_missing_days(sequences.tenure_day_features(log))
    daily_features = collect_sorted_by_user(filled_df, "days_since_registration")
    assert daily_features["days_since_registration"] == [*range(12), 13, 0]
    assert daily_features["mask"] == [1, 1, *[0] * 10, 1, 0]
    assert daily_features["is_filled"] == [0, 0, *[1] * 9, 0, 0, 0]


def test_sequences_end_on_last_active_day_and_are_left_padded(log):
    user_sequences = collect_sorted_by_user(sequences.padded_sequences(log, steps=11))[
        "steps"
    ]
    lengths = [
        [step["total_length"] for step in sequence] for sequence in user_sequences
    ]
    assert lengths == [[300, *[0] * 10], [*[0] * 10, 300], [0] * 11]


def test_window_features_ignore_null_level(log):
    grid = WindowGrid.ending_at(datetime(2024, 1, 15), WindowSpec(observe_days=14))
    features = collect_sorted_by_user(window_features(log, grid))
    assert features["total_sessions"] == [3, 1, 1]
    assert features["total_length"] == [500, 300, 0]
    assert features["level"] == [1, 1, 0]
    assert features["days_since_reg"] == [14.5] * 3
    assert features["weekend_ratio"] == [0, 1, 0]


def test_first_last_change_requires_ten_active_days(spark):
    start_date = datetime(2024, 1, 1)
    events = [
        event(user_id, start_date + timedelta(days=day))
        for user_id, days in ((9, range(1, 10)), (10, range(10)))
        for day in days
        for _ in range(day + 1)
    ]
    change_df = behaviour.user_features(
        Cohort.of(make_log_df(spark, events)), behaviour.FIRST_LAST_CHANGE
    )
    assert collect_sorted_by_user(change_df)["songs_change_first_last"] == [None, 5]
