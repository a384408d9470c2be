"""Test operators against hand-computed results on small inputs, independent of the reference SQL."""

import math
from datetime import datetime, timedelta

import pytest

from ebbwatch.operators import (
    cancellations,
    contrasts,
    metrics,
    panel,
    profile,
    sequences,
)
from ebbwatch.operators import window_features as features
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.sources.frames import create_local_dataframe
from tests.made_up import AS_OF, CANCEL_PAGE, ONE_MICROSECOND, event, make_log_df


def table(spark, schema, *rows):
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def assert_rows(df, columns, *expected):
    rows = sorted(df.select(columns.split()).collect())
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def make_scores_df(spark, *rows):
    return table(spark, "cancelled int, score double", *rows)


def test_pr_curve_has_one_point_per_distinct_valid_score(spark):
    scores_df = make_scores_df(
        spark, (1, 0.9), (0, 0.6), (1, 0.6), (0, 0.2), (None, 0.5), (1, math.nan)
    )
    assert_rows(
        metrics.pr_curve(scores_df),
        "threshold flagged true_positives precision_value recall_value",
        (0.2, 4, 2, 1 / 2, 1),
        (0.6, 3, 2, 2 / 3, 1),
        (0.9, 1, 1, 1, 1 / 2),
    )


def test_choose_threshold_breaks_ties_by_lowest_threshold(spark):
    # Precision is 2/3 at both 0.7 and 0.4. It is 1 at 0.9, but recall there is below min_recall.
    labels = [1, 0, 1, 0, 1, 1, 0]
    scores_df = make_scores_df(spark, *zip(labels, [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]))
    threshold_df = metrics.choose_threshold(scores_df, min_recall=0.5).filter(
        "criterion = 'recall_floor'"
    )
    assert_rows(threshold_df, "threshold precision_value recall_value", (0.4, 2 / 3, 1))
    # F1 is 2/3 at both 0.9 and 0.1.
    scores_df = make_scores_df(spark, (1, 0.9), (0, 0.5), (0, 0.4), (1, 0.1))
    threshold_df = metrics.choose_threshold(scores_df).filter("criterion = 'best_f1'")
    assert_rows(threshold_df, "threshold f1", (0.1, 2 / 3))


def test_loss_weights_positives_and_score_of_one_half_predicts_negative(spark):
    scores_df = make_scores_df(spark, (1, 0.5), (0, 0.5), (0, 0.75), (0, 0.0))
    expected_loss = (3 * math.log(2) + math.log(2) + math.log(4) + 0) / 4
    result_df = metrics.validation_metrics(scores_df)
    assert_rows(
        result_df, "positive_weight weighted_loss accuracy", (3, expected_loss, 0.5)
    )


def test_scaler_uses_statistics_from_padded_training_steps(spark):
    def make_sequences_df(length):
        log_df = make_log_df(
            spark, [event(1, AS_OF, registration=AS_OF, session_id=1, length=length)]
        )
        return sequences.padded_sequences(log_df, steps=2)

    # Training steps of 0 and 10 seconds have mean 5 and standard deviation 5.
    scaled_df = sequences.SequenceScaler.fit(make_sequences_df(10.0)).transform(
        make_sequences_df(20.0)
    )
    exploded_df = sequences.explode_sequences(scaled_df)
    assert_rows(
        exploded_df,
        "step scaled_length scaled_sessions mask",
        (0, -1, -1, 0),
        (1, 3, 1, 1),
    )


def test_trailing_window_includes_start_and_excludes_scoring_time(spark):
    def make_play(offset, session_id, song):
        return event(1, AS_OF - offset, session_id=session_id, song=song, length=10.0)

    day = timedelta(days=1)
    plays = [
        make_play(0 * day, 9, "late"),
        make_play(day, 1, "a"),
        make_play(day + ONE_MICROSECOND, 2, "a"),
    ]
    plays += [
        make_play(7 * day, 2, "b"),
        make_play(14 * day, None, None),
        make_play(14 * day + ONE_MICROSECOND, 3, "c"),
    ]
    row = features.window_features(
        make_log_df(spark, plays), WindowGrid.ending_at(AS_OF)
    ).first()
    actual = [row[name] for name in features.TRAILING_FEATURES]
    assert actual == [1, 1, 10, 1] + [2, 1, 20, 2] + [2, 2, 30, 3] + [2, 2, 40, 4]
    assert row.total_sessions == 3


def test_counts_dayparts_weekends_and_exact_page_matches(spark):
    # The 16th is a Friday.
    visits = {
        "2018-11-16 05:59:59": "Error",
        "2018-11-16 06:00": "Error",
        "2018-11-16 23:59:59": "error",
        "2018-11-17 00:00": "Downgrade",
        "2018-11-18 12:00": "Submit Upgrade",
        "2018-11-18 18:00": None,
        "2018-11-19 00:00": "Thumbs Up",
    }
    log_df = make_log_df(spark, (event(1, ts, page) for ts, page in visits.items()))
    row = features.window_features(log_df, WindowGrid.ending_at(AS_OF)).first()
    assert [row[name] for name in features.DAYPART_FEATURES] == [1, 1, 2, 3, 3]
    assert [row[name] for name in features.PAGE_FEATURES] == [0, 1, 2, 0, 0, 0, 1, 0]


def test_class_balance_weight_is_null_without_positives(spark):
    labels_df = table(
        spark, "window_id bigint, cancelled int", (0, 1), (0, 0), (0, 0), (0, 0), (1, 0)
    )
    assert_rows(
        features.class_balance(labels_df),
        "*",
        (0, 1, 3, 0.25, 3, 0.2),
        (1, 0, 1, 0, None, 0.2),
    )


def test_text_profile_uses_code_points_for_length_and_tie_breaking(spark):
    songs_df = table(
        spark, "song string", *[(s,) for s in ("b", "b", "B", "B", "", "🎵🎵", None)]
    )
    assert_rows(
        profile.text_profile(songs_df, ["song"]),
        "*",
        ("song", 1, 1, 4, 2, 0, 2, 1, "B", 2),
    )


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_rows_compares_all_columns_and_treats_nan_as_null(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [event(None, AS_OF, length=length) for length in (None, math.nan, 1.0, None)]
    # These two rows cause a hash collision because Spark's hash skips nulls.
    rows += [event(1, AS_OF, artist="x"), event(1, AS_OF, song="x")]
    result_df = profile.duplicate_rows(make_log_df(spark, rows))
    assert_rows(result_df, "first_event_id last_event_id copies", (1, 4, 3))


def test_page_frequencies_exclude_nulls_and_break_ties_by_code_point(spark):
    pages = ["NextSong", "NextSong", "nextsong", CANCEL_PAGE, None]
    assert_rows(
        profile.page_frequencies(
            make_log_df(spark, (event(None, AS_OF, page) for page in pages))
        ),
        "page_rank page category share",
        (1, "NextSong", "play", 0.5),
        (2, CANCEL_PAGE, "cancellation", 0.25),
        (3, "nextsong", "other", 0.25),
    )


def test_counts_only_strictly_earlier_cancellations(spark):
    visits = zip(
        [1, 2, 2, 3, 4, 4, 5],
        ["Home", CANCEL_PAGE, "Home", "Home", CANCEL_PAGE, "Home", "Home"],
    )
    log_df = make_log_df(
        spark, (event(1, datetime(2018, 11, day), page) for day, page in visits)
    )
    result_df = cancellations.post_cancellation_events(log_df)
    assert_rows(
        result_df, "event_id earlier_cancellations", (4, 1), (5, 1), (6, 1), (7, 2)
    )


@pytest.fixture
def matrix(spark):
    """Return a feature matrix with five cancelled and three retained users."""
    return table(
        spark,
        "user_id bigint, cancelled int, plays double, errors double, unseen double, level string",
        *(
            (user_id, 1, plays, 1.0, None, "free")
            for user_id, plays in enumerate([1.0, 2, 3, 4, 100])
        ),
        (5, 0, 1.0, 0.0, None, "free"),
        (6, 0, 3.0, 0.0, None, "paid"),
        (7, 0, math.inf, None, None, None),
    )


def test_box_plot_whiskers_end_at_last_non_outlier(matrix):
    assert_rows(
        contrasts.box_stats(matrix, ["plays"]),
        "cancelled n q1 median q3 whisker_low whisker_high outliers",
        (0, 2, 1.5, 2, 2.5, 1, 3, 0),
        (1, 5, 2, 3, 4, 1, 4, 1),
    )


def test_median_and_mean_gaps_between_classes(matrix):
    median_gaps_df = contrasts.median_gap(matrix, ["plays", "errors"])
    assert_rows(
        median_gaps_df,
        "feature gap_percent band",
        ("errors", 0, "low"),
        ("plays", 50, "high"),
    )
    mean_gaps_df = contrasts.top_by_mean_gap(matrix)
    assert_rows(
        mean_gaps_df,
        "feature_rank feature mean_gap",
        (1, "plays", 20),
        (2, "errors", 1),
    )


def test_class_summary_includes_all_null_features(matrix):
    feature_names = contrasts.numeric_features(matrix)
    trimmed_means_df = contrasts.trimmed_class_means(
        contrasts.quantile_trim(matrix, feature_names)
    )
    assert_rows(
        contrasts.class_summary(
            matrix, contrasts.box_stats(matrix, feature_names), trimmed_means_df
        ),
        "*",
        ("errors", 5, 2, 1, 0, 1, 0, 1, 0, 1, 0, 2),
        ("plays", 5, 2, 22, 2, 3, 2, 2.5, 2, 20, 50, 1),
        ("unseen", 0, 0, *[None] * 8, 3),
    )


def test_scatter_points_require_finite_values_only_for_selected_features(matrix):
    points_df = contrasts.scatter_points(matrix, ["plays"]).filter("cancelled = 0")
    assert_rows(points_df, "*", (5, "plays", 1, 1, 0), (6, "plays", 1, 3, 0))
    assert contrasts.scatter_points(matrix, []).isEmpty()
    assert contrasts.class_histograms(matrix, []).isEmpty()


def test_crosstab_computes_cancellation_rate_per_value(matrix):
    result_df = contrasts.cancellation_crosstab(matrix, ["level"])
    assert_rows(
        result_df, "value users cancelled_share", ("free", 6, 5 / 6), ("paid", 1, 0)
    )


def test_cohort_curves_exclude_inactive_days_and_sparse_users_and_fit_trend_line(spark):
    panel_df = table(
        spark,
        "user_id bigint, cancelled int, day_before_anchor bigint, plays bigint",
        *[(1, 1, 0, 0), (1, 1, 1, 5), (1, 1, 2, 4), (2, 1, 0, 2), (2, 1, 2, 8)],
        *[(3, 1, 0, 99), (4, 0, 0, 7), (4, 0, 1, 9)],
    )
    curves_df = panel.cohort_curves(panel_df, min_days=2, metrics=["plays"])
    assert_rows(
        curves_df,
        "*",
        (0, 0, 1, 7),
        (0, 1, 1, 9),
        (1, 0, 2, 1),
        (1, 1, 1, 5),
        (1, 2, 2, 6),
    )
    trend_lines_df = panel.cohort_trend_lines(curves_df, ["plays"])
    assert_rows(trend_lines_df, "slope fitted_value", (2.5, 1.5), (2.5, 4), (2.5, 6.5))
