"""Tests for the output schemas and invariants of the built-in model queries on synthetic dirty logs.

Small models keep these tests fast. ``test_ensemble`` covers a full-size model.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from ebbwatch.models.boosting import TreeParams
from ebbwatch.queries import modelling, streams, windows_sql
from ebbwatch.settings import DEFAULT_SETTINGS
from tests.compare import run_sql
from tests.test_estimates import pairwise_auc

SMALL_CONFIG = DEFAULT_SETTINGS.updated(
    {
        "search": {"trials": 2, "trees": [2], "max_depth": [2, 2]},
        "sequences": {"passes": 3},
    }
)
SEEDS = DEFAULT_SETTINGS.training.member_seeds

EXPECTED_SCHEMAS = {
    modelling.fit_boosted: "window_id bigint, user_id bigint, cancelled int, score double",
    modelling.cross_validate: (
        "fold int, positives bigint, negatives bigint, auc double, mean_auc double"
    ),
    modelling.search_params: (
        "trial_no int, trees int, max_depth int, learning_rate double, min_leaf int, "
        "row_share double, feature_share double, positive_weight double, auc_0 double, "
        "auc_1 double, auc_2 double, mean_auc double, is_best boolean"
    ),
    modelling.fit_seed_ensemble: ", ".join(
        [
            "user_id bigint",
            *(f"score_{seed} double" for seed in SEEDS),
            "risk_score double",
        ]
    ),
    modelling.feature_importance: "feature string, feature_rank int, importance double, "
    + ", ".join(f"importance_{seed} double" for seed in SEEDS),
    modelling.train_and_score: (
        "id bigint, has_activity int, risk_score double, threshold double, holdout_auc double, "
        "target int"
    ),
    modelling.score_with_saved_model: (
        "id bigint, has_activity int, risk_score double, score_before_save double, target int"
    ),
    modelling.backtest_risk_model: (
        "window_id bigint, user_id bigint, cancelled int, past_positives bigint, "
        "past_negatives bigint, risk_score double, window_auc double"
    ),
    modelling.fit_sequence_model: "user_id bigint, cancelled int, score double",
    modelling.sequence_train_and_score: (
        "user_id bigint, listening_days int, risk_score double, holdout_auc double, target int"
    ),
    modelling.sequence_training_curve: (
        "pass_no int, train_loss double, holdout_loss double, holdout_accuracy double"
    ),
    modelling.compare_model_families: (
        "family string, holdout_rows bigint, holdout_auc double, precision_value double, "
        "recall_value double, weighted_loss double, accuracy double, layout string, "
        "model_size bigint, fit_seconds double, score_seconds double, recommended boolean"
    ),
    streams.stream_risk_scores: (
        "user_id bigint, observed_events bigint, has_activity int, risk_score double, "
        "batch_score double, target int"
    ),
}


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    """Run the queries concurrently and return a getter for each schema-validated result."""

    def run_query(query):
        df = query(spark, odd_dir, SMALL_CONFIG)
        assert ", ".join(map(" ".join, df.dtypes)) == EXPECTED_SCHEMAS[query]
        return df.toArrow().to_pandas()

    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def activity(odd_dir):
    features = run_sql(windows_sql.SCORING_FRAME, odd_dir).to_pandas()
    return sorted(zip(features.user_id, features.has_activity))


@pytest.fixture(scope="module")
def training(odd_dir):
    return run_sql(windows_sql.TRAINING_SET, odd_dir).to_pandas()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_queries_default_to_full_size_models(query):
    params = TreeParams.untuned(
        inspect.signature(query).parameters["settings"].default.search
    )
    assert params.trees >= 150 and params.max_depth >= 5


def test_holdout_is_20_percent_and_folds_cover_all_positives(result, training):
    holdout = result(modelling.fit_boosted)
    folds = result(modelling.cross_validate)
    assert holdout.cancelled.sum() == np.ceil(training.cancelled.sum() / 5)
    assert holdout.score.between(0, 1).all()
    assert (
        sorted(folds.fold) == [0, 1, 2]
        and folds.positives.sum() == training.cancelled.sum()
    )
    assert list(folds.mean_auc) == pytest.approx([folds.auc.mean()] * 3)


def test_best_trial_has_highest_mean_auc(result):
    trials = result(modelling.search_params).sort_values("trial_no")
    assert list(trials.trial_no) == [1, 2] and trials.learning_rate.is_unique
    assert np.allclose(
        trials.mean_auc, trials[["auc_0", "auc_1", "auc_2"]].mean(axis=1)
    )
    assert list(trials.index[trials.is_best]) == [trials.mean_auc.idxmax()]


def test_ensemble_averages_member_scores_and_importances(result, activity):
    users = result(modelling.fit_seed_ensemble)
    top_features = result(modelling.feature_importance)
    assert sorted(users.user_id) == [user_id for user_id, _ in activity]
    assert np.allclose(users.risk_score, users.filter(like="score_").mean(axis=1))
    assert np.allclose(
        top_features.importance, top_features.filter(like="importance_").mean(axis=1)
    )
    assert (
        list(top_features.feature_rank) == list(range(1, 16))
        and top_features.importance.is_monotonic_decreasing
    )


@pytest.mark.parametrize(
    ("query", "twin"),
    [
        (modelling.train_and_score, None),
        (modelling.score_with_saved_model, "score_before_save"),
        (streams.stream_risk_scores, "batch_score"),
    ],
)
def test_active_users_at_or_above_threshold_are_flagged(result, activity, query, twin):
    users = result(query)
    assert sorted(zip(users.iloc[:, 0], users.has_activity)) == activity
    is_flagged = (users.has_activity == 1) & (
        users.risk_score >= users.get("threshold", 0.5)
    )
    assert users.risk_score.between(0, 1).all() and (users.target == is_flagged).all()
    assert twin is None or (users.risk_score == users[twin]).all()


def test_backtest_trains_only_on_previously_completed_windows(result, training):
    scores = result(modelling.backtest_risk_model)
    assert set(scores.window_id) == {2, 3}
    for window_id, rows in scores.groupby("window_id"):
        past_labels = training.cancelled[training.window_id <= window_id - 2]
        assert set(zip(rows.past_positives, rows.past_negatives)) == {
            (sum(past_labels), sum(1 - past_labels))
        }
        expected = training[training.window_id == window_id]
        assert sorted(zip(rows.user_id, rows.cancelled)) == sorted(
            zip(expected.user_id, expected.cancelled)
        )
        assert np.allclose(
            rows.window_auc, pairwise_auc(rows.cancelled, rows.risk_score)
        )


def test_sequence_model_queries_return_valid_results(result):
    holdout = result(modelling.fit_sequence_model)
    assert holdout.user_id.is_unique and holdout.score.between(0, 1).all()
    users = result(modelling.sequence_train_and_score)
    assert (
        users.target == (users.risk_score > 0.5)
    ).all() and users.holdout_auc.nunique() == 1
    assert list(result(modelling.sequence_training_curve).pass_no) == [1, 2, 3]


def test_model_comparison_recommends_one_family_and_reports_architectures(result):
    families = result(modelling.compare_model_families)
    assert families.recommended.sum() == 1 and families.holdout_rows.nunique() == 1
    gbt_layout, network_layout = families.layout
    assert (gbt_layout, network_layout) == (
        "5 members of 2 trees, depth 2",
        "layers [60, 32, 2], 3 passes",
    )
