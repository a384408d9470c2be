"""Tests for the GBT ensemble: holdout accuracy, tuning, persistence and input validation."""

import json
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from ebbwatch.errors import SavedModelError, TrainingDataError
from ebbwatch.models import search
from ebbwatch.models.boosting import TreeParams, fit_gbt
from ebbwatch.models.ensemble import Ensemble
from ebbwatch.models.fitting import with_probability
from ebbwatch.operators.metrics import roc_auc
from ebbwatch.operators.window_features import MODEL_FEATURES
from ebbwatch.plans import scoring, training
from ebbwatch.plans.examples import TrainingExamples
from ebbwatch.queries import windows
from ebbwatch.settings import DEFAULT_SETTINGS, QUICK_SETTINGS
from ebbwatch.sources import files
from ebbwatch.sources.catalog import table_path, train_log
from ebbwatch.sources.scratch import materialize
from tests.compare import assert_same_rows, read_csv_folder
from tests.made_up import START, event, make_log_df

TINY_CONFIG = QUICK_SETTINGS.updated({"search": {"trees": [2], "max_depth": [2, 2]}})


@pytest.fixture(scope="module")
def job(spark, data_root, tmp_path_factory):
    """Train and score once on the largest sample; return the output dir, scores and report."""
    data_dir = str(data_root / "sf0.1")
    output_dir = tmp_path_factory.mktemp("job")
    paths = table_path(data_dir, "train_log"), table_path(data_dir, "score_log")
    scores_df = training.train_and_score(spark, *paths, str(output_dir), QUICK_SETTINGS)
    features_df = windows.scoring_frame(spark, data_dir).drop("has_activity")
    users = features_df.join(scores_df, "user_id", "full").toArrow().to_pandas()
    return output_dir, users, json.loads((output_dir / "report.json").read_text())


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return TrainingExamples.of(train_log(spark, odd_dir))


@pytest.fixture(scope="module")
def ensemble(examples):
    return training.fit_untuned(examples, TINY_CONFIG)


@pytest.fixture(scope="module")
def frame(spark, odd_dir):
    return materialize(windows.scoring_frame(spark, odd_dir))


def test_job_meets_minimum_holdout_metrics(job):
    _, users, report = job
    assert report["holdout"]["auc"] >= 0.72
    assert np.mean(report["best_trial"]["fold_aucs"]) >= 0.72
    assert report["holdout"]["recall"] >= 0.55
    active_users = users[users.has_activity == 1]
    is_dissatisfied = active_users.count_thumbs_down > active_users.count_thumbs_up
    assert (
        active_users.risk_score[is_dissatisfied].mean()
        > active_users.risk_score[~is_dissatisfied].mean()
    )


def test_job_writes_one_prediction_per_user(job):
    output_dir, users, _ = job
    assert users.user_id.is_unique and users.notna().all(axis=None)
    assert users.risk_score.between(0, 1).all()
    is_flagged = (users.has_activity == 1) & (users.risk_score >= users.threshold)
    assert (users.target == is_flagged).all() and 0 < is_flagged.mean() < 1
    assert users.risk_score[users.has_activity == 0].nunique() == 1
    predictions = read_csv_folder(output_dir / "predictions", "id,target")
    assert predictions == sorted(zip(users.user_id, users.target))


def test_report_lists_21_features_and_top_15_importances(job):
    *_, report = job
    features = report["features"]
    top_importances = report["top_importances"]
    assert features == [name for name in MODEL_FEATURES if name in features]
    assert (len(features), features[-1]) == (21, "has_activity")
    means = [entry["importance"] for entry in top_importances]
    seeds = QUICK_SETTINGS.training.member_seeds
    member_importances = np.array(
        [[entry[f"importance_{seed}"] for entry in top_importances] for seed in seeds]
    )
    assert len(top_importances) == 15 and means == sorted(means, reverse=True)
    assert (
        means == pytest.approx(member_importances.mean(axis=0))
        and 0.75 <= sum(means) <= 1 + 1e-9
    )
    assert len(np.unique(member_importances, axis=0)) == 5


def test_saved_model_reproduces_job_predictions(spark, job, data_root, tmp_path):
    output_dir, *_ = job
    model_path = f"{output_dir}/model"
    log_path = table_path(data_root / "sf0.1", "score_log")
    rescored_df = scoring.score_with_saved_model(
        spark, model_path, log_path, QUICK_SETTINGS.as_of, str(tmp_path)
    )
    assert_same_rows(rescored_df, spark.read.parquet(f"{output_dir}/scores"))


def test_fit_is_independent_of_input_partitioning(examples, ensemble, frame):
    repartitioned = replace(examples, balanced=examples.balanced.repartition(5))
    assert_same_rows(
        training.fit_untuned(repartitioned, TINY_CONFIG).score(frame),
        ensemble.score(frame),
    )


def test_multi_partition_fit_is_independent_of_default_parallelism(
    spark, odd_dir, frame
):
    settings = TINY_CONFIG.updated(
        {"fit_partitions": 3, "training": {"member_seeds": [1]}}
    )
    spark_conf = spark.sparkContext._jsc.sc().conf()
    score_dfs = []
    try:
        for parallelism in (2, 5):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            examples = TrainingExamples.of(train_log(spark, odd_dir), settings)
            model = training.fit_untuned(examples, settings)
            assert examples.partitions == model.fitted_with["fit_partitions"] == 3
            score_dfs.append(model.score(frame))
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert_same_rows(*score_dfs)
    assert [DEFAULT_SETTINGS.partitions_for(size) for size in (0, 12_190, 10**9)] == [
        1,
        1,
        20_000,
    ]


def test_full_size_model_meets_minimum_holdout_auc(spark, data_root):
    vectors_df = TrainingExamples.of(train_log(spark, data_root / "sf0.01")).vectors(
        MODEL_FEATURES
    )
    model = fit_gbt(
        vectors_df.where("NOT held_out"),
        TreeParams.untuned(DEFAULT_SETTINGS.search),
        seed=42,
    )
    assert model.getNumTrees == 150 and model.trees[0].depth == 5
    holdout_df = vectors_df.where("held_out")
    scored_df = with_probability(model, holdout_df)
    assert roc_auc(scored_df).first().auc >= 0.68
    expected_scores = [
        row.probability[1] for row in model.transform(holdout_df).collect()
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected_scores)


def test_min_gain_prunes_trees(examples):
    vectors_df = examples.vectors(MODEL_FEATURES)
    base_params = TreeParams.untuned(TINY_CONFIG.search)
    unpruned, pruned = (
        fit_gbt(vectors_df, replace(base_params, min_gain=gain), 1) for gain in (0, 99)
    )
    assert unpruned.totalNumNodes > pruned.totalNumNodes == base_params.trees


def test_features_are_matched_by_name_and_default_to_zero(ensemble, frame):
    top_feature = ensemble.importances()[0]["feature"]
    missing_feature_df = frame.select(frame.columns[::-1]).drop(top_feature)
    zeroed_df = frame.withColumn(top_feature, lit(0))
    score_dfs = [
        ensemble.score(df).select("user_id", "risk_score")
        for df in (missing_feature_df, zeroed_df)
    ]
    assert_same_rows(*score_dfs)


@pytest.mark.parametrize(("rate", "target"), [(0.49, 0), (0.5, 1)])
def test_inactive_users_are_classified_by_inactive_rate_not_score(
    ensemble, frame, rate, target
):
    model = replace(ensemble, threshold=float(target), inactive_rate=rate)
    inactive_df = model.decide(frame).where("has_activity = 0")
    assert {row.target for row in inactive_df.collect()} == {target}


def test_save_and_load_preserve_decision_rules_windows_and_pages(
    spark, ensemble, tmp_path
):
    settings = DEFAULT_SETTINGS.updated(
        {"windows": {"observe_days": 9}, "pages": {"error": "Oops"}}
    )
    expected = {
        "threshold": 0.0,
        "inactive_rate": 0.7,
        "windows": settings.windows,
        "pages": settings.pages,
    }
    replace(ensemble, members={42: ensemble.members[42]}, **expected).save(
        spark, str(tmp_path)
    )
    loaded = Ensemble.load(spark, str(tmp_path))
    assert {name: getattr(loaded, name) for name in expected} == expected


def test_load_rejects_incomplete_saved_model(spark, ensemble, tmp_path):
    def assert_load_fails(message):
        with pytest.raises(SavedModelError, match=message):
            Ensemble.load(spark, str(tmp_path))

    assert_load_fails("no seeds, features")
    replace(ensemble, members={42: ensemble.members[42]}).save(spark, str(tmp_path))
    manifest_path = f"{tmp_path}/ensemble.json"
    manifest = files.read_json(spark, manifest_path)
    invalid_overrides = {
        "no threshold": {"threshold": None},
        "member 7 cannot be read": {"seeds": [42, 7]},
        "fitted on other features": {"features": ["level"]},
    }
    for message, override in invalid_overrides.items():
        files.write_json(spark, manifest_path, manifest | override)
        assert_load_fails(message)


def test_search_resumes_and_respects_budget(spark, examples, tmp_path, monkeypatch):
    vectors_df = examples.vectors(MODEL_FEATURES)
    evaluated = []
    original_cross_validate = search.cross_validate

    def spy_cross_validate(df, candidates, settings):
        evaluated.extend(candidates)
        return original_cross_validate(df, candidates, settings)

    def run_search(df=vectors_df, **budget):
        settings = TINY_CONFIG.updated({"search": budget})
        return search.search_params(df, MODEL_FEATURES, settings, str(tmp_path))

    monkeypatch.setattr(search, "cross_validate", spy_cross_validate)
    initial_trials = run_search(trials=50, seconds=0.001)
    assert (
        run_search(trials=50, seconds=0.001) == initial_trials and len(evaluated) == 2
    )

    resumed_trials = run_search(trials=3)
    assert (
        resumed_trials[:2] == initial_trials
        and len(set(evaluated)) == len(evaluated) == 3
    )
    ranked_trials = (
        search.trials_to_df(spark, resumed_trials)
        .orderBy(desc("mean_auc"), "trial_no")
        .collect()
    )
    assert [row.is_best for row in ranked_trials] == [True, False, False]
    assert (
        json.loads((tmp_path / "best.json").read_text())["trial_no"]
        == ranked_trials[0].trial_no
    )

    assert (
        len(run_search(vectors_df.where("window_id > 0"), trials=1)) == 1
        and len(evaluated) == 4
    )
    modified_examples = replace(
        examples, balanced=examples.balanced.withColumn("level", lit(7))
    )
    assert (
        len(run_search(modified_examples.vectors(MODEL_FEATURES), trials=1)) == 1
        and len(evaluated) == 5
    )
    assert (
        run_search(examples.vectors(MODEL_FEATURES), trials=3) == resumed_trials
        and len(evaluated) == 5
    )


def test_sampled_params_cover_search_space_within_bounds():
    search_space = DEFAULT_SETTINGS.search
    samples = [
        TreeParams.draw(search_space, seed=42, trial_no=trial_no)
        for trial_no in range(1, 151)
    ]
    assert len(set(samples)) == 150
    assert {params.trees for params in samples} == set(search_space.trees)
    for name in vars(samples[0]).keys() - {"trees"}:
        low, high = getattr(search_space, name)
        assert all(low <= getattr(params, name) <= high for params in samples)


def test_split_by_user_assigns_each_user_to_one_split(spark, odd_dir):
    settings = QUICK_SETTINGS.updated({"training": {"split_by_user": True}})
    balanced_df = TrainingExamples.of(train_log(spark, odd_dir), settings).balanced
    splits_df = balanced_df.select("user_id", "fold", "held_out").distinct()
    assert (
        splits_df.count()
        == splits_df.select("user_id").distinct().count()
        < balanced_df.count()
    )


@pytest.mark.parametrize(
    ("days", "message"),
    [((0, 29), "no training window fits"), ((0, 25, 30), "0 with a cancellation")],
)
def test_insufficient_training_data_raises_descriptive_error(
    spark, tmp_path, days, message
):
    log_df = make_log_df(spark, (event(1, START + timedelta(days=day)) for day in days))
    with pytest.raises(TrainingDataError, match=message):
        training.train(log_df, str(tmp_path))
