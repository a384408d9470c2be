"""Full-scale model training and scoring. The two tuning queries use a short hyperparameter search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.models import boosting, search
from ebbwatch.models.ensemble import Ensemble
from ebbwatch.operators.metrics import fold_aucs
from ebbwatch.operators.window_features import MODEL_FEATURES
from ebbwatch.operators.windows import WINDOW_KEYS
from ebbwatch.plans import backtest, comparison, scoring, sequence_training, training
from ebbwatch.plans.examples import TrainingExamples, select_feature_names
from ebbwatch.queries.windows import scoring_frame
from ebbwatch.settings import DEFAULT_SETTINGS, SHORT_SEARCH_SETTINGS, Settings
from ebbwatch.sources.catalog import table_path, train_log
from ebbwatch.sources.scratch import materialize, new_scratch_path


def _load_examples(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TrainingExamples:
    return TrainingExamples.of(train_log(spark, data_dir), settings)


def _log_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_log"), table_path(data_dir, "score_log")


def fit_and_save_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Ensemble, str]:
    """Fit and save an untuned ensemble; return the in-memory model and its saved directory."""
    ensemble = training.fit_untuned(_load_examples(spark, data_dir, settings), settings)
    model_dir = new_scratch_path(spark, "model")
    ensemble.save(spark, model_dir)
    return ensemble, model_dir


def compute_reference_scores(
    spark: SparkSession, data_dir: str, ensemble: Ensemble, output_col: str
) -> DataFrame:
    """Score users directly with the fitted ensemble, as a reference for other scoring paths."""
    scores_df = ensemble.score(scoring_frame(spark, data_dir))
    return scores_df.select("user_id", col("risk_score").alias(output_col))


def fit_boosted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one gradient-boosted model on the balanced training split and score the holdout split."""
    vectors = _load_examples(spark, data_dir, settings).vectors(MODEL_FEATURES)
    params = boosting.TreeParams.untuned(settings.search)
    scores_df = boosting.holdout_scores(vectors, params, settings.seed)
    return scores_df.select(*WINDOW_KEYS, "cancelled", "score")


def cross_validate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate the untuned tree parameters on three folds; return fold and mean ROC AUC."""
    scores_df = boosting.out_of_fold_scores(
        _load_examples(spark, data_dir, settings).vectors(MODEL_FEATURES),
        [boosting.TreeParams.untuned(settings.search)],
        settings.search.folds,
        settings.seed,
        settings.training.parallel_fits,
    )
    auc_df = fold_aucs(materialize(scores_df), trial="candidate")
    return auc_df.drop("candidate").withColumnRenamed("trial_mean_auc", "mean_auc")


def search_params(
    spark: SparkSession, data_dir: str, settings: Settings = SHORT_SEARCH_SETTINGS
) -> DataFrame:
    """Tune the tree hyperparameters; return all trials with per-fold AUCs, flagging the best."""
    vectors = _load_examples(spark, data_dir, settings).vectors(MODEL_FEATURES)
    search_dir = new_scratch_path(spark, "search")
    trials = search.search_params(vectors, MODEL_FEATURES, settings, search_dir)
    return search.trials_to_df(spark, trials)


def fit_seed_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a five-member ensemble; return each scoring user's per-member and mean probabilities."""
    ensemble = training.fit_untuned(_load_examples(spark, data_dir, settings), settings)
    return ensemble.member_scores(scoring_frame(spark, data_dir)).drop(*MODEL_FEATURES)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 15 of the 21 selected features by importance in a five-member ensemble."""
    examples = _load_examples(spark, data_dir, settings)
    features = select_feature_names(examples.unbalanced, settings)
    return training.fit_untuned(examples, settings, features).importance_frame(spark)


def train_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = SHORT_SEARCH_SETTINGS
) -> DataFrame:
    """Run the main job: train a tuned ensemble and predict ten-day churn for scoring users."""
    out_dir = new_scratch_path(spark, "ensemble-job")
    scores_df = training.train_and_score(
        spark, *_log_paths(data_dir), out_dir, settings
    )
    columns = ["has_activity", "risk_score", "threshold", "holdout_auc", "target"]
    return scores_df.select(col("user_id").alias("id"), *columns)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a reloaded ensemble's predictions alongside its scores from before it was saved."""
    ensemble, model_dir = fit_and_save_ensemble(spark, data_dir, settings)
    log_path = table_path(data_dir, "score_log")
    out_dir = new_scratch_path(spark, "scoring-job")
    scores_df = scoring.score_with_saved_model(
        spark, model_dir, log_path, DEFAULT_SETTINGS.as_of, out_dir
    )
    reference_df = compute_reference_scores(
        spark, data_dir, ensemble, "score_before_save"
    )
    columns = ["has_activity", "risk_score", "score_before_save", "target"]
    return scores_df.join(reference_df, "user_id", "left").select(
        col("user_id").alias("id"), *columns
    )


def backtest_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each historical window with a model trained only on windows completed by then."""
    out_dir = new_scratch_path(spark, "backtest")
    return backtest.backtest(
        spark, table_path(data_dir, "train_log"), out_dir, settings
    )


def fit_sequence_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the sequence model on the training split and score the holdout users."""
    sequences_df, trainer = sequence_training.prepare_sequence_training(
        train_log(spark, data_dir), settings
    )
    return trainer.fit().score(sequences_df.filter("held_out")).drop("held_out")


def sequence_train_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the sequence job: train the sequence model and predict churn for scoring users."""
    out_dir = new_scratch_path(spark, "sequence-job")
    scores_df = sequence_training.train_and_score(
        spark, *_log_paths(data_dir), out_dir, settings
    )
    return scores_df.select(
        "user_id", "listening_days", "risk_score", "holdout_auc", "target"
    )


def sequence_training_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training loss, holdout loss and holdout accuracy after each of 20 epochs."""
    return sequence_training.training_curve(train_log(spark, data_dir), settings)


def compare_model_families(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the quality and cost of the ensemble and sequence model on the same holdout users."""
    return comparison.compare_model_families(train_log(spark, data_dir), settings)
