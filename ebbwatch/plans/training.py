"""Main training job: tune and fit a boosted ensemble on one log, then score users in another."""

from __future__ import annotations

import logging
import operator
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.models.boosting import TreeParams, holdout_scores
from ebbwatch.models.ensemble import Ensemble
from ebbwatch.models.fitting import run_concurrently
from ebbwatch.models.search import best_trial, search_params
from ebbwatch.operators.decisions import inactive_cancellation_rate
from ebbwatch.operators.metrics import choose_threshold, roc_auc
from ebbwatch.operators.window_features import MODEL_FEATURES
from ebbwatch.plans.examples import TrainingExamples, select_feature_names
from ebbwatch.plans.scoring import score_users
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources import files
from ebbwatch.sources.logs import read_log
from ebbwatch.sources.scratch import materialize, temporary_tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutResult:
    """Holdout metrics for a single model, at the threshold selected on the same holdout set."""

    auc: float
    threshold: float
    precision: float
    recall: float


def evaluate_holdout(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> HoldoutResult:
    """Compute ROC AUC and select a decision threshold.

    ``scored`` should be materialized and contain both classes.
    """
    spec = settings.training
    thresholds = choose_threshold(scored, min_recall=spec.min_recall)
    selected = thresholds.filter(col("criterion") == spec.criterion).first()
    auc = roc_auc(scored).first().auc
    return HoldoutResult(
        auc, selected.threshold, selected.precision_value, selected.recall_value
    )


def fit_untuned(
    examples: TrainingExamples,
    settings: Settings = DEFAULT_SETTINGS,
    features: list[str] | None = None,
) -> Ensemble:
    """Fit an ensemble with untuned hyperparameters and a 0.5 threshold.

    Uses all features by default.
    """
    features = features or list(MODEL_FEATURES)
    params = TreeParams.untuned(settings.search)
    return Ensemble.fit(examples.vectors(features), features, params, settings)


@temporary_tables()
def train(
    log: DataFrame, out_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Ensemble, HoldoutResult]:
    """Balance classes, select features, tune hyperparameters and threshold, and fit the ensemble.

    Writes ``search``, ``model`` and ``report.json`` under ``out_dir``. A rerun with the same
    directory and data reuses completed trials.
    """
    spark = log.sparkSession
    examples = TrainingExamples.of(log, settings)
    features = select_feature_names(examples.balanced, settings)
    logger.info(
        "%d balanced examples from %d windows", examples.size, examples.grid.count
    )

    vectors = examples.vectors(features)
    best = best_trial(search_params(vectors, features, settings, f"{out_dir}/search"))
    logger.info(
        "trial %d is best, with a mean ROC area of %.4f", best.trial_no, best.mean_auc
    )

    def evaluate_single_model() -> HoldoutResult:
        scored = holdout_scores(vectors, best.params, settings.seed)
        return evaluate_holdout(materialize(scored), settings)

    def fit_ensemble() -> Ensemble:
        return Ensemble.fit(vectors, features, best.params, settings)

    holdout, base_ensemble = run_concurrently(
        spark, operator.call, [evaluate_single_model, fit_ensemble], at_once=2
    )
    logger.info("hold-out: %s", holdout)

    inactive_rate = (
        inactive_cancellation_rate(examples.unbalanced).first().inactive_rate
    )
    ensemble = replace(
        base_ensemble, threshold=holdout.threshold, inactive_rate=inactive_rate
    )
    ensemble.save(spark, f"{out_dir}/model")
    report = {
        "windows": examples.grid.count,
        "balanced_examples": examples.size,
        "features": features,
        "best_trial": asdict(best),
        "holdout": asdict(holdout),
        "top_importances": ensemble.importances(),
    }
    files.write_json(spark, f"{out_dir}/report.json", report)
    for entry in report["top_importances"]:
        logger.info("importance %(importance).4f  %(feature)s", entry)
    return ensemble, holdout


def train_and_score(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``train`` on the training log and return scores for every user in the scoring log.

    Both logs are validated first, so that an invalid scoring log does not waste a training run.
    """
    training_log = read_log(spark, train_path, settings.epoch_unit)
    scoring_log = read_log(spark, score_path, settings.epoch_unit)
    ensemble, holdout = train(training_log, out_dir, settings)
    scores = score_users(ensemble, scoring_log, settings.as_of, out_dir)
    return scores.withColumns(
        {"threshold": lit(holdout.threshold), "holdout_auc": lit(holdout.auc)}
    )
