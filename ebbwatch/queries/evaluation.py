"""Queries that evaluate and publish scores logged by previous model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import metrics
from ebbwatch.plans import scoring
from ebbwatch.sources.catalog import read_table, table_path
from ebbwatch.sources.scratch import new_scratch_path

BY_TRIAL = ["trial_id"]


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged holdout scores, renaming the label column to the name the library expects."""
    return read_table(spark, data_dir, "holdout_scores").withColumnRenamed(
        "churned", "cancelled"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per trial and fold, plus each trial's mean AUC."""
    return metrics.fold_aucs(_load_holdout_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each trial's ROC AUC from a bounded-size summary, with guaranteed bounds."""
    return metrics.approx_roc_auc(_load_holdout_scores(spark, data_dir), BY_TRIAL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's precision and recall at every distinct score threshold."""
    return metrics.pr_curve(_load_holdout_scores(spark, data_dir), BY_TRIAL)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trial's thresholds for best precision at recall >= 0.55 and for best F1."""
    return metrics.choose_threshold(_load_holdout_scores(spark, data_dir), BY_TRIAL)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's accuracy and class-weighted log loss."""
    return metrics.validation_metrics(_load_holdout_scores(spark, data_dir), BY_TRIAL)


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each weekly run's binary predictions to CSV and return the final predictions."""
    member_scores_path = table_path(data_dir, "member_scores")
    runs_path = table_path(data_dir, "model_runs")
    predictions_df = scoring.publish_predictions(
        spark, member_scores_path, runs_path, new_scratch_path(spark, "published")
    )
    return predictions_df.withColumnRenamed("user_id", "id")
