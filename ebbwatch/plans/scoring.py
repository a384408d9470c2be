"""Score users with a fitted ensemble and publish binary predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.ensemble import Ensemble
from ebbwatch.operators.decisions import predict_by_run
from ebbwatch.operators.window_features import ACTIVITY_FLAG, scoring_frame
from ebbwatch.operators.windows import WindowGrid
from ebbwatch.settings import DEFAULT_SETTINGS
from ebbwatch.sources.logs import read_log, read_parquet
from ebbwatch.sources.predictions import write_predictions, write_run_predictions
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import materialize_table


def score_users(
    ensemble: Ensemble, log: DataFrame, as_of: datetime, out_dir: str
) -> DataFrame:
    """Predict cancellation for every user in the log as of the given time.

    Writes ``scores`` as Parquet and ``predictions`` as CSV under ``out_dir``; returns the scores.
    """
    grid = WindowGrid.ending_at(as_of, ensemble.windows)
    predictions = ensemble.decide(scoring_frame(log, grid, ensemble.pages))
    columns = ["user_id", ACTIVITY_FLAG, "risk_score", "target"]
    scores = materialize_table(predictions.select(columns), out_dir, "scores")
    write_predictions(scores, out_dir)
    return scores


def score_with_saved_model(
    spark: SparkSession,
    model_dir: str,
    log_path: str,
    as_of: datetime,
    out_dir: str,
    epoch_unit: str = DEFAULT_SETTINGS.epoch_unit,
) -> DataFrame:
    """Run ``score_users`` with a saved ensemble, without the training log or retraining."""
    log = read_log(spark, log_path, epoch_unit)
    return score_users(Ensemble.load(spark, model_dir), log, as_of, out_dir)


def publish_predictions(
    spark: SparkSession, member_scores_path: str, runs_path: str, out_dir: str
) -> DataFrame:
    """Compute each run's predictions from ensemble member probabilities and write them as CSV."""
    member_scores = read_parquet(spark, member_scores_path)
    runs = read_parquet(spark, runs_path)
    predictions = materialize(predict_by_run(member_scores, runs))
    write_run_predictions(predictions, out_dir)
    return predictions
