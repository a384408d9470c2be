"""Train the sequence model on each user's daily listening up to their last active day."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ebbwatch.functions.numbers import to_indicator
from ebbwatch.models.fitting import with_probability
from ebbwatch.models.network import InputLayer, SequenceModel, SequenceTrainer
from ebbwatch.operators.metrics import roc_auc, validation_metrics
from ebbwatch.operators.reshape import COLUMN_INDEX, melt
from ebbwatch.operators.sampling import StratifiedSampler
from ebbwatch.operators.sequences import (
    listening_days,
    padded_sequences,
    training_sequences,
)
from ebbwatch.plans.examples import require_both_classes
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources import files
from ebbwatch.sources.logs import read_log
from ebbwatch.sources.predictions import write_predictions
from ebbwatch.sources.scratch import materialize, temporary_tables
from ebbwatch.sources.tables import materialize_table

logger = logging.getLogger(__name__)


def prepare_sequence_training(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, SequenceTrainer]:
    """Return all sequences with a ``held_out`` flag, and a trainer for the training split."""
    spec, keys = settings.sequences, ["user_id"]
    sampler = StratifiedSampler.of(
        materialize(training_sequences(log, settings)), keys, settings.seed
    )
    require_both_classes(sampler, 2, "sequences")
    sequences = materialize(sampler.rows(held_out=sampler.holdout(spec.holdout_share)))
    train_df = sequences.filter(~col("held_out"))
    input_layer = InputLayer.fit(sequences)
    return sequences, SequenceTrainer.of(train_df, keys, input_layer, settings)


def score_sequences(model: SequenceModel, log: DataFrame, steps: int) -> DataFrame:
    """Score every user with a registration time, regardless of tenure or activity.

    Scores above 0.5 are classified as positive.
    """
    sequences = padded_sequences(log, steps).withColumn(
        "listening_days", listening_days()
    )
    scored = model.score(sequences, "risk_score")
    return scored.withColumn("target", to_indicator(col("risk_score") > 0.5))


@temporary_tables()
def train_and_score(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the network on the training log and return scores for the users in the scoring log.

    Writes ``report.json``, ``scores`` as Parquet and ``predictions`` as CSV under ``out_dir``.
    """
    training_log = read_log(spark, train_path, settings.epoch_unit)
    scoring_log = read_log(spark, score_path, settings.epoch_unit)
    sequences, trainer = prepare_sequence_training(training_log, settings)
    model = trainer.fit()

    holdout_scores = materialize(model.score(sequences.filter("held_out")))
    metrics = (
        validation_metrics(holdout_scores, positive_weight=trainer.positive_weight)
        .first()
        .asDict()
    )
    metrics["auc"] = roc_auc(holdout_scores).first().auc
    logger.info("hold-out: %s", metrics)
    report = {"holdout": metrics, "inputs": asdict(model.inputs)}
    files.write_json(spark, f"{out_dir}/report.json", report)

    predictions = score_sequences(model, scoring_log, settings.sequences.steps)
    scores = materialize_table(predictions, out_dir, "scores")
    write_predictions(scores, out_dir, id_name="userId")
    return scores.withColumn("holdout_auc", lit(metrics["auc"]))


def training_curve(log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return weighted training loss, holdout loss and holdout accuracy after each training pass.

    All model snapshots are evaluated in a single scan of the sequences.
    """
    sequences, trainer = prepare_sequence_training(log, settings)
    scored = trainer.inputs.transform(
        sequences.select("held_out", "cancelled", "steps")
    )
    score_cols = [f"after_{pass_no}" for pass_no in range(1, trainer.spec.passes + 1)]
    for score_col, model in zip(
        score_cols, trainer.snapshots(settings.training.parallel_fits)
    ):
        scored = with_probability(model.network, scored, score_col)
    by_pass = melt(scored, score_cols, ["held_out", "cancelled"]).withColumnRenamed(
        "value", "score"
    )
    metrics = validation_metrics(
        by_pass, [COLUMN_INDEX, "held_out"], trainer.positive_weight
    )
    held_out = col("held_out")
    loss = col("weighted_loss")
    curve = metrics.groupBy((col(COLUMN_INDEX) + 1).alias("pass_no")).agg(
        F.max(when(~held_out, loss)).alias("train_loss"),
        F.max(when(held_out, loss)).alias("holdout_loss"),
        F.max(when(held_out, col("accuracy"))).alias("holdout_accuracy"),
    )
    return curve.orderBy("pass_no")
