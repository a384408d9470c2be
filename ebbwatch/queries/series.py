"""Daily time series since registration, and input sequences for the neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import sequences
from ebbwatch.operators.reshape import union_with_source
from ebbwatch.sources.catalog import score_log, train_log
from ebbwatch.sources.scratch import materialize


def tenure_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight activity metrics per user and active day since registration."""
    return sequences.tenure_day_features(train_log(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill gaps in the daily series and add a mask for days with listening time."""
    return sequences.fill_missing_days(tenure_day_features(spark, data_dir))


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded 20-step sequence and label of each user eligible for training."""
    return sequences.explode_sequences(
        sequences.training_sequences(train_log(spark, data_dir))
    )


def scale_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and scoring sequence steps, standardised using the training statistics."""
    labelled_df = sequences.training_sequences(train_log(spark, data_dir))
    train_df = materialize(labelled_df.drop("cancelled"))
    score_df = sequences.padded_sequences(score_log(spark, data_dir))
    combined_df = union_with_source({"train_log": train_df, "score_log": score_df})
    return sequences.explode_sequences(
        sequences.SequenceScaler.fit(train_df).transform(combined_df)
    )
