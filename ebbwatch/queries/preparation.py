"""Queries that prepare training data: sampling, splitting, encoding and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import sampling, selection
from ebbwatch.operators.behaviour import user_attributes
from ebbwatch.operators.encoding import OneHotEncoder
from ebbwatch.operators.reshape import union_with_source
from ebbwatch.operators.window_features import MEASURED_FEATURES
from ebbwatch.operators.windows import WINDOW_KEYS
from ebbwatch.plans.examples import write_selected_examples
from ebbwatch.queries.windows import training_set
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.catalog import score_log, train_log
from ebbwatch.sources.scratch import materialize, new_scratch_path


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(training_set(spark, data_dir).select(*WINDOW_KEYS, "cancelled"))


def _balanced(examples_df: DataFrame) -> sampling.StratifiedSampler:
    sampler = sampling.StratifiedSampler.of(
        examples_df, WINDOW_KEYS, DEFAULT_SETTINGS.seed
    )
    return sampler.undersample(DEFAULT_SETTINGS.training.positive_share)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a position in a seeded random order."""
    return sampling.shuffle_rows(
        _load_labels(spark, data_dir), WINDOW_KEYS, DEFAULT_SETTINGS.seed
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the negative class so that 35% of the training rows are positive."""
    return _balanced(materialize(training_set(spark, data_dir))).rows()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 20% of each class in the balanced dataset as holdout rows."""
    sampler = _balanced(_load_labels(spark, data_dir))
    return sampler.rows(
        held_out=sampler.holdout(DEFAULT_SETTINGS.training.holdout_share)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the balanced dataset to one of three stratified folds."""
    sampler = _balanced(_load_labels(spark, data_dir))
    return sampler.rows(fold=sampler.fold(DEFAULT_SETTINGS.search.folds))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that both classes have the same total weight."""
    return sampling.class_weights(_load_labels(spark, data_dir))


def encode_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode user attributes from both logs as numeric features.

    The one-hot encoder for tier and gender is fitted on the training log only.
    """
    train_df = materialize(user_attributes(train_log(spark, data_dir)))
    scoring_df = user_attributes(score_log(spark, data_dir))
    encoder = OneHotEncoder.fit(
        train_df,
        ["thumbs_ratio"],
        ["level", "gender"],
        max_categories=settings.max_categories,
    )
    combined_df = union_with_source({"train_log": train_df, "score_log": scoring_df})
    return encoder.encode_long(combined_df, ["source_table", "user_id"])


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each measured feature and the label."""
    examples_df = materialize(training_set(spark, data_dir))
    return selection.mutual_information(examples_df, MEASURED_FEATURES)


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 most informative features plus the activity flag and write the reduced table."""
    examples_df = materialize(training_set(spark, data_dir))
    return write_selected_examples(examples_df, new_scratch_path(spark, "selection"))
