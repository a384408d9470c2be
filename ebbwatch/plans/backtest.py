"""Walk-forward backtest that evaluates model performance at each historical scoring time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from ebbwatch.models.boosting import TreeParams, fit_gbt, with_feature_vector
from ebbwatch.models.fitting import (
    run_concurrently,
    checkpoint_examples,
    with_probability,
)
from ebbwatch.operators.metrics import roc_auc
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.operators.sampling import StratifiedSampler
from ebbwatch.operators.window_features import MODEL_FEATURES, training_set
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.logs import read_log
from ebbwatch.sources.scratch import materialize, temporary_tables
from ebbwatch.sources.tables import materialize_table


@temporary_tables()
def backtest(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each window's users with a model trained only on labels available at scoring time.

    The training data for a window comes from the windows whose label period ends by the end of its
    observation period. A window is skipped unless that data contains both classes. Writes
    ``scores`` and ``window_aucs`` under ``out_dir``, and returns the scores with their window's
    ROC AUC.
    """
    log = read_log(spark, log_path, settings.epoch_unit)
    grid = WindowGrid.over(log, settings.windows)
    examples = materialize(training_set(log, grid, settings.pages))
    lag = math.ceil(settings.windows.label_days / settings.windows.stride_days)

    def score_window(window_id: int) -> DataFrame:
        train_df = examples.filter(col("window_id") <= window_id - lag)
        return _fit_and_score(
            train_df, examples.filter(col("window_id") == window_id), settings
        )

    # Window 0 never has training data, but it provides the output schema if no other window does.
    window_ids = [0, *range(lag, grid.count)]
    scored_dfs = run_concurrently(
        spark, score_window, window_ids, settings.training.parallel_fits
    )
    scores = materialize_table(union_by_name(scored_dfs), out_dir, "scores")
    aucs = roc_auc(scores.withColumnRenamed("risk_score", "score"), ["window_id"])
    aucs = materialize_table(
        aucs.withColumnRenamed("auc", "window_auc"), out_dir, "window_aucs"
    )
    return scores.join(broadcast(aucs.select("window_id", "window_auc")), "window_id")


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, settings: Settings
) -> DataFrame:
    """Fit a model on undersampled ``train_df`` and score ``test_df``.

    Returns an empty DataFrame if ``train_df`` is missing either class.
    """

    def assemble_features(df: DataFrame) -> DataFrame:
        return with_feature_vector(df, MODEL_FEATURES).drop(*MODEL_FEATURES)

    sampler = StratifiedSampler.of(train_df, WINDOW_KEYS, settings.seed)
    class_counts = {
        "past_positives": sampler.positives,
        "past_negatives": sampler.negatives,
    }
    test_vectors = assemble_features(test_df).withColumns(
        {k: lit(n).cast("bigint") for k, n in class_counts.items()}
    )
    if not all(class_counts.values()):
        return test_vectors.limit(0).withColumn("risk_score", lit(0.0)).drop("features")
    balanced = sampler.undersample(settings.training.positive_share)
    num_partitions = settings.partitions_for(balanced.positives + balanced.negatives)
    train_vectors = checkpoint_examples(
        assemble_features(balanced.rows()), WINDOW_KEYS, num_partitions
    )
    model = fit_gbt(train_vectors, TreeParams.untuned(settings.search), settings.seed)
    return with_probability(model, test_vectors, "risk_score").drop("features")
