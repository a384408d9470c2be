"""Compare the boosted ensemble with the sequence network and recommend a model family.

The holdout metrics of the two standalone jobs are not comparable: they predict different labels for
different users, and the sequence job's inputs extend right up to the cancellation. Here both
families use the same windows, labels and holdout users, and only data from before the label period.
The ensemble is the smallest in the hyperparameter search space, so its cost is a lower bound for
``train``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbwatch.models.network import InputLayer, SequenceTrainer
from ebbwatch.operators.metrics import validation_metrics
from ebbwatch.operators.sequences import window_sequences
from ebbwatch.operators.windows import WINDOW_KEYS
from ebbwatch.plans.examples import TrainingExamples
from ebbwatch.plans.training import fit_untuned, evaluate_holdout
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize, temporary_tables

# Families whose ROC AUCs are within this tolerance are treated as tied; the faster is recommended.
AUC_TOLERANCE = 0.01

_SCHEMA = (
    "family string, holdout_rows bigint, holdout_auc double, precision_value double, "
    "recall_value double, weighted_loss double, accuracy double, layout string, model_size bigint, "
    "fit_seconds double, score_seconds double, recommended boolean"
)


@dataclass(frozen=True)
class _FittedCandidate:
    """A fitted model's lazy holdout scores, architecture summary, and tree node or weight count."""

    scores: DataFrame
    layout: str
    size: int


@temporary_tables()
def compare_model_families(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each family's holdout metrics, model size and run times, and a recommendation flag."""
    training_spec = replace(
        settings.training, split_by_user=True, include_inactive=False
    )
    sequence_spec = replace(settings.sequences, steps=settings.windows.observe_days)
    settings = replace(settings, training=training_spec, sequences=sequence_spec)
    examples = TrainingExamples.of(log, settings)
    is_holdout = col("held_out")
    labels = examples.balanced.select(*WINDOW_KEYS, "cancelled", is_holdout)
    sequences = materialize(
        window_sequences(log, examples.grid).join(labels, list(WINDOW_KEYS))
    )

    def fit_boosted_ensemble() -> _FittedCandidate:
        train_examples = replace(
            examples, balanced=examples.balanced.filter(~is_holdout)
        )
        ensemble = fit_untuned(train_examples, settings)
        scores = ensemble.score(examples.balanced.filter(is_holdout))
        num_nodes = sum(member.totalNumNodes for member in ensemble.members.values())
        num_trees = ensemble.fitted_with["trees"]
        max_depth = ensemble.fitted_with["max_depth"]
        layout = (
            f"{len(ensemble.members)} members of {num_trees} trees, depth {max_depth}"
        )
        return _FittedCandidate(
            scores.withColumnRenamed("risk_score", "score"), layout, num_nodes
        )

    def fit_sequence_network() -> _FittedCandidate:
        train_df = sequences.filter(~is_holdout)
        model = SequenceTrainer.of(
            train_df, WINDOW_KEYS, InputLayer.fit(train_df), settings
        ).fit()
        scores = model.score(sequences.filter(is_holdout))
        layout = f"layers {model.network.getLayers()}, {sequence_spec.passes} passes"
        return _FittedCandidate(scores, layout, len(model.network.weights))

    results = [
        _evaluate_candidate("boosted_ensemble", fit_boosted_ensemble, settings),
        _evaluate_candidate("sequence_network", fit_sequence_network, settings),
    ]
    auc_threshold = max(result["holdout_auc"] for result in results) - AUC_TOLERANCE
    recommended = min(
        (result for result in results if result["holdout_auc"] >= auc_threshold),
        key=lambda result: result["fit_seconds"] + result["score_seconds"],
    )
    records = [result | {"recommended": result is recommended} for result in results]
    return create_local_dataframe(log.sparkSession, records, _SCHEMA)


def _evaluate_candidate(
    family: str, fit: Callable[[], _FittedCandidate], settings: Settings
) -> dict:
    fit_start = time.monotonic()
    candidate = fit()
    fit_end = time.monotonic()
    scores = materialize(candidate.scores.select("cancelled", "score"))
    score_end = time.monotonic()
    holdout = evaluate_holdout(scores, settings)
    metrics = validation_metrics(scores).first()
    return {
        "family": family,
        "holdout_rows": metrics.positives + metrics.negatives,
        "holdout_auc": holdout.auc,
        "precision_value": holdout.precision,
        "recall_value": holdout.recall,
        "weighted_loss": metrics.weighted_loss,
        "accuracy": metrics.accuracy,
        "layout": candidate.layout,
        "model_size": candidate.size,
        "fit_seconds": fit_end - fit_start,
        "score_seconds": score_end - fit_end,
    }
