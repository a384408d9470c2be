"""Random search for the GBT hyperparameters with the best cross-validated ROC AUC.

Each completed trial is persisted immediately. A restarted search loads those records and resumes
from the next trial with the remaining time budget.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import fmean

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ebbwatch.functions.aggregates import fingerprint
from ebbwatch.models.boosting import TreeParams, out_of_fold_scores
from ebbwatch.operators.metrics import roc_auc
from ebbwatch.settings import Settings
from ebbwatch.sources import files
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """A completed trial. ``spent_seconds`` is the cumulative search time when it finished."""

    trial_no: int
    params: TreeParams
    fold_aucs: list[float | None]
    spent_seconds: float

    @classmethod
    def from_record(cls, record: dict) -> Trial:
        return cls(**{**record, "params": TreeParams(**record["params"])})

    @property
    def mean_auc(self) -> float:
        """Mean AUC over the folds that contain both classes."""
        return fmean(auc for auc in self.fold_aucs if auc is not None)


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, preferring the earliest on a tie."""
    return max(trials, key=lambda trial: (trial.mean_auc, -trial.trial_no))


def search_params(
    examples: DataFrame, features: Sequence[str], settings: Settings, folder: str
) -> list[Trial]:
    """Run trials until the trial or time budget is exhausted, and save the best as ``best.json``.

    ``examples`` must have key columns, ``cancelled``, ``fold`` and the ``features`` vector.
    """
    spark = examples.sparkSession
    space = settings.search
    metadata = _study_fingerprint(examples, features, settings)
    study_dir = (
        f"{folder}/study-{hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]}"
    )
    files.write_json(spark, f"{study_dir}/study.json", metadata)

    def get_trial_path(trial_no: int) -> str:
        return f"{study_dir}/trial-{trial_no:04}.json"

    trials: list[Trial] = []
    while record := files.read_json(spark, get_trial_path(len(trials) + 1)):
        trials.append(Trial.from_record(record))

    elapsed = trials[-1].spent_seconds if trials else 0.0
    parallel_trials = max(1, settings.training.parallel_fits // space.folds)
    while len(trials) < space.trials and elapsed < space.seconds:
        trial_nos = range(
            len(trials) + 1, min(len(trials) + parallel_trials, space.trials) + 1
        )
        candidates = [
            TreeParams.draw(space, settings.seed, trial_no) for trial_no in trial_nos
        ]
        start_time = time.monotonic()
        aucs = cross_validate(examples, candidates, settings)
        elapsed += time.monotonic() - start_time
        for trial_no, params, fold_aucs in zip(trial_nos, candidates, aucs):
            trials.append(Trial(trial_no, params, fold_aucs, elapsed))
            files.write_json(spark, get_trial_path(trial_no), asdict(trials[-1]))

    files.write_json(spark, f"{folder}/best.json", asdict(best_trial(trials)))
    return trials


def cross_validate(
    examples: DataFrame, candidates: Sequence[TreeParams], settings: Settings
) -> list[list[float | None]]:
    """Return each candidate's exact ROC AUC on each fold."""
    folds = settings.search.folds
    parallelism = settings.training.parallel_fits
    oof_df = materialize(
        out_of_fold_scores(examples, candidates, folds, settings.seed, parallelism)
    )
    aucs: list[list[float | None]] = [[None] * folds for _ in candidates]
    for row in roc_auc(oof_df, ["candidate", "fold"]).collect():
        aucs[row.candidate][row.fold] = row.auc
    return aucs


def _study_fingerprint(
    examples: DataFrame, features: Sequence[str], settings: Settings
) -> dict:
    """Describe the inputs that determine a trial's AUCs. Trials are reused only if all match."""
    checksum_expr = fingerprint(
        *examples.drop("features").columns, vector_to_array("features")
    )
    num_examples, checksum = examples.agg(count("*"), checksum_expr).first()
    space = asdict(settings.search)
    return {
        "examples": num_examples,
        "fingerprint": str(checksum),
        "features": list(features),
        "space": {
            name: space[name] for name in space if name not in ("trials", "seconds")
        },
        "seed": settings.seed,
        "fit_partitions": settings.partitions_for(num_examples),
    }


def trials_to_df(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, AUCs and an ``is_best`` flag."""
    best = best_trial(trials)
    fold_columns = [f"auc_{fold}" for fold in range(len(best.fold_aucs))]
    records = [
        {
            "trial_no": trial.trial_no,
            **asdict(trial.params),
            **dict(zip(fold_columns, trial.fold_aucs)),
            "mean_auc": trial.mean_auc,
            "is_best": trial is best,
        }
        for trial in trials
    ]
    schema = [
        "trial_no int, trees int, max_depth int, learning_rate double, min_leaf int",
        "row_share double, feature_share double, positive_weight double",
        *(f"{name} double" for name in fold_columns),
        "mean_auc double, is_best boolean",
    ]
    return create_local_dataframe(spark, records, ", ".join(schema))
