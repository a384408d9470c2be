"""Build class-balanced training examples with fold and holdout splits for the boosted models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import TrainingDataError
from ebbwatch.models.boosting import with_feature_vector
from ebbwatch.models.fitting import checkpoint_examples
from ebbwatch.operators.sampling import StratifiedSampler
from ebbwatch.operators.selection import ordered_feature_names, select_top_features
from ebbwatch.operators.window_features import (
    ACTIVITY_FLAG,
    MEASURED_FEATURES,
    MODEL_FEATURES,
    training_set,
)
from ebbwatch.operators.windows import WINDOW_KEYS, WindowGrid
from ebbwatch.settings import DEFAULT_SETTINGS, Settings
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import materialize_table


def require_both_classes(
    sampler: StratifiedSampler, min_count: int, unit_name: str
) -> None:
    """Raise ``TrainingDataError`` if either class has fewer than ``min_count`` members."""
    if min(sampler.positives, sampler.negatives) < min_count:
        raise TrainingDataError(
            f"training needs at least {min_count} {unit_name} of each class, but the log gives "
            f"{sampler.positives} with a cancellation and {sampler.negatives} without"
        )


@dataclass(frozen=True)
class TrainingExamples:
    """Training data before and after undersampling; ``balanced`` adds ``fold`` and ``held_out``."""

    grid: WindowGrid
    unbalanced: DataFrame
    balanced: DataFrame
    size: int
    partitions: int

    @classmethod
    def of(
        cls, log: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> TrainingExamples:
        """Build and materialize the examples so that later steps do not rescan the log."""
        spec = settings.training
        num_folds = settings.search.folds
        grid = WindowGrid.over(log, settings.windows)
        if grid.count == 0:
            raise TrainingDataError(
                f"no training window fits: the log must span {settings.windows.total_days} days"
            )
        unbalanced = materialize(
            training_set(log, grid, settings.pages, spec.include_inactive)
        )
        sampler = StratifiedSampler.of(unbalanced, WINDOW_KEYS, settings.seed)
        require_both_classes(sampler, num_folds, "examples")
        sampler = sampler.undersample(spec.positive_share)

        def with_splits(splitter: StratifiedSampler) -> DataFrame:
            return splitter.rows(
                fold=splitter.fold(num_folds),
                held_out=splitter.holdout(spec.holdout_share),
            )

        if spec.split_by_user:
            sampled_df = materialize(sampler.rows())
            user_labels = materialize(
                sampled_df.groupBy("user_id").agg(F.max("cancelled").alias("cancelled"))
            )
            user_sampler = StratifiedSampler.of(user_labels, ["user_id"], settings.seed)
            require_both_classes(user_sampler, num_folds, "users")
            balanced = sampled_df.join(
                with_splits(user_sampler).drop("cancelled"), "user_id"
            )
        else:
            balanced = with_splits(sampler)
        size = sampler.positives + sampler.negatives
        return cls(
            grid, unbalanced, materialize(balanced), size, settings.partitions_for(size)
        )

    def vectors(self, feature_cols: Sequence[str]) -> DataFrame:
        """Assemble the balanced examples' features into a vector and checkpoint for training."""
        assembled_df = with_feature_vector(self.balanced, feature_cols)
        selected_df = assembled_df.select(
            *WINDOW_KEYS, "cancelled", "fold", "held_out", "features"
        )
        return checkpoint_examples(selected_df, WINDOW_KEYS, self.partitions)


def rank_features(
    examples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the most informative model features, always including the activity flag."""
    top_k = settings.training.top_features
    return select_top_features(
        examples, MEASURED_FEATURES, top_k, always=[ACTIVITY_FLAG]
    )


def select_feature_names(
    examples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the feature names selected by ``rank_features``, in training table column order."""
    return ordered_feature_names(rank_features(examples, settings), MODEL_FEATURES)


def write_selected_examples(
    examples: DataFrame, out_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the keys, label and selected features of ``examples``, and return the ranking."""
    ranking = materialize(rank_features(examples, settings))
    feature_cols = ordered_feature_names(ranking, MODEL_FEATURES)
    materialize_table(
        examples.select(*WINDOW_KEYS, "cancelled", *feature_cols), out_dir, "examples"
    )
    return ranking
