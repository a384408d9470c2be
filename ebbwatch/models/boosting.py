"""Training and cross-validation of gradient-boosted trees (GBT) with logistic loss."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, median_low

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from ebbwatch.models.fitting import run_concurrently, with_probability
from ebbwatch.operators.encoding import align_features
from ebbwatch.operators.reshape import union_by_name
from ebbwatch.settings import SearchSpec


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of a GBT model."""

    trees: int
    max_depth: int
    learning_rate: float
    min_leaf: int
    row_share: float
    feature_share: float
    positive_weight: float
    min_gain: float

    @classmethod
    def draw(cls, space: SearchSpec, seed: int, trial_no: int) -> TreeParams:
        """Sample hyperparameters from the search space, with a log-uniform learning rate.

        The result is deterministic for a given seed and trial number.
        """
        rng = random.Random(f"{seed}:{trial_no}")
        return cls(
            trees=rng.choice(space.trees),
            max_depth=rng.randint(*space.max_depth),
            learning_rate=math.exp(rng.uniform(*map(math.log, space.learning_rate))),
            min_leaf=rng.randint(*space.min_leaf),
            row_share=rng.uniform(*space.row_share),
            feature_share=rng.uniform(*space.feature_share),
            positive_weight=rng.uniform(*space.positive_weight),
            min_gain=rng.uniform(*space.min_gain),
        )

    @classmethod
    def untuned(cls, space: SearchSpec) -> TreeParams:
        """Return defaults: the search space's smallest model with its highest learning rate."""
        return cls(
            trees=min(space.trees),
            max_depth=min(space.max_depth),
            learning_rate=max(space.learning_rate),
            min_leaf=median_low(space.min_leaf),
            row_share=fmean(space.row_share),
            feature_share=fmean(space.feature_share),
            positive_weight=min(space.positive_weight),
            min_gain=min(space.min_gain),
        )


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into a ``features`` vector.

    Casting to single precision drops the low-order bits of sums, which depend on summation order.
    A user then takes the same path through a tree in both batch and streaming scoring.
    """
    values = array(*features).cast("array<float>")
    return align_features(df, features).withColumn("features", array_to_vector(values))


def fit_gbt(
    examples: DataFrame, params: TreeParams, seed: int
) -> GBTClassificationModel:
    """Fit a GBT classifier on examples with a ``features`` vector and a ``cancelled`` label."""
    weight = when(col("cancelled") == 1, params.positive_weight).otherwise(1.0)
    classifier = GBTClassifier(
        labelCol="cancelled",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        minInstancesPerNode=params.min_leaf,
        minInfoGain=params.min_gain,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.feature_share)),
        seed=seed,
    )
    return classifier.fit(examples.withColumn("weight", weight))


def holdout_scores(examples: DataFrame, params: TreeParams, seed: int) -> DataFrame:
    """Score the ``held_out`` examples with a model fitted on the remaining examples."""
    model = fit_gbt(examples.filter(~col("held_out")), params, seed)
    return with_probability(model, examples.filter("held_out")).drop("features")


def out_of_fold_scores(
    examples: DataFrame,
    candidates: Sequence[TreeParams],
    folds: int,
    seed: int,
    parallelism: int,
) -> DataFrame:
    """For each ``candidate``, score every example with a model fitted on the other folds."""

    def score_fold(task: tuple[int, int]) -> DataFrame:
        candidate, fold = task
        model = fit_gbt(
            examples.filter(col("fold") != fold), candidates[candidate], seed
        )
        scored_df = with_probability(model, examples.filter(col("fold") == fold))
        return scored_df.select(
            lit(candidate).alias("candidate"), "fold", "cancelled", "score"
        )

    tasks = itertools.product(range(len(candidates)), range(folds))
    return union_by_name(
        run_concurrently(examples.sparkSession, score_fold, tasks, parallelism)
    )
