"""A neural network classifier for daily sequences.

Uses Spark ML's multilayer perceptron on the flattened time steps. Sequences are fixed-length and
right-aligned, so each input always refers to the same relative day. Training is full-batch: each
epoch sums the gradient over all partitions and then updates the weights once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    exp,
    flatten,
    inline,
    lit,
    log,
)

from ebbwatch.models.fitting import (
    run_concurrently,
    checkpoint_examples,
    with_probability,
)
from ebbwatch.operators.sampling import class_sizes, oversample_minority_class
from ebbwatch.operators.sequences import SequenceScaler
from ebbwatch.settings import SequenceSpec, Settings

# Listening time, sessions and the mask.
INPUTS_PER_STEP = 3
# The training curve is built from warm-started stages of this many epochs.
EPOCHS_PER_STAGE = 5


@dataclass(frozen=True)
class InputLayer:
    """A non-trainable preprocessing layer that standardizes and log-scales the time steps.

    A single outlier account can dominate the standard deviation, leaving all other standardized
    values nearly identical and the network with little signal. To avoid this, each value is offset
    by the inactive-day baseline and divided by ``units``, the scale of a typical active day.
    """

    scaler: SequenceScaler
    units: Mapping[str, float]

    @classmethod
    def fit(cls, sequences: DataFrame) -> InputLayer:
        """Fit on training sequences, using the geometric mean for robustness to outliers."""
        scaler = SequenceScaler.fit(sequences)
        active_df = (
            scaler.transform(sequences).select(inline("steps")).filter(col("mask") == 1)
        )
        geometric_means = [
            coalesce(exp(avg(log(col(name) - baseline))), lit(1.0)).alias(name)
            for name, baseline in scaler.silent_day.items()
        ]
        return cls(scaler, active_df.agg(*geometric_means).first().asDict())

    def transform(self, sequences: DataFrame) -> DataFrame:
        """Replace ``steps`` with the ``features`` vector used as the network's input."""

        def encode_step(step: Column) -> Column:
            baselines = self.scaler.silent_day.items()
            scaled = [
                (step[name] - baseline) / self.units[name]
                for name, baseline in baselines
            ]
            return array(*map(asinh, scaled), step["mask"])

        vector = array_to_vector(flatten(F.transform("steps", encode_step)))
        return (
            self.scaler.transform(sequences)
            .withColumn("features", vector)
            .drop("steps")
        )


@dataclass(frozen=True)
class SequenceModel:
    """A fitted network and the input layer that holds its training statistics."""

    inputs: InputLayer
    network: MultilayerPerceptronClassificationModel

    def score(self, sequences: DataFrame, output_col: str = "score") -> DataFrame:
        """Replace ``steps`` with the predicted cancellation probability."""
        features_df = self.inputs.transform(sequences)
        return with_probability(self.network, features_df, output_col).drop("features")


@dataclass(frozen=True)
class SequenceTrainer:
    """Trains the network on preprocessed, approximately class-balanced labeled sequences."""

    examples: DataFrame
    inputs: InputLayer
    positive_weight: float
    spec: SequenceSpec
    seed: int

    @classmethod
    def of(
        cls,
        sequences: DataFrame,
        keys: Sequence[str],
        inputs: InputLayer,
        settings: Settings,
    ) -> SequenceTrainer:
        """Create a trainer from ``sequences``, which must contain both classes.

        The minority class is oversampled because the network does not support sample weights.
        """
        positives, negatives = class_sizes(sequences)
        positive_weight = negatives / positives
        features_df = inputs.transform(sequences.select(*keys, "cancelled", "steps"))
        balanced_df = oversample_minority_class(
            features_df, keys, positive_weight, settings.seed
        )
        num_partitions = settings.partitions_for(2 * max(positives, negatives))
        examples = checkpoint_examples(balanced_df, keys, num_partitions)
        return cls(examples, inputs, positive_weight, settings.sequences, settings.seed)

    def fit(
        self, epochs: int | None = None, weights: Vector | None = None
    ) -> SequenceModel:
        """Train the network, defaulting to ``spec.passes`` epochs and seeded initial weights."""
        classifier = MultilayerPerceptronClassifier(
            labelCol="cancelled",
            layers=[self.spec.steps * INPUTS_PER_STEP, *self.spec.hidden_layers, 2],
            maxIter=epochs or self.spec.passes,
            seed=self.seed,
        )
        if weights is not None:
            classifier.setInitialWeights(weights)
        return SequenceModel(self.inputs, classifier.fit(self.examples))

    def snapshots(self, parallelism: int) -> list[SequenceModel]:
        """Return a model snapshot for each epoch, at a cost linear in the number of epochs.

        Spark ML does not expose weights during a fit, so training runs in short warm-started
        stages, and each snapshot is a refit from the start of its stage that stops at that epoch.
        Optimizer state resets between stages, so the loss falls more slowly than in one ``fit``.
        """
        spark, models = self.examples.sparkSession, []
        while remaining := self.spec.passes - len(models):
            resume = partial(
                self.fit, weights=models[-1].network.weights if models else None
            )
            models += run_concurrently(
                spark,
                resume,
                range(1, min(remaining, EPOCHS_PER_STAGE) + 1),
                parallelism,
            )
        return models
