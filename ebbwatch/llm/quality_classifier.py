"""A quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by the log-count ratio of the two classes, computed over all examples. A linear hinge-loss
model is fitted to a bounded sample of the examples by dual coordinate descent (Hsieh et al., 2008),
and Platt scaling converts its margin to a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from ebbwatch.functions.numbers import sigmoid
from ebbwatch.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, run_bounds, mix64
from ebbwatch.llm.tasks import Batches, map_partitions, map_texts, pieces
from ebbwatch.llm.texts import TextBatch, doc_id, text_or_empty
from ebbwatch.sources.scratch import materialize

# Each feature family (words and word shapes) is hashed into 2**FAMILY_BITS buckets.
FAMILY_BITS = 17
FEATURES = 2 << FAMILY_BITS
MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 2

# Byte classes for word shapes: uppercase, digits, and lowercase or non-ASCII each form one class.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class FitSettings:
    """Training settings for the classifier.

    Coordinate descent runs in a single task, on a seeded sample of at most ``sample_rows`` examples
    that is truncated once it reaches ``sample_entries`` sparse entries (12 bytes each). Up to
    ``broadcast_labels`` labels use a broadcast join; more use a shuffle join, with the same result.
    """

    smoothing: float = 1.0
    penalty: float = 1.0
    passes: int = 30
    tolerance: float = 0.05
    sample_rows: int = 10_000
    sample_entries: int = 12_000_000
    broadcast_labels: int = 2_000_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log-odds of label 1 over a text's normalised binary features."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for the ``text`` of each input row.

        Null text is treated as empty and scored by the intercept alone. Other columns are ignored.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        def compute_margins(batch: pa.RecordBatch) -> list:
            row_indices, features, values = _indicators(TextBatch.of(batch["text"]))
            dot_products = np.bincount(
                row_indices, values * weights.value[features], batch.num_rows
            )
            return [batch["doc_id"], dot_products + intercept]

        texts_df = docs.select(doc_id(), text_or_empty())
        margins_df = map_texts(
            texts_df, compute_margins, "doc_id bigint, margin double"
        )
        return margins_df.select("doc_id", sigmoid(col("margin")).alias("score"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
) -> QualityModel:
    """Train a classifier to predict ``labels`` (``doc_id``, ``label``) from the text of ``docs``.

    Null ids and labels other than 0 and 1 are ignored. Labels are deduplicated by id, and ids with
    conflicting labels are dropped. Every row of ``docs`` with a labelled id is a training example.
    If there are no examples, the model scores every document 0.5.
    """
    labels = materialize(
        labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(doc_id())
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .withColumn("label", col("label").cast("int"))
    )
    texts_df = docs.select(doc_id(), text_or_empty())
    lookup_df = (
        broadcast(labels) if labels.count() <= settings.broadcast_labels else labels
    )
    ratios = _log_count_ratios(texts_df.join(lookup_df, "doc_id"), settings.smoothing)

    sample_key = xxhash64(lit(settings.seed), "doc_id")
    sampled_labels = broadcast(labels.orderBy(sample_key).limit(settings.sample_rows))
    sample_df = (
        texts_df.join(sampled_labels, "doc_id")
        .repartition(1)
        .sortWithinPartitions(sample_key, "text")
    )
    fit_partition = functools.partial(_fit_sample, ratios=ratios, settings=settings)
    model_rows = map_partitions(
        sample_df, fit_partition, "weights binary, intercept double"
    ).collect()
    if not model_rows:
        return QualityModel(np.zeros(FEATURES), 0.0)
    return QualityModel(np.frombuffer(model_rows[0].weights), model_rows[0].intercept)


def _word_shapes(texts: TextBatch, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first, middle and last byte class, and whether it repeats the previous word."""
    words = texts.words
    shapes = np.zeros(len(word_hashes) + 1, np.uint64)
    shapes[1:-1] = word_hashes[1:] == word_hashes[:-1]
    shapes[words.bounds] = 0
    shapes = shapes[:-1]
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASS[texts.data[byte_offsets]]
    return mix64(shapes)


def _indicators(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram features as (row index, feature index, value) arrays, sorted by row.

    Each feature family is L2-normalised within a row.
    """
    word_hashes = texts.word_hashes()
    word_rows = texts.words.owners
    families = (
        (word_hashes, MAX_WORD_NGRAM),
        (_word_shapes(texts, word_hashes), MAX_SHAPE_NGRAM),
    )
    keys = []
    for family, (unigrams, max_n) in enumerate(families):
        ngrams = unigrams
        prefix = (2 * word_rows + family) << FAMILY_BITS
        for offset in range(max_n):
            if offset:
                ngrams = mix64(ngrams[:-1] * GOLDEN_RATIO_64 + unigrams[offset:])
            ngram_keys = prefix[offset:] | (ngrams >> (64 - FAMILY_BITS)).view(np.int64)
            keys.append(ngram_keys[word_rows[offset:] == word_rows[: len(ngrams)]])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_bounds(keys)[:-1]]
    sizes = np.diff(run_bounds(keys >> FAMILY_BITS))
    return (
        keys >> (FAMILY_BITS + 1),
        keys & (FEATURES - 1),
        np.repeat(sizes**-0.5, sizes),
    )


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0."""

    def count_features(batches: Batches) -> Iterator[list]:
        counts = np.zeros(2 * FEATURES, np.int64)
        for batch in pieces(batches):
            row_indices, features, _ = _indicators(TextBatch.of(batch["text"]))
            np.add.at(
                counts, batch["label"].to_numpy()[row_indices] * FEATURES + features, 1
            )
        nonzero_indices = np.flatnonzero(counts)
        yield [nonzero_indices, counts[nonzero_indices]]

    partial_counts = map_partitions(
        examples.select("text", "label"), count_features, "cell int, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((2, FEATURES), float(smoothing))
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0])


def _fit_sample(
    batches: Batches, ratios: np.ndarray, settings: FitSettings
) -> Iterator[list]:
    """Fit the SVM on the sample, then scale its weights by the log-count ratios and Platt slope."""
    rows, labels, n_entries = [], [], 0
    for batch in pieces(batches):
        if n_entries >= settings.sample_entries:
            continue
        row_indices, features, values = _indicators(TextBatch.of(batch["text"]))
        row_offsets = counts_to_offsets(
            np.bincount(row_indices, minlength=batch.num_rows)
        )[1:-1]
        scaled_values = values * ratios[features]
        rows += zip(
            np.split(features.astype(np.int32), row_offsets),
            np.split(scaled_values, row_offsets),
        )
        labels += batch["label"].to_pylist()
        n_entries += len(features) + batch.num_rows
    if rows:
        signed_labels = 2.0 * np.array(labels) - 1
        weights, bias = dual_coordinate_descent(rows, signed_labels, FEATURES, settings)
        margins = np.array(
            [weights[features] @ values + bias for features, values in rows]
        )
        slope, intercept = _fit_sigmoid(margins, signed_labels > 0)
        yield [[(slope * weights * ratios).tobytes()], [slope * bias + intercept]]


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    n_features: int,
    settings: FitSettings,
) -> tuple[np.ndarray, float]:
    """Return weights and bias minimising half their squared L2 norm plus ``penalty`` times hinge loss.

    Each row is a sparse vector of (distinct feature indices, values), and each label is 1 or -1.
    Each step solves the dual problem exactly for one row's Lagrange multiplier.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.passes):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signed_labels[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / hessian_diag[i], 0.0), settings.penalty
            )
            if new_alpha != alphas[i]:
                step = (new_alpha - alphas[i]) * signed_labels[i]
                weights[features] += step * values
                bias += step
                alphas[i] = new_alpha
                max_violation = max(max_violation, abs(gradient))
        if max_violation < settings.tolerance:
            break
    return weights, bias


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to smoothed targets using Newton's method."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ params / 2)
        hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(2)
        params -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge * params
        )
    return params
