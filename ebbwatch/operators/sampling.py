"""Exact-size stratified samples, splits and folds that preserve or rebalance class proportions.

Rows are randomly ordered within their class by a seeded hash of their keys. A sample is a prefix of
that order and a fold is every k-th row, so one ranking serves all of them, and results do not
depend on partitioning or task retries. ``sampleBy`` and ``randomSplit`` would give only approximate
sizes. Inputs are read several times, so pass a stored or materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode, lit, pmod, when

from ebbwatch.functions.numbers import seeded_hash
from ebbwatch.operators.ranking import with_row_number

_DRAW, _RANK = "_draw", "_class_rank"


def _is_positive() -> Column:
    return col("cancelled") == 1


def _by_class(positive_value: float, negative_value: float) -> Column:
    return when(_is_positive(), positive_value).otherwise(negative_value)


def _to_fraction(value: float) -> Fraction:
    """Convert a float to its exact decimal fraction, so 20% of 15 rows is 3 and not 3.0000001."""
    return Fraction(str(value))


def class_sizes(examples_df: DataFrame) -> tuple[int, int]:
    """Return the number of positive and negative examples."""
    return tuple(
        examples_df.agg(count_if(_is_positive()), count_if(~_is_positive())).first()
    )


def _with_random_rank(
    df: DataFrame,
    output_col: str,
    key_cols: Sequence[str],
    seed: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    hashed_df = df.withColumn(_DRAW, seeded_hash(seed, *key_cols))
    return with_row_number(hashed_df, output_col, [_DRAW, *key_cols], group_cols).drop(
        _DRAW
    )


def shuffle_rows(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Add ``position``, a 1-based row number in a random order determined by ``seed``."""
    return _with_random_rank(df, "position", key_cols, seed)


@dataclass(frozen=True)
class StratifiedSampler:
    """Stratified sampler over labelled examples, randomly ranked from 1 within each class."""

    ranked: DataFrame
    positives: int
    negatives: int

    @classmethod
    def of(
        cls, examples_df: DataFrame, key_cols: Sequence[str], seed: int
    ) -> StratifiedSampler:
        """Build a sampler from ``examples_df``, whose rows ``key_cols`` must uniquely identify."""
        return cls(
            _with_random_rank(examples_df, _RANK, key_cols, seed, ["cancelled"]),
            *class_sizes(examples_df),
        )

    def rows(self, **columns: Column) -> DataFrame:
        """Return the examples, adding any ``holdout`` or ``fold`` columns under the given names."""
        return self.ranked.withColumns(columns).drop(_RANK)

    def undersample(self, positive_fraction: float) -> StratifiedSampler:
        """Downsample negatives to reach ``positive_fraction``; keep all if there are too few."""
        fraction = _to_fraction(positive_fraction)
        num_negatives = min(
            self.negatives, floor(self.positives * (1 - fraction) / fraction)
        )
        sampled_df = self.ranked.filter(_is_positive() | (col(_RANK) <= num_negatives))
        return StratifiedSampler(sampled_df, self.positives, num_negatives)

    def holdout(self, fraction: float) -> Column:
        """Return a boolean column marking the holdout set: ``fraction`` per class, rounded up."""
        holdout_sizes = (
            ceil(size * _to_fraction(fraction))
            for size in (self.positives, self.negatives)
        )
        return col(_RANK) <= _by_class(*holdout_sizes)

    def fold(self, num_folds: int) -> Column:
        """Return the 0-based fold index. Within a class, fold sizes differ by at most one."""
        return pmod(col(_RANK) - 1, lit(num_folds)).cast("int")


def class_weights(examples_df: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight``: 1 for negatives, negatives / positives for positives."""
    num_positives, num_negatives = class_sizes(examples_df)
    return examples_df.withColumn(
        "weight", _by_class(num_negatives / max(num_positives, 1), 1.0)
    )


def oversample_minority_class(
    examples_df: DataFrame, key_cols: Sequence[str], positive_weight: float, seed: int
) -> DataFrame:
    """Replicate minority-class rows by class weight, for estimators without sample weights.

    A weight of 2.6 gives each positive two copies, and 60% of them a third.
    """
    replication_factor = _by_class(
        max(positive_weight, 1.0), max(1 / positive_weight, 1.0)
    )
    # Use the hash's low bits, which are independent of the high bits that decide the holdout split.
    random_uniform = seeded_hash(seed, *key_cols).bitwiseAND(2**20 - 1) / 2**20
    copies = array_repeat(
        lit(True), F.floor(replication_factor + random_uniform).cast("int")
    )
    return examples_df.withColumn("_copy", explode(copies)).drop("_copy")
