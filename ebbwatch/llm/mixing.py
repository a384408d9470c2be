"""Mix sources according to target weights and distribute the result across shuffled shards.

Each source's documents are sorted in a seeded random order, repeated for as many epochs as its
target requires, and split into blocks of a fixed number of words. A binary tree divides the
sources' exact block quotas among the shards: at each node, a multivariate hypergeometric draw sets
how many of each source's blocks go to the left child. A permutation of the source's blocks selects
those blocks, and each shard is shuffled independently. Shard composition matches a global shuffle
of all blocks, but any task can compute any block's shard from the seed alone.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
    xxhash64,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.arrays import counts_to_offsets
from ebbwatch.llm.offsets import with_offsets
from ebbwatch.llm.tasks import ship_library
from ebbwatch.llm.texts import doc_id, text_or_empty, word_count
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

# NumPy's hypergeometric sampler requires fewer than 10**9 items, so larger mixes use larger blocks.
_MAX_BLOCKS = 500_000_000

# A mapping of source name to weight, or a function from the sorted source names to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Iterable[float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix targets ``volume`` times the corpus word count, with at most ``max_epochs`` epochs of
    any source. The plan stores a few values per source and is sent to every task, so exceeding
    ``max_sources`` raises an error rather than truncating the plan.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 4096
    shard_words: int = 250_000
    seed: int = 0
    max_sources: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.volume, self.seed) < 0:
            raise SettingsError("volume and seed must not be negative")
        if min(self.max_epochs, self.block_words, self.shard_words) <= 0:
            raise SettingsError(
                "max_epochs, block_words and shard_words must be positive"
            )


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sorted sources."""
    return lambda sources: itertools.islice(itertools.cycle(pattern), len(sources))


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other shares."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


@dataclass(frozen=True)
class SplittingTree:
    """Assigns ``quotas[i]`` blocks of source ``i`` to shards whose sizes differ by at most one."""

    quotas: np.ndarray
    shards: int
    seed: int

    def shard_of(self, source_ids: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return each block's shard ID, sampling only the tree nodes on these blocks' paths."""
        ranks = self._permuted(source_ids, block_ids)
        shard_ids = np.empty(len(block_ids), np.int64)
        total_blocks = int(self.quotas.sum())
        stack = [(0, self.shards, self.quotas, np.arange(len(block_ids)))]
        while stack:
            low, high, quotas, indices = stack.pop()
            if high - low == 1 or not len(indices):
                shard_ids[indices] = low
                continue
            mid = (low + high) // 2
            left_size = (
                mid * total_blocks // self.shards - low * total_blocks // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_quotas = rng.multivariate_hypergeometric(quotas, left_size)
            is_right = ranks[indices] >= left_quotas[source_ids[indices]]
            right_indices = indices[is_right]
            ranks[right_indices] -= left_quotas[source_ids[right_indices]]
            stack += [
                (low, mid, left_quotas, indices[~is_right]),
                (mid, high, quotas - left_quotas, right_indices),
            ]
        return shard_ids

    def _permuted(self, source_ids: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return each block's rank under a seeded affine permutation of its source's blocks."""
        ranks = np.empty(len(block_ids), np.int64)
        for source_id in np.unique(source_ids).tolist():
            quota = int(self.quotas[source_id])
            mask = source_ids == source_id
            stride, shift = np.random.default_rng([self.seed, source_id]).integers(
                quota, size=2
            )
            while math.gcd(stride, quota) != 1:
                stride += 1
            ranks[mask] = (block_ids[mask] * stride + shift) % quota
        return ranks


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the shard assignments for each input row, without shuffling any text.

    The columns are ``doc_id``, ``source``, ``size`` and ``source_size`` (both in words), the
    source's ``target``, and ``shards``, which has one entry per sampled copy. Documents are never
    split, so a source deviates from its target by at most half a document.

    Sources are sorted by code point, with null treated as a source that sorts last. A source with
    no configured weight gets weight 0. Texts with no words, including null, are never sampled. IDs
    may be null or duplicated, duplicate rows count separately, and other columns are ignored. The
    result depends only on the rows and settings, not on row order or partitioning.
    """
    metadata_df = materialize(_add_size_and_hash(docs, settings, doc_id()))
    assigned_df = _assign_shards(metadata_df, metadata_df, settings)
    size = col("amount").alias("size")
    return assigned_df.select(
        "doc_id", "source", size, "source_size", "target", "shards"
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings, shard: str | None = None
) -> DataFrame:
    """Sample ``docs`` as planned by ``plan_mix``, partition by shard and shuffle within each shard.

    All columns are preserved. If ``shard`` is given, a column of that name holds the shard ID.
    """
    metadata_df = materialize(_add_size_and_hash(docs, settings))
    assigned_df = _assign_shards(
        _add_size_and_hash(docs, settings, struct("*").alias("row")),
        metadata_df,
        settings,
    )
    exploded_df = assigned_df.select(
        "row", "draw", posexplode_outer("shards").alias("epoch", "shard")
    )
    shuffled_df = (
        exploded_df.filter(col("shard").isNotNull())
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("draw", "epoch"))
    )
    row = col("row").withField(shard, col("shard")) if shard else col("row")
    return shuffled_df.select(row.alias("row")).select("row.*")


def _add_size_and_hash(
    docs: DataFrame, settings: MixSettings, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        *extra_cols,
        col("source").cast("string").alias("source"),
        word_count().alias("amount"),
        xxhash64(lit(settings.seed), doc_id(), text_or_empty()).alias("draw"),
    )


def _compute_source_targets(
    metadata_df: DataFrame, settings: MixSettings
) -> list[dict]:
    """Return the ID, name, word count and target word count of each source."""
    totals_df = metadata_df.groupBy("source").agg(F.sum("amount"))
    sizes = dict(totals_df.limit(settings.max_sources + 1).collect())
    if len(sizes) > settings.max_sources:
        raise SettingsError(
            f"there are more sources than max_sources ({settings.max_sources})"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight_spec = settings.weights
    weights = (
        weight_spec(names)
        if callable(weight_spec)
        else (weight_spec.get(name, 0) for name in names)
    )
    weights = list(map(Fraction, weights))
    if len(weights) != len(names) or any(weight < 0 for weight in weights):
        raise SettingsError("every source needs a weight of 0 or more")
    caps = [Fraction(settings.max_epochs) * sizes[name] for name in names]
    targets = allocate_capped_shares(
        Fraction(settings.volume) * sum(sizes.values()), weights, caps
    )
    return [
        {
            "group": source_id,
            "name": name,
            "source_size": sizes[name],
            "target": float(target),
        }
        for source_id, (name, target) in enumerate(zip(names, targets))
    ]


def _assign_shards(
    df: DataFrame, metadata_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards`` to the output of ``_add_size_and_hash``."""
    spark = df.sparkSession
    sources = _compute_source_targets(metadata_df, settings)
    targets = np.array([source["target"] for source in sources])
    block_words = max(settings.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    num_shards = max(
        1, math.ceil(targets.sum() / max(settings.shard_words, block_words))
    )
    tree = SplittingTree(quotas, num_shards, settings.seed)
    ship_library(spark)

    @arrow_udf("array<bigint>")
    def lookup_shards(source_ids: pa.Array, block_ids: pa.Array) -> pa.Array:
        copy_counts = block_ids.value_lengths().to_numpy()
        shard_ids = tree.shard_of(
            np.repeat(source_ids.to_numpy(), copy_counts),
            block_ids.flatten().to_numpy(),
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(copy_counts).astype(np.int32), shard_ids
        )

    sources_df = create_local_dataframe(
        spark, sources, "group int, name string, source_size bigint, target double"
    )
    join_condition = col("source").eqNullSafe(col("name"))
    offsets_df = with_offsets(
        df.join(broadcast(sources_df), join_condition, "left"),
        metadata_df.join(broadcast(sources_df), join_condition, "left"),
        {source["group"]: source["source_size"] for source in sources},
    )
    size = col("amount")
    epochs = sequence(lit(0), lit(math.ceil(settings.max_epochs) - 1))
    starts = transform(epochs, lambda epoch: epoch * col("source_size") + col("before"))
    sampled_starts = F.filter(
        starts, lambda start: (size > 0) & (start + size / 2 < col("target"))
    )
    block_ids = transform(sampled_starts, lambda start: floor(start / block_words))
    return offsets_df.withColumn("shards", lookup_shards("group", block_ids))
