"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

1. Identical texts are collapsed into one *node*, and each node gets one key per signature band.
2. The smallest node ID with a given key is that key's *hub*. All nodes that share a key with a hub
   form its neighbourhood, so a pair that collides in many bands is still compared about once.
3. Each task verifies a neighbourhood, or one block of a large neighbourhood plus the hub, and emits
   only enough edges to connect its matches. Connected components turn the edges into clusters.
4. In a multi-block neighbourhood, a node outside the largest cluster may have missed a match in
   another block. It is verified against every node not pruned by an upper bound on similarity. As
   a result no edge is lost, no task processes more than two blocks at a time, and pages that share
   only boilerplate are not compared with each other.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.arrays import run_bounds
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.prob_minhash import Shingles
from ebbwatch.llm.tasks import (
    map_text_groups,
    map_texts,
    materialize_narrow,
    repartition_narrow,
)
from ebbwatch.llm.texts import TextBatch, doc_id, text_or_empty
from ebbwatch.sources.scratch import materialize

# Floating-point tolerance, so that a similarity exactly at the threshold still passes.
_ROUNDING = 1e-9
# More novelty tiers means verifying fewer pairs that the similarity bound could have pruned.
_MAX_TIERS = 64


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their shingles is at least
    ``threshold``. Shingles are weighted by their frequency in the text. LSH misses a pair with
    similarity ``s`` with probability ``(1 - s**rows) ** bands``: by default, 3 in a million at the
    threshold. A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever
    limit is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    block_texts: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.rows,
            self.block_texts,
            self.block_shingles,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )

    @classmethod
    def for_threshold(cls, threshold: float) -> NearDedupSettings:
        """Return settings whose false negative rate at ``threshold`` is at most the default's."""
        settings = cls(threshold=threshold)
        collision_prob = cls.threshold**cls.rows
        if threshold >= cls.threshold:
            return settings
        rows = max(1, round(math.log(collision_prob, threshold)))
        bands = math.ceil(cls.bands * math.log(1 - collision_prob, 1 - threshold**rows))
        return replace(settings, bands=bands, rows=rows)


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    A cluster is a connected component of matching texts, identified by its smallest ``doc_id``.
    Words are compared exactly. Texts shorter than a shingle match only texts with the same words,
    and all texts with no words, including null, form one cluster. IDs may be null or duplicated,
    repeated rows count as duplicates of each other, and other columns are ignored.
    """
    hashed_df, clusters_df = _assign_clusters(docs, settings)
    return hashed_df.join(clusters_df.drop("doc_id"), "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, choosing the smallest ID (nulls last)."""
    _, clusters_df = _assign_clusters(docs, settings)
    canonical_df = clusters_df.filter("leads").select(
        struct("digest", "doc_id").alias("key")
    )
    return (
        docs.select(
            struct(_text_digest(), doc_id()).alias("key"), struct("*").alias("row")
        )
        .join(canonical_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _text_digest() -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _assign_clusters(
    docs: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of each input row and the cluster assignment of each digest.

    An assignment includes the digest's smallest ``doc_id`` and ``leads``, which marks the
    cluster's canonical digest.
    """
    hashed_df = materialize(
        map_texts(
            docs.select(doc_id(), _text_digest(), text_or_empty()),
            functools.partial(_compute_band_keys, settings=settings),
            "doc_id bigint, digest binary, load double, keys array<bigint>",
        )
    )
    nodes = materialize(
        hashed_df.groupBy("digest", "load", "keys")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    approx_rows = nodes.count()
    members = _build_neighbourhoods(nodes, approx_rows)
    texts = _get_node_texts(
        docs, nodes.join(members.select("node"), "node", "left_semi")
    )
    roots = connected_components(
        _verify(_build_initial_cells(members), texts, settings), approx_rows
    )
    roots = _link_across_blocks(
        members.filter(col("blocks") > 1), roots, texts, settings
    )

    labelled_df = _with_roots(nodes.drop("keys", "load"), roots)
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    clusters_df = labelled_df.groupBy("root").agg(
        canonical.alias("first"), F.sum("copies").alias("class_size")
    )
    assignments_df = labelled_df.join(
        repartition_narrow(clusters_df, approx_rows), "root"
    ).select(
        "digest",
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("leads"),
    )
    return hashed_df, assignments_df


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_neighbourhoods(nodes: DataFrame, approx_rows: int) -> DataFrame:
    """Return each ``hub``'s member nodes, including itself, and how many ``blocks`` they fill."""
    band_keys_df = nodes.select("node", "load", explode("keys").alias("key"))
    buckets_df = band_keys_df.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs_df = repartition_narrow(
        buckets_df.filter(col("size") > 1).drop("size"), approx_rows
    )
    members = materialize_narrow(
        band_keys_df.join(hubs_df, "key").drop("key").distinct(), approx_rows
    )
    block_counts_df = members.groupBy("hub").agg(ceil(F.sum("load")).alias("blocks"))
    return materialize_narrow(
        members.join(repartition_narrow(block_counts_df, approx_rows), "hub"),
        approx_rows,
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's text, read from just one of its documents to avoid skew from copies."""
    node_keys_df = nodes.select("node", struct("digest", "doc_id").alias("key"))
    keyed_df = docs.select(
        struct(_text_digest(), doc_id()).alias("key"), text_or_empty()
    )
    return materialize(
        keyed_df.join(node_keys_df, "key")
        .dropDuplicates(["key"])
        .select("node", "text")
    )


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _build_initial_cells(members: DataFrame) -> DataFrame:
    """Build one ``cell`` per neighbourhood block, replicating each hub to all of its blocks."""
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    exploded_df = members.withColumn("block", explode(block_ids))
    cell = xxhash64("hub", "block").alias("cell")
    return exploded_df.select(cell, "node", col("node").alias("root"))


def _link_across_blocks(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Update ``roots`` with the cross-block edges in the split neighbourhoods of ``members``."""
    approx_rows = members.count()
    if approx_rows == 0:
        return roots
    members = materialize_narrow(
        _with_roots(members.drop("blocks"), roots), approx_rows
    )
    nodes = members.select("node", "root").distinct()
    members = members.join(
        _compute_novelty(nodes.join(texts, "node"), settings), "node"
    )
    cells = _build_remaining_cells(
        materialize_narrow(members, approx_rows), approx_rows
    )
    merges_df = connected_components(_verify(cells, texts, settings), approx_rows)
    remapped_df = roots.join(merges_df.toDF("root", "merged"), "root", "left")
    return remapped_df.select("node", coalesce("merged", "root").alias("root")).union(
        merges_df
    )


def _compute_novelty(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Compute each node's ``novelty``: the ratio of its cluster-exclusive to shared shingle weight.

    Two texts from different clusters with ratios ``a`` and ``b`` have a similarity of at most
    ``1 / (1 + a + b)``. The ratio is scaled so that a pair can reach the threshold only if its
    novelties sum to at most 1. Nodes whose own novelty exceeds 1 are filtered out.
    """

    def explode_shingles(piece: pa.RecordBatch) -> list:
        shingles = Shingles.of(TextBatch.of(piece["text"]), settings.shingle_words)
        id_columns = (piece[name].take(shingles.owners) for name in ("node", "root"))
        return [*id_columns, shingles.hashes.view(np.int64), shingles.shares]

    schema = "node bigint, root bigint, shingle bigint, share double"
    shingles_df = materialize(map_texts(texts, explode_shingles, schema))
    flagged_df = shingles_df.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_df = repartition_narrow(flagged_df.filter("is_shared"), shingles_df.count())
    max_ratio = (1 + _ROUNDING) / settings.threshold - 1
    return (
        shingles_df.join(shared_df, "shingle", "left_semi")
        .groupBy("node")
        .agg(((1 / F.sum("share") - 1) / max_ratio).alias("novelty"))
        .filter(col("novelty") <= 1)
    )


def _find_unmatched_members(members: DataFrame, approx_rows: int) -> DataFrame:
    """Return members outside their neighbourhood's largest cluster, with their novelty ``tier``."""
    clusters_df = members.groupBy("hub", "root").agg(
        count("*").alias("nodes"), F.sum("load").alias("load")
    )
    hubs_df = clusters_df.groupBy("hub").agg(
        max_by("root", struct("nodes", "root")).alias("main"),
        least(ceil(F.sum("load") - F.max("load")), lit(_MAX_TIERS)).alias("tiers"),
    )
    return (
        members.join(repartition_narrow(hubs_df, approx_rows), "hub")
        .filter(col("root") != col("main"))
        .select(*members.columns, floor(col("novelty") * col("tiers")).alias("tier"))
    )


def _build_remaining_cells(members: DataFrame, approx_rows: int) -> DataFrame:
    """Build cells that pair each tier of unmatched members with its candidate matches.

    The candidates are all members that the tier's lowest-novelty node could match.
    """
    tier_keys = ["hub", "tier"]
    num_blocks = ceil(F.sum("load"))
    unmatched_df = materialize_narrow(
        _find_unmatched_members(members, approx_rows), approx_rows
    )
    tiers_df = unmatched_df.groupBy(tier_keys).agg(
        F.min("novelty").alias("least"), num_blocks.alias("down")
    )
    joined_df = members.join(repartition_narrow(tiers_df, approx_rows), "hub")
    candidates_df = materialize_narrow(
        joined_df.filter(col("novelty") + col("least") <= 1), approx_rows
    )
    grid_df = materialize_narrow(
        candidates_df.groupBy(*tier_keys, "down").agg(num_blocks.alias("across")),
        approx_rows,
    )

    def replicate_to_cells(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        assigned_df = (
            df.drop("down")
            .join(grid_df, tier_keys)
            .withColumn(hash_axis, _block_id(hash_axis))
        )
        replicated_df = assigned_df.withColumn(
            replica_axis, explode(_all_block_ids(replica_axis))
        )
        return replicated_df.select(
            xxhash64(*tier_keys, "down", "across").alias("cell"), "node", "root"
        )

    return replicate_to_cells(unmatched_df, "down", "across").union(
        replicate_to_cells(candidates_df, "across", "down")
    )


def _verify(
    cells: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    link_pairs = functools.partial(_link_similar_pairs, settings=settings)
    return map_text_groups(
        cells.join(texts, "node"), "cell", link_pairs, "node bigint, root bigint"
    )


def _compute_band_keys(piece: pa.RecordBatch, settings: NearDedupSettings) -> list:
    """Compute each text's LSH band keys and its ``load``, the fraction of a block it fills."""
    texts = TextBatch.of(piece["text"])
    keys = Shingles.of(texts, settings.shingle_words).band_keys(
        settings.bands, settings.rows
    )
    load = np.clip(
        texts.words.per_text / settings.block_shingles, 1 / settings.block_texts, 1
    )
    key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), settings.bands)
    return [piece["doc_id"], piece["digest"], load, key_lists]


def _link_similar_pairs(piece: pa.RecordBatch, settings: NearDedupSettings) -> list:
    """Return edges between clusters that connect all similar pairs within each cell.

    Each cell produces fewer edges than it has rows.
    """
    shingles = Shingles.of(TextBatch.of(piece["text"]), settings.shingle_words)
    old_roots = piece["root"].to_numpy()
    min_similarity = settings.threshold - _ROUNDING
    new_roots = old_roots.copy()
    cell_bounds = run_bounds(piece["cell"].to_numpy())
    for start, end in zip(cell_bounds[:-1], cell_bounds[1:]):
        cell_shingles = shingles.of_texts(start, end)
        roots = new_roots[start:end]
        is_candidate = np.triu(cell_shingles.similarity_bounds() >= min_similarity, 1)
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (roots != roots[i])):
                low, high = sorted((roots[i], roots[j]))
                if low != high and cell_shingles.similarity(i, j) >= min_similarity:
                    roots[roots == high] = low
    return [old_roots[old_roots != new_roots], new_roots[old_roots != new_roots]]
