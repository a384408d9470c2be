"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Each dimension is treated as a term. Candidates are partitioned into equal segments of consecutive
ids, and each segment into blocks. A block stores each term's maximum and minimum weight, plus its
vectors as a forward index. A query visits blocks in descending order of the score upper bound
derived from those weights, and stops when the next bound is below its k-th best score
(Mallia et al., 2024).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from ebbwatch.errors import SettingsError
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.llm.arrays import run_bounds
from ebbwatch.llm.tasks import ship_library
from ebbwatch.operators.ranking import with_row_number
from ebbwatch.sources.scratch import materialize

BLOCK_ROWS = 64
# A task holds one segment and one query batch, each capped by row count and by component count.
# Every batch is paired with every segment, so equal sizes minimize row replication.
SEGMENT_ROWS = 65_536
QUERY_BATCH_ROWS = 65_536
TASK_COMPONENTS = 1 << 21
# Number of queries in a batch that are searched together. Each holds one upper bound per block.
QUERIES_AT_ONCE = 2048

_INT64 = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null or contain a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    return embeddings.filter(
        forall(components, lambda x: finite_or_null(x).isNotNull())
    ).select(
        "vec_id", transform(components, lambda x: floor(scale * x)).alias("vector")
    )


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame | Column,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. ``queries`` may instead be a filter on
    the candidates, in which case each matching row is searched against all other rows. Ties are
    broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns all of them.

    Rows with a null id or vector are ignored, and missing or null components are treated as 0.
    Neither input is deduplicated by row or id. Scores are clamped to the int64 range.
    """
    if k < 1 or block_rows < 1:
        raise SettingsError("k and block_rows must be at least 1")
    spark = candidates.sparkSession
    candidates = _renumber_by_id(_add_row_ids(candidates))
    if isinstance(queries, DataFrame):
        queries = _add_row_ids(queries).withColumn("row", -1 - F.col("row"))
    else:
        queries = candidates.filter(queries)
    num_segments, segment_rows = _plan_partitions(
        candidates, SEGMENT_ROWS, spark.sparkContext.defaultParallelism
    )
    num_batches, _ = _plan_partitions(queries, QUERY_BATCH_ROWS, 1)

    def replicate(rows: DataFrame, index_col: str, num_copies: int) -> DataFrame:
        return rows.withColumn(
            index_col, explode(sequence(lit(0), lit(num_copies - 1)))
        )

    def search(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"]
        return _search_tile(
            tile.filter(is_query), tile.filter(pc.invert(is_query)), k, block_rows
        )

    ship_library(spark)
    batch_id = pmod(xxhash64("row"), lit(num_batches))
    segment_id = call_function("div", F.col("row"), lit(segment_rows))
    query_df = replicate(queries.withColumn("batch", batch_id), "segment", num_segments)
    candidate_df = replicate(
        candidates.withColumn("segment", segment_id), "batch", num_batches
    )
    rank_window = Window.partitionBy("row").orderBy(desc("score"), "vec_id")
    return (
        query_df.withColumn("is_query", lit(True))
        .unionByName(candidate_df.withColumn("is_query", lit(False)))
        .groupBy("batch", "segment")
        .applyInArrow(
            search, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(F.col("rank") <= k)
    )


class BlockIndex:
    """An index that groups matrix rows into blocks and stores each block's column min and max."""

    def __init__(self, vectors: np.ndarray, block_rows: int) -> None:
        self._vectors = vectors
        self._block_rows = block_rows
        block_starts = np.arange(0, len(vectors), block_rows)
        self._largest = np.maximum.reduceat(vectors, block_starts)
        self._smallest = np.minimum.reduceat(vectors, block_starts)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores, excluding its row in ``self_rows``.

        Scores are padded with -inf when there are too few rows. Queries are processed together in
        rounds that double the number of blocks visited, so all queries that visit the same block
        in a round are scored with one matrix multiplication.
        """
        upper_bounds = np.maximum(queries, 0) @ self._largest.T
        upper_bounds += np.minimum(queries, 0) @ self._smallest.T
        block_order = np.argsort(-upper_bounds, axis=1)
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        num_visited = 0
        while True:
            blocks = block_order[:, num_visited : 2 * num_visited + 1]
            query_idx, pos = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, 1) >= scores[:, -1:]
            )
            if not len(query_idx):
                return rows, scores
            by_block = np.argsort(blocks[query_idx, pos])
            query_idx, block_idx = query_idx[by_block], blocks[query_idx, pos][by_block]
            offsets = run_bounds(block_idx)
            for start, end in zip(offsets[:-1], offsets[1:]):
                self._score(
                    block_idx[start],
                    query_idx[start:end],
                    queries,
                    self_rows,
                    rows,
                    scores,
                )
            self.blocks_scored += len(query_idx)
            num_visited = 2 * num_visited + 1

    def _score(
        self,
        block_idx: int,
        query_idx: np.ndarray,
        queries: np.ndarray,
        self_rows: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Score one block for the selected queries and update ``rows`` and ``scores`` in place."""
        start = block_idx * self._block_rows
        block_scores = (
            queries[query_idx] @ self._vectors[start : start + self._block_rows].T
        )
        row_idx = np.broadcast_to(
            start + np.arange(block_scores.shape[1]), block_scores.shape
        )
        block_scores[row_idx == self_rows[query_idx, None]] = -np.inf
        can_improve = block_scores.max(axis=1) >= scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        merged_rows = np.hstack([rows[query_idx], row_idx[can_improve]])
        merged_scores = np.hstack([scores[query_idx], block_scores[can_improve]])
        top_k_idx = np.lexsort((merged_rows, -merged_scores))[:, : rows.shape[1]]
        rows[query_idx] = np.take_along_axis(merged_rows, top_k_idx, 1)
        scores[query_idx] = np.take_along_axis(merged_scores, top_k_idx, 1)


def _add_row_ids(vectors: DataFrame) -> DataFrame:
    """Drop rows with nulls, add a unique ``row`` id, and materialize to keep the ids stable."""
    return materialize(
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        .dropna()
        .withColumn("row", monotonically_increasing_id())
    )


def _renumber_by_id(vectors: DataFrame) -> DataFrame:
    """Renumber rows from 0 in id order. Old row ids break ties, so one id may span segments."""
    numbered_df = with_row_number(vectors, "place", ["vec_id", "row"])
    return materialize(
        numbered_df.select("vec_id", "vector", (F.col("place") - 1).alias("row"))
    )


def _plan_partitions(vectors: DataFrame, max_rows: int, wanted: int) -> tuple[int, int]:
    """Return the number of partitions and the rows per partition.

    Uses enough partitions to respect the size limits, and scales up to ``wanted`` if there are
    enough rows to justify the extra tasks.
    """
    num_rows, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    max_rows = max(1, min(max_rows, TASK_COMPONENTS // (dim or 1)))
    partitions = max(
        1, math.ceil(num_rows / max_rows), min(wanted, num_rows // (16 * BLOCK_ROWS))
    )
    return partitions, max(1, math.ceil(num_rows / partitions))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix


def _search_tile(
    queries: pa.Table, segment: pa.Table, k: int, block_rows: int
) -> pa.Table:
    """Return the top ``k`` candidates in one segment for each query in one batch."""
    column_names = ["row", "query_id", "vec_id", "score"]
    if not queries.num_rows or not segment.num_rows:
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    segment = segment.sort_by("vec_id")
    vector_cols = (queries["vector"], segment["vector"])
    dim = max(1, *(pc.max(pc.list_value_length(col)).as_py() for col in vector_cols))
    query_mat, segment_mat = (_to_matrix(col, dim) for col in vector_cols)
    # float64 is exact as long as no sum can exceed 2**53. Otherwise fall back to Python integers.
    bound = dim * math.prod(
        max(int(m.max()), -int(m.min()), 1) for m in (query_mat, segment_mat)
    )
    dtype = np.float64 if bound < 2**53 else object

    self_rows = pc.index_in(queries["row"], segment["row"]).fill_null(-1).to_numpy()
    index = BlockIndex(segment_mat.astype(dtype), block_rows)
    chunks = (
        slice(i, i + QUERIES_AT_ONCE) for i in range(0, len(self_rows), QUERIES_AT_ONCE)
    )
    results = [
        index.search(query_mat[chunk].astype(dtype), self_rows[chunk], k)
        for chunk in chunks
    ]
    rows, scores = map(np.concatenate, zip(*results))
    query_idx, rank_idx = np.nonzero(scores > -np.inf)
    clipped_scores = np.clip(
        scores[query_idx, rank_idx], _INT64.min, _INT64.max
    ).astype(np.int64)
    neighbor_ids = segment["vec_id"].take(rows[query_idx, rank_idx])
    query_keys = queries.select(["row", "vec_id"]).take(query_idx)
    return pa.table(
        [*query_keys.columns, neighbor_ids, pa.array(clipped_scores)], column_names
    )
