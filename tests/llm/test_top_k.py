"""Test block-pruned top-k search against brute-force scoring of all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.llm import queries, queries_sql, top_k
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import to_multiset, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidates, k):
    """Return the top k matches by dot product; ``query_rows`` holds (self index or None, ID, vector)."""
    matches = Counter()
    for self_index, query_id, query_vector in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for row_index, (vec_id, vector) in enumerate(candidates)
            if row_index != self_index
        )
        matches.update(
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(ranked[:k])
        )
    return matches


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (50, 16)), 40, 0) + rng.integers(
        -3, 3, (2000, 16)
    )
    index = top_k.BlockIndex(vectors.astype(float), 20)
    query_indices = np.arange(0, 2000, 100)
    neighbor_indices, scores = index.search(
        vectors[query_indices].astype(float), query_indices, 5
    )
    all_scores = (vectors[query_indices] @ vectors.T).astype(float)
    all_scores[np.arange(len(query_indices)), query_indices] = -np.inf
    assert (neighbor_indices == np.argsort(-all_scores, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(all_scores, neighbor_indices, 1)).all()
    assert index.blocks_scored < 0.05 * 100 * len(query_indices)


def test_handles_ties_duplicates_and_ragged_vectors_across_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(top_k, "SEGMENT_ROWS", 90)
    monkeypatch.setattr(top_k, "QUERY_BATCH_ROWS", 16)
    rng = random.Random(1)
    rows = [
        (i - 50, rng.choices(range(-2, 3), k=rng.choice([0, 3, 4, 4])))
        for i in range(250)
    ]
    rows += (
        [(i, [2, 2, 2, 2]) for i in range(300, 420)]
        + rows[:30]
        + [(10, [2**30 + 1, 1])] * 2
    )
    df = spark.createDataFrame([*rows, (None, [9]), (20, None)], VECTOR_SCHEMA)
    result_df = top_k.top_k_search(
        with_conflicting_columns(df), col("vec_id") % 10 == 0, 5, 4
    )
    query_rows = [
        (i, vec_id, vector)
        for i, (vec_id, vector) in enumerate(rows)
        if vec_id % 10 == 0
    ]
    assert to_multiset(result_df) == brute_force_top_k(query_rows, rows, 5)


def test_rows_are_numbered_by_id_regardless_of_input_order(spark, as_if_large):
    ids = random.Random(2).sample([*range(200), *[77] * 100], 300)
    df = spark.createDataFrame([(vec_id, [vec_id]) for vec_id in ids], VECTOR_SCHEMA)
    numbered_df = top_k._renumber_by_id(top_k._add_row_ids(df))
    assert to_multiset(numbered_df, "row", "vec_id") == Counter(enumerate(sorted(ids)))


def test_large_query_batch_is_searched_in_chunks(monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_AT_ONCE", 7)
    rows = list(enumerate(np.random.default_rng(3).integers(-4, 5, (40, 3)).tolist()))
    table = pa.Table.from_pylist(
        [{"row": i, "vec_id": i, "vector": vector} for i, vector in rows]
    )
    result_columns = (
        top_k._search_tile(table, table, 3, 4).drop_columns("row").to_pydict().values()
    )
    expected = brute_force_top_k([(i, i, vector) for i, vector in rows], rows, 3)
    assert list(zip(*result_columns)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_separate_queries_return_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1, 2]), (2, [-3, 1])]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    expected = brute_force_top_k([(None, *row) for row in rows], rows, 5)
    assert to_multiset(top_k.top_k_search(df, df, 5)) == expected
    assert top_k.top_k_search(empty_df, df, 5).count() == 0
    assert top_k.top_k_search(empty_df, lit(True), 5).count() == 0


def test_quantize_floors_components_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.00390625],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    assert dict(top_k.quantize(df, 256).collect()) == {0: [128, -1, 1], 1: []}


def test_scores_are_clamped_to_int64_range(spark):
    vectors = [(0, [3e38]), (1, [3e38]), (2, [-3e38])]
    df = spark.createDataFrame(vectors, "vec_id int, embedding array<float>")
    result_df = top_k.top_k_search(top_k.quantize(df, 256), col("vec_id") == 0, 5)
    assert set(to_multiset(result_df)) == {(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_matches_reference_sql(spark, data_root, size):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, data_root / size)
    assert_same_rows(queries.nearest_embeddings(spark, f"{data_root}/{size}"), expected)
