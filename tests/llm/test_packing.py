"""Tests for sequence packing: dominance reduction, best-fit decreasing and the output layout."""

import functools
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.errors import SchemaError
from ebbwatch.llm import packing, queries
from ebbwatch.llm.tokens import ID_TYPE
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids


@functools.cache
def fewest_sequences(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    options = {(*rooms, capacity - first)} | {
        (*rooms[:i], residual - first, *rooms[i + 1 :])
        for i, residual in enumerate(rooms)
        if residual >= first
    }
    return min(
        fewest_sequences(rest, capacity, tuple(sorted(option))) for option in options
    )


def count_piece_lengths(patterns):
    return Counter(length for pattern, count in patterns for length in pattern * count)


def reference_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(reference_token_ids(queries.training_encoder(), text), ID_TYPE)
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def assert_valid_layout(layout, rows, capacity):
    """Assert that all chunks are packed without gaps or overflow, and return the sequence count."""
    assert Counter(row[:5] for row in layout) == Counter(
        reference_pieces(rows, capacity)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(size <= capacity for size in sequence_lengths.values())
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 24) | st.integers(5, 11), max_size=10))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining = packing.reduce_by_dominance(Counter(lengths), 24)
    assert count_piece_lengths(fixed_patterns) + remaining == Counter(lengths)
    assert all(sum(pattern) <= 24 for pattern, _ in fixed_patterns)
    num_sequences = sum(count for _, count in fixed_patterns) + fewest_sequences(
        tuple(remaining.elements()), 24
    )
    assert num_sequences == fewest_sequences(tuple(lengths), 24)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    counts = {99: 10**12, 70: 5, 30: 5, 51: 2, 26: 2, 22: 2, 19: 7}
    fixed_patterns, remaining = packing.reduce_by_dominance(counts, 100)
    assert fixed_patterns == [((99,), 10**12), ((70, 30), 5), ((51, 26, 22), 2)]
    assert remaining == {19: 7}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_best_fit_decreasing_matches_naive_residual_capacities(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        if best_fit is not None:
            residuals.remove(best_fit)
        residuals.append((best_fit or 30) - length)
    patterns = packing.best_fit_decreasing(Counter(lengths), 30)
    assert count_piece_lengths(patterns) == Counter(lengths)
    assert sorted(30 - sum(p) for p, count in patterns for _ in range(count)) == sorted(
        residuals
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(9, " a" * 1023), (10, " a" * 1024)], []]
)
def test_packing_handles_edge_cases_and_empty_input(spark, rows):
    layout = queries.packing_layout(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_valid_layout(layout, rows, 1024)


def test_packing_efficiency_on_sample_data(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    layout = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    num_sequences = assert_valid_layout(layout, rows, 1024)
    assert sum(row.length for row in layout) / (1024 * num_sequences) > 0.99


def test_sequences_contain_chunk_tokens_regardless_of_partitioning(spark):
    df = documents(spark, [(i, generate_text(i % 40, i % 40)) for i in range(200)])
    chunks = packing.chunk_documents(df, queries.training_encoder(), 32)
    packed = packing.pack_chunks(chunks, 32)
    assert to_multiset(packed) == to_multiset(
        packing.pack_chunks(packed.repartition(5), 32)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.length) in zip(sequence.doc_ids, sequence.lengths)
    with pytest.raises(SchemaError, match="no length from 1 to 31"):
        packing.pack_chunks(chunks, 31)
