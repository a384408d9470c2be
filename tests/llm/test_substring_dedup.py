"""Test suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, substring_dedup
from ebbwatch.llm.substring_dedup import remove_repeated_substrings
from ebbwatch.llm.suffix_array import (
    mark_repeated_and_first_windows,
    mark_repeated_windows,
    suffix_array,
)
from ebbwatch.llm.texts import TextBatch
from ebbwatch.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    """Yield each row's ID, size in bytes, removed byte ranges and remaining bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = bytes(itertools.compress(text, ~removed_mask))
        yield row[0], len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining_bytes


def assert_matches_brute_force(df, rows, length, **options):
    result_rows = remove_repeated_substrings(df, length, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in result_rows
    )
    assert actual == Counter(brute_force_dedup(rows, length))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffix_array_matches_sorted_suffixes(symbols, repeats):
    symbols *= repeats
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("ab \x00", max_size=50), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_marks_windows_that_occur_more_than_once(texts, length):
    windows = [text[i : i + length] for text in texts for i in range(len(text))]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert (
        mark_repeated_windows(TextBatch.of(pa.array(texts)), length).tolist()
        == expected
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("ab \x00", max_size=50), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_marks_first_occurrence_of_each_distinct_window(texts, length):
    windows = [text[i : i + length] for text in texts for i in range(len(text))]
    expected = [
        len(w) == length and windows.index(w) == i for i, w in enumerate(windows)
    ]
    _, is_first = mark_repeated_and_first_windows(TextBatch.of(pa.array(texts)), length)
    assert is_first.tolist() == expected


def test_matches_require_full_window_and_do_not_span_documents(spark):
    first, second, third = (
        generate_text(i, 200).encode("ascii", "ignore").decode() for i in range(3)
    )
    rows = [
        (1, f"<{first[:400]}>"),
        (2, f"[[{first[:400]}]]"),
        (3, f"<{second[:399]}>"),
        (4, f"[{second[:399]}]"),
        (5, third[:300]),
        (6, third[300:600]),
        (7, third[:600]),
        (8, "x" * 401),
        (9, "y" * 400),
    ]
    result_rows = remove_repeated_substrings(
        documents(spark, rows).coalesce(1)
    ).collect()
    removed_ranges = {row.doc_id: row.removed for row in result_rows if row.removed}
    assert removed_ranges == {1: [(1, 401)], 2: [(2, 402)], 8: [(0, 401)]}


@pytest.mark.parametrize(("length", "home_copies"), [(400, 128), (400, 3), (24, 2)])
def test_deduplicates_copies_passages_and_periodic_text_at_any_anchor_frequency(
    spark, length, home_copies
):
    rng = random.Random(0)
    passage = generate_text(1, 110)
    base_text = generate_text(2, 400)
    excerpts = [passage[rng.randrange(150) :] for _ in range(30)]
    texts = [
        f"{generate_text(10 + i, 40)} {excerpt} {generate_text(i, 9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_random_words(base_text, rng.randrange(6), seed) for seed in range(40)
    ]
    texts += [
        "ab " * 300,
        "ab " * 140,
        "é" * 900,
        generate_text(3, 300).replace(" ", "") * 2,
    ]
    texts += [
        "".join(rng.choices("ab", k=3000)),
        generate_text(4, 14_000),
        replace_random_words(generate_text(4, 14_000), 99, 0),
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(spark, rows), rows, length, home_copies=home_copies
    )


def test_frequent_passage_does_not_emit_one_anchor_row_per_byte(spark, monkeypatch):
    passage = generate_text(1, 300)
    anchor_row_counts = []
    rows = [
        (i, f"{generate_text(10 + i, 30)} {passage} {generate_text(500 + i, 30)}")
        for i in range(200)
    ]

    def materialize_and_count(df):
        materialized_df = materialize(df)
        if "anchor" in materialized_df.columns:
            anchor_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_and_count)
    assert_matches_brute_force(documents(spark, rows), rows, 400)
    assert sum(anchor_row_counts) < len(rows) * len(passage) / 10


def test_finds_repeats_when_frequent_anchor_spans_arrow_batches(spark):
    rng = random.Random(0)
    passage = generate_text(1, 70)
    contexts = [generate_text(10 + i, 30) for i in range(40)]
    rows = [
        (i, f"{rng.choice(contexts)} {passage} {rng.choice(contexts)}")
        for i in range(40)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        assert_matches_brute_force(documents(spark, rows), rows, 400, home_copies=3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 400
    )


def test_repeated_substrings_query_hashes_remaining_bytes(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert to_multiset(queries.repeated_substrings(spark, data_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, ranges, remaining in brute_force_dedup(rows, 400)
    )
