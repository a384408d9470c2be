"""Test all five stages on synthetic data with low-quality text, duplicates and a credential."""

from collections import Counter

import pytest

import corpus_pipeline
from ebbwatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_layout


def run_stages(spark, docs):
    """Return each stage's output rows. All stages but the last must preserve the schema."""
    results, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 100 + 9 * i), "abc"[i % 3]) for i in range(30)]
    secret_row = (30, f"{generate_text(30, 99)} password=q1w2e3r4t5", "a")
    duplicate_rows = [
        (40, clean_rows[0][1], "b"),
        (41, replace_random_words(clean_rows[20][1], 2, 0), "c"),
    ]
    low_quality_rows = [(50, "too short", "a"), (51, "buy now " * 99, "b")]
    docs = documents(
        spark, [*clean_rows, secret_row, *duplicate_rows, *low_quality_rows]
    )
    filtered, deduplicated, masked, mixed, layout = run_stages(spark, docs)

    assert sorted(row.doc_id for row in filtered) == [*range(31), 40, 41]
    assert sorted(row.doc_id for row in deduplicated) == list(range(31))
    (masked_row,) = set(masked) - set(deduplicated)
    assert masked_row.text == f"{generate_text(30, 99)} password=[SECRET]"
    assert set(mixed) <= set(masked)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert {doc_counts[row.doc_id] for row in masked if row.source == "a"} == {2}
    assert {doc_counts[row.doc_id] for row in masked if row.source == "b"} == {0, 1}
    assert_valid_layout(layout, mixed, 1024)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(corpus_pipeline.run(spark, str(tmp_path)).collect()) == Counter(
        layout
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [(make_edge_case_rows(), [6, 5, 5]), ([], [0, 0, 0])]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, rows, sizes):
    *cleaned, mixed, layout = run_stages(
        spark, with_conflicting_columns(documents(spark, rows))
    )
    assert list(map(len, cleaned)) == sizes
    assert_valid_layout(layout, mixed, 1024)
