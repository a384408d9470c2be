"""Test the secret scanner against Python regex matching. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ebbwatch.llm import queries
from ebbwatch.llm.secret_scan import (
    OwnershipSettings,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)
BASE_SECRET_KINDS = tuple(kind for kind, *_ in REFERENCE_RULES)
HEX = "0f1e2d3c" * 4
OPAQUE = "zz_Q1w2E3r4T5y6U7i8O9p0Q1w2"


def reference_scan_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    digest = hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest()
    return doc_id, counts[0], counts[1], counts[2], digest


def make_overlapping_secret_rows():
    """Generate rows of random keywords, quotes and values with overlapping and near matches."""
    fragments = [
        *(
            "token",
            "Secret",
            "API_KEY",
            "apikey",
            "passwd",
            "toKen",
            "=",
            "=",
            ": ",
            " = '",
        ),
        *('"', " ", "\n", "😀é", "AKIA", "ABCDEFGH2345", "ABCDEFGH234", "short"),
        *(HEX, HEX[1:], OPAQUE),
    ]
    rng = random.Random(0)
    return [
        (i, "".join(rng.choices(fragments, k=40)), rng.choice("abcd"))
        for i in range(300)
    ]


@pytest.mark.parametrize(
    "rows",
    [make_overlapping_secret_rows() + make_edge_case_rows(), []],
    ids=["odd", "empty"],
)
def test_base_spans_match_regex_reference(spark, tmp_path, rows):
    rows = rows + rows[:5]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        reference_scan_row(*row[:2]) for row in rows
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if span.startswith(BASE_SECRET_KINDS)
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_sample_documents_match_regex_reference(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    actual = queries.secret_spans(spark, f"{data_root}/sf0.01").collect()
    assert Counter(row[:5] for row in actual) == Counter(
        reference_scan_row(*row[:2]) for row in rows
    )


def test_example_verdict_depends_on_owners_not_duplicate_count(spark):
    rows = [(i, "password=mine4ever1", "solo") for i in range(20)]
    rows += [
        (20 + i, f"token: tutorial99 {OPAQUE}", ["a", "b", None][i]) for i in range(3)
    ]
    rows += [(30 + i, "secret=template77", "ab"[i % 2]) for i in range(10)]
    rows += [(40, "api_key=YOUR_KEY_HERE", "a"), (41, f"é {OPAQUE[::-1]}", "a")]
    rows += [
        (
            42,
            "123e4567-e89b-12d3-a456-426614174000 annual-report-2024-final-version-2",
            "a",
        )
    ]
    columns = ("kind", "start", "verdict", "n_owners", "n_repositories")
    assert to_multiset(find_secrets(documents(spark, rows)), *columns) == {
        ("assign", 0, "live", 1, 20): 20,
        ("assign", 0, "example", 3, 3): 3,
        ("assign", 0, "example", 2, 10): 10,
        ("assign", 0, "placeholder", 1, 1): 1,
        ("owned", 2, "live", 1, 1): 1,
    }
    by_language_df = scan_secrets(
        documents(spark, rows[:20]), OwnershipSettings(repository="lang")
    )
    assert {row.spans[0].n_repositories for row in by_language_df.collect()} == {1}


def test_redaction_replaces_only_secret_values(spark):
    cases = [
        (f'😀 token = "{HEX}" é {OPAQUE}.', '😀 token = "[SECRET]" é [SECRET].'),
        (
            f"passwd=x{HEX[::-1]}y then {HEX}AKIAABCDEFGH2345",
            "passwd=[SECRET] then [SECRET]",
        ),
        ("secret: changeme-now, token=short", "secret: [EXAMPLE], token=short"),
        (None, None),
        ("", ""),
    ] * 2
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    expected_df = with_conflicting_columns(
        documents(spark, [(None, text) for _, text in cases])
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes and to_multiset(
        redacted_df
    ) == to_multiset(expected_df)


def test_redacted_text_has_no_regex_matches(spark):
    rows = make_overlapping_secret_rows()
    redacted_rows = redact_secrets(documents(spark, rows)).collect()
    assert len(redacted_rows) == len(rows)
    assert {reference_scan_row(0, row.text)[1:4] for row in redacted_rows} == {
        (0, 0, 0)
    }
