"""Test signatures, similarity, connected components and clusters against reference results."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import near_dedup, queries
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ebbwatch.llm.prob_minhash import Shingles
from ebbwatch.llm.texts import TextBatch
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def build_shingles(texts, width=5):
    return Shingles.of(TextBatch.of(pa.array(texts)), width)


def count_shingles(text, width=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / weight_x, b / weight_y) for (a, b), n in weight_pairs.items())
        for (weight_x, weight_y), count in weight_pairs.items()
        if weight_x and weight_y
    )


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_clusters(rows):
    weights = [count_shingles(row[1]) for row in rows]
    edges = (
        (i, j)
        for (i, x), (j, y) in itertools.combinations(enumerate(weights), 2)
        if not x.keys().isdisjoint(y) and reference_similarity(x, y) >= 0.8 - 1e-9
    )
    labels = reference_connected_components(len(rows), edges)
    members = {
        cluster: [row[0] for row, label in zip(rows, labels) if label == cluster]
        for cluster in labels
    }
    min_ids = {
        cluster: min(set(doc_ids) - {None}, default=None)
        for cluster, doc_ids in members.items()
    }
    return Counter(
        (row[0], min_ids[cluster], len(members[cluster]))
        for row, cluster in zip(rows, labels)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=25).map(" ".join), min_size=2, max_size=4))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = build_shingles(texts, 2)
    bounds = shingles.similarity_bounds()
    for i, j in itertools.combinations(range(len(texts)), 2):
        expected = reference_similarity(
            count_shingles(texts[i], 2), count_shingles(texts[j], 2)
        )
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert bounds[i, j] >= expected - 1e-12


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b c c c d"),
        (generate_text(0, 900), replace_random_words(generate_text(0, 900), 200, 0)),
        ("a", "b"),
    ],
    ids=["weighted", "long", "disjoint"],
)
def test_signature_collision_rate_approximates_similarity(texts):
    signature_a, signature_b = build_shingles(texts, 1).signatures(8000)
    expected = reference_similarity(*(count_shingles(text, 1) for text in texts))
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.02)
    assert (
        build_shingles(["other words", texts[0]], 1).signatures(8000)[1] == signature_a
    ).all()


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 0.7, 0.79, 0.8, 0.95, 1.0])
def test_lsh_bands_bound_false_negative_rate_across_thresholds(threshold):
    config = NearDedupSettings.for_threshold(threshold)
    assert config.threshold == threshold and config.bands * config.rows < 200
    assert (1 - threshold**config.rows) ** config.bands < 3.1e-6


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*itertools.pairwise(chain), *((99, i) for i in range(60, 100))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), 200
    )
    expected = enumerate(reference_connected_components(200, edges))
    assert to_multiset(roots) == Counter(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.parametrize("block_texts", [256, 3])
def test_clusters_match_reference_regardless_of_block_size(spark, block_texts):
    base = generate_text(0, 200)
    passage = generate_text(1, 150)
    boundary_words = split_words(generate_text(2, 104))
    texts = [base] * 9 + [
        replace_random_words(base, 1 + seed % 7, seed) for seed in range(50)
    ]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(10, 60, 2)]
    texts += itertools.accumulate(
        range(8),
        lambda t, i: replace_random_words(t, 3, i),
        initial=generate_text(3, 200),
    )
    # Overlaps of exactly 80 and 79 of 100 shingles, then equal shingle sets with different weights.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[-83:]),
    ]
    texts += ["a " * 90 + "b " * 9, "a " * 9 + "b " * 90, "a " * 88 + "b " * 9]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters = cluster_near_duplicates(
        documents(spark, rows), NearDedupSettings(block_texts=block_texts)
    )
    assert to_multiset(clusters) == reference_clusters(rows)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = generate_text(0, 200)
    bodies = [generate_text(seed, 30 + seed % 15) for seed in range(1, 301)]
    texts = [f"{template} {body}" for body in bodies]
    # One page has almost no unique content, and one is short enough to match a few of the others.
    texts += [" ".join([template, *bodies[:4]]), f"{template} {generate_text(301, 19)}"]
    original_verify = near_dedup._verify
    verified_counts = []

    def verify_spy(cells, *args):
        verified_counts.append(cells.count())
        return original_verify(cells, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rows = list(enumerate(texts))
    clusters = to_multiset(
        cluster_near_duplicates(
            documents(spark, rows), NearDedupSettings(block_texts=4)
        )
    )
    assert clusters == reference_clusters(rows)
    assert {size for _, _, size in clusters} == {1, 21}
    within_blocks, across_blocks = verified_counts
    assert across_blocks < 6 * within_blocks


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_clustering_handles_edge_cases_and_empty_input(spark, rows):
    df = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(cluster_near_duplicates(df)) == reference_clusters(rows)


def test_keeps_one_row_per_cluster(spark):
    base = generate_text(0, 200)
    unrelated = generate_text(1, 200)
    expected_rows = [
        (3, replace_random_words(base, 1, 0)),
        (3, unrelated),
        (None, generate_text(2, 9)),
        (8, None),
    ]
    duplicate_rows = [
        (7, base),
        (None, base),
        expected_rows[0],
        (4, unrelated),
        expected_rows[2],
        (9, " "),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert to_multiset(deduplicated) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_query_matches_reference_clusters_on_sample_data(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    assert to_multiset(
        queries.near_duplicates(spark, f"{data_root}/sf0.001")
    ) == reference_clusters(rows)
