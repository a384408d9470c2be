"""Tests for source mixing: target allocation, the splitting tree and the mixed output."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import explode

from ebbwatch.errors import SettingsError
from ebbwatch.llm import queries
from ebbwatch.llm.mixing import (
    MixSettings,
    SplittingTree,
    mix_sources,
    plan_mix,
    allocate_capped_shares,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_SHARDS = replace(queries.MIX, block_words=50, shard_words=2000)


def reference_targets(sizes):
    """Allocate 150% of the words by weights 3, 1, 2, redistributing until no cap is exceeded."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(w for name, w in weights.items() if name not in capped)
        targets = {
            n: remaining * w / uncapped_weight
            for n, w in weights.items()
            if n not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    assert Counter((r.doc_id, r.source, r.size) for r in plan) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], target))
            for r in source_rows
        )
        assert all(r.taken in (0, r.size, 2 * r.size) for r in source_rows)
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )


def make_skewed_rows():
    sources = ["hot"] * 5 + ["B", "a", "é", None]
    return [(i, generate_text(i, i % 50), sources[i % 9]) for i in range(600)]


def test_excess_over_cap_is_redistributed():
    weights = [Fraction(n) for n in (3, 1, 2, 0)]
    assert allocate_capped_shares(Fraction(120), weights, [30, 100, 50, 9]) == [
        30,
        40,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(999), weights, [30, 100, 0, 9]) == [
        30,
        100,
        0,
        0,
    ]


def test_splitting_tree_balances_shards_and_assigns_subsets_consistently():
    quotas = np.array([700, 0, 1, 302])
    source_ids = np.repeat(np.arange(4), quotas)
    block_ids = np.concatenate([np.arange(quota) for quota in quotas])
    tree = SplittingTree(quotas, shards=7, seed=3)
    shard_ids = tree.shard_of(source_ids, block_ids)
    assert sorted(np.bincount(shard_ids)) == [143] * 5 + [144] * 2
    assert (
        tree.shard_of(source_ids[5::97], block_ids[5::97]) == shard_ids[5::97]
    ).all()


def test_source_block_count_per_shard_is_hypergeometric():
    source_ids = np.zeros(40, int)
    block_ids = np.arange(40)
    trees = (SplittingTree(np.array([40, 60]), 5, seed) for seed in range(1500))
    counts = [np.sum(tree.shard_of(source_ids, block_ids) == 3) for tree in trees]
    assert np.mean(counts) == pytest.approx(20 * 0.4, abs=0.2)
    assert np.var(counts) == pytest.approx(20 * 0.4 * 0.6 * 80 / 99, rel=0.12)


@pytest.mark.parametrize(
    "rows", [make_skewed_rows(), make_edge_case_rows(), [(1, "", "a")], []]
)
def test_source_totals_are_within_half_a_document_of_targets(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_meets_targets(queries.source_mix(spark, str(tmp_path)).collect(), rows)


def test_sample_data_meets_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    plan = queries.source_mix(spark, f"{data_root}/sf0.01").collect()
    assert_meets_targets(plan, docs.select("doc_id", "text", "source").collect())


def test_mixed_rows_match_plan_regardless_of_partitioning(spark):
    df = with_conflicting_columns(
        documents(spark, make_skewed_rows() + make_skewed_rows()[:20])
    )
    plan = plan_mix(df, SMALL_SHARDS).select("doc_id", explode("shards"))
    mixed = mix_sources(df.repartition(7), SMALL_SHARDS, shard="number")
    assert mixed.columns == [*df.columns, "number"]
    rows = mixed.collect()
    assert Counter((row.doc_id, row.number) for row in rows) == to_multiset(plan)

    shard_ids = [row.number for row in rows]
    assert (
        sum(a != b for a, b in zip(shard_ids, shard_ids[1:])) + 1
        == len(set(shard_ids))
        > 5
    )
    assert sum(a.source != b.source for a, b in zip(rows, rows[1:])) > len(rows) / 2


def test_excludes_unweighted_sources_and_enforces_max_sources(spark):
    df = documents(spark, make_skewed_rows())
    mixed = mix_sources(df, MixSettings({"a": 1, None: 1}, volume=0.1))
    assert set(to_multiset(mixed, "source")) == {("a",), (None,)}
    with pytest.raises(SettingsError, match="max_sources"):
        plan_mix(df, MixSettings({}, max_sources=4))
