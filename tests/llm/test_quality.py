"""Test the rule cascade against Python and SQL references, and the classifier on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from ebbwatch.llm import quality_rules, queries, queries_sql
from ebbwatch.llm.quality_classifier import (
    FitSettings,
    dual_coordinate_descent,
    fit_quality_model,
)
from ebbwatch.llm.quality_rules import METRICS, RULES, Rule
from ebbwatch.llm.texts import TextBatch
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_capitals": sum("A" <= c <= "Z" for c in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_low_quality_texts(seed):
    """Return synthetic low-quality texts, keyed by the name of the rule that rejects each."""
    words = split_words(generate_text(seed, 80))
    return {
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "symbol_heavy": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 4,
        "shouting": " ".join(words).upper(),
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aB é😀#\n\r\xa0", max_size=40), max_size=5))
def test_metrics_match_reference(texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    for name, metric in METRICS.items():
        assert metric(batch).tolist() == [
            reference_metrics(text)[name] for text in texts
        ], name


def test_each_rule_rejects_only_its_target_text_in_any_order():
    low_quality_texts = make_low_quality_texts(0)
    texts = TextBatch.of(pa.array([*low_quality_texts.values(), generate_text(0, 50)]))
    for rule in RULES:
        failed = ~quality_rules.run_cascade([rule], texts)
        assert failed.tolist() == [
            name == rule.name for name in [*low_quality_texts, "clean"]
        ]
    for ordered_rules in (RULES, RULES[::-1]):
        assert quality_rules.run_cascade(ordered_rules, texts).tolist() == [
            False
        ] * 6 + [True]


def test_cascade_short_circuits_on_rejected_texts(monkeypatch):
    batch_sizes = []
    monkeypatch.setitem(
        METRICS, "n_repeat_words", lambda t: batch_sizes.append(len(t)) or 0
    )
    quality_rules.run_cascade(
        RULES, TextBatch.of(pa.array(["short", generate_text(0, 60), "", "brief"]))
    )
    assert batch_sizes == [1]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = [Rule(name, (metric,), np.isnan) for name, metric in zip("abcd", "xyzy")]
    rejected_indices = [range(8), range(4), range(3), [9]]
    rejection_masks = [
        np.isin(np.arange(10), list(indices)) for indices in rejected_indices
    ]
    ordered_rules = quality_rules.order_rules(
        rules, rejection_masks, {"x": 6.0, "y": 1.0, "z": 1.0}
    )
    # After b runs, d reuses its metric at no cost, and c has nothing left to reject.
    assert [rule.name for rule in ordered_rules] == ["b", "d", "a", "c"]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + list(enumerate(make_low_quality_texts(1).values())), []],
)
def test_rules_match_sql_on_edge_cases_and_empty_input(spark, tmp_path, rows):
    df = with_conflicting_columns(documents(spark, rows))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(queries_sql.QUALITY_VERDICTS, tmp_path)
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)), expected)
    assert_same_rows(
        quality_rules.evaluate_quality(df), expected.select(["doc_id", "kept"])
    )
    filtered = quality_rules.filter_by_quality(df)
    assert filtered.columns == df.columns
    assert_same_rows(
        filtered.select("doc_id"), expected.filter(expected["kept"]).select(["doc_id"])
    )


def test_rule_query_matches_sql_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(queries_sql.QUALITY_VERDICTS, data_dir)
    assert_same_rows(queries.quality_verdicts(spark, data_dir), expected)


def test_dual_coordinate_descent_finds_maximum_margin():
    rows = [(np.array([0]), np.array([x])) for x in (2.0, 5.0, -2.0, -3.0)]
    strict_settings = FitSettings(penalty=100, passes=1000, tolerance=1e-9)
    weights, bias = dual_coordinate_descent(
        rows, np.array([1, 1, -1, -1]), 1, strict_settings
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-6)


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_held_out_recall_meets_minimum_for_both_classes(spark, data_root, size, least):
    labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet")
    scores = queries.quality_scores(spark, f"{data_root}/{size}").filter("held_out")
    recall = avg((col("predicted") == col("quality")).cast("int"))
    recalls = dict(
        scores.join(labels, "doc_id").groupBy("quality").agg(recall).collect()
    )
    assert min(recalls[0], recalls[1]) >= least


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    scores = queries.quality_scores(spark, data_dir)
    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").join(scores, "doc_id")
    labels.select("doc_id", flipped_label.alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(5)
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_broadcast_and_shuffle_label_joins_produce_same_model(
    spark, data_root, as_if_large
):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    labels = labels.withColumnRenamed("quality", "label")
    broadcast_model, shuffle_model = (
        fit_quality_model(docs, labels, FitSettings(broadcast_labels=limit))
        for limit in (999, 0)
    )
    assert (
        broadcast_model.weights.any()
        and (broadcast_model.weights == shuffle_model.weights).all()
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([(1, None), (None, 1), (4, 0), (4, 1), (5, 7), (99, 1)], 0.5, 0.5),
        ([(5, 1), (5, 1), (2, 1)], 0.55, 1),
        ([(1, 0), (3, 0), (4, 0), (5, 1), (2**62, 1)], 0, 1),
    ],
    ids=["unusable", "one class", "both"],
)
def test_scores_all_edge_case_rows_regardless_of_labels(spark, labels, low, high):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = fit_quality_model(
        df, spark.createDataFrame(labels, "doc_id bigint, label int")
    )
    scores = model.score(df).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(low <= row.score <= high for row in scores)
    assert model.score(documents(spark, [])).count() == 0
