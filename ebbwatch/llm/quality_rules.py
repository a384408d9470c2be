"""Rule-based quality filtering as a cascade that short-circuits on a document's first failure.

A sample is profiled to find the cost of each metric and the documents each rule rejects. Rules then
run in descending order of rejections per unit cost, each on the documents that passed the earlier
ones. The order affects only run time, never the result.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ebbwatch.llm.arrays import factorize, first_occurrences, expand_ranges
from ebbwatch.llm.tasks import map_texts, pieces, ship_library
from ebbwatch.llm.texts import Spans, TextBatch, doc_id, text_or_empty

SAMPLE_ROWS = 2000
SYMBOLS = b"#*$%&|<>"


def _n_words(texts: TextBatch) -> np.ndarray:
    return texts.words.per_text


def _word_chars(texts: TextBatch) -> np.ndarray:
    """Count code points in words: all bytes except whitespace and UTF-8 continuation bytes."""
    is_excluded = (
        texts.between(0x09, 0x0D) | (texts.data == 0x20) | texts.between(0x80, 0xBF)
    )
    return np.diff(texts.bounds) - texts.count(is_excluded)


def _n_symbols(texts: TextBatch) -> np.ndarray:
    return texts.count(
        functools.reduce(np.logical_or, (texts.data == s for s in SYMBOLS))
    )


def _n_capitals(texts: TextBatch) -> np.ndarray:
    return texts.count(texts.between(ord("A"), ord("Z")))


def _non_blank_lines(texts: TextBatch) -> Spans:
    lines = texts.runs(texts.data != 0x0A)
    word_starts = texts.words.starts
    has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
        word_starts, lines.starts
    )
    starts = lines.starts[has_word]
    return Spans(starts, lines.ends[has_word], np.searchsorted(starts, texts.bounds))


def _n_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines in each text."""
    return _non_blank_lines(texts).per_text


def _n_dup_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = _non_blank_lines(texts)
    first_indices = first_occurrences(
        factorize(texts.ids_of(lines) * len(texts) + lines.owners)
    )
    return lines.per_text - np.diff(np.searchsorted(first_indices, lines.bounds))


def _n_repeat_words(texts: TextBatch) -> np.ndarray:
    """Count the words covered by any trigram that occurs more than once in the same text."""
    words = texts.words
    ids = texts.ids_of(texts.words)
    row_indices, starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.per_text - 2, 0)
    )
    bigrams = factorize(ids[starts] * len(ids) + ids[starts + 1])
    trigrams = factorize(
        (row_indices * len(ids) + bigrams) * len(ids) + ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.bounds))


METRICS: Mapping[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": _n_words,
    "word_chars": _word_chars,
    "n_symbols": _n_symbols,
    "n_capitals": _n_capitals,
    "n_lines": _n_lines,
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule over the ``METRICS`` named in ``measures``.

    ``rejects`` takes one array per metric and returns a boolean mask of the failing documents.
    """

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    Rule("too_few_words", ("n_words",), lambda words: words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > MAX_REPEATED_PERCENT * words,
    ),
    Rule(
        "symbol_heavy",
        ("n_symbols", "n_words"),
        lambda symbols, words: 10 * symbols > words,
    ),
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 2 * duplicates > lines,
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 2 * capitals > chars,
    ),
)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, and ``kept`` for each input row.

    Reported metrics are computed for every document, the others only where a rule still needs them.
    Null text is treated as empty, so its metrics are 0 and the default rules reject it. Ids may be
    null or duplicated, and other columns are ignored.
    """
    cascade = plan_cascade(docs, rules, free=report)

    def evaluate_batch(batch: pa.RecordBatch) -> list:
        texts = TextBatch.of(batch["text"])
        metrics = {name: METRICS[name](texts) for name in report}
        return [
            batch["doc_id"],
            *metrics.values(),
            run_cascade(cascade, texts, metrics),
        ]

    schema = ", ".join(
        ["doc_id bigint", *(f"{name} bigint" for name in report), "kept boolean"]
    )
    return map_texts(docs.select(doc_id(), text_or_empty()), evaluate_batch, schema)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all columns and without a shuffle."""
    cascade = plan_cascade(docs, rules)
    ship_library(docs.sparkSession)

    @arrow_udf("boolean")
    def passes_rules(column: pa.Array) -> pa.Array:
        batches = pieces([pa.record_batch({"text": column})])
        return pa.array(
            np.concatenate(
                [run_cascade(cascade, TextBatch.of(b["text"])) for b in batches]
            )
        )

    return docs.filter(passes_rules(text_or_empty()))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    free: Collection[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Profile the rules on about ``sample_rows`` documents and return them in execution order."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        texts = TextBatch.of(batch["text"])
        metrics = {}
        timings = []
        for name, metric_fn in METRICS.items():
            start_time = time.thread_time()
            metrics[name] = metric_fn(texts)
            timings.append(
                np.full(len(texts), (time.thread_time() - start_time) / len(texts))
            )
        return [
            *timings,
            *(rule.rejects(*map(metrics.get, rule.measures)) for rule in rules),
        ]

    sample_df = docs.select(text_or_empty()).sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    rule_columns = [f"rule_{index}" for index in range(len(rules))]
    fields = [
        *(f"{name} double" for name in METRICS),
        *(f"{name} boolean" for name in rule_columns),
    ]
    profile = map_texts(sample_df, profile_batch, ", ".join(fields)).toArrow()
    costs = {
        name: profile[name].to_numpy().sum() for name in METRICS if name not in free
    }
    return order_rules(
        rules, [profile[name].to_numpy() for name in rule_columns], costs
    )


def order_rules(
    rules: Sequence[Rule],
    rejection_masks: Sequence[np.ndarray],
    costs: Mapping[str, float],
) -> list[Rule]:
    """Order rules greedily by additional rejections per unit cost of metrics not yet computed.

    ``rejection_masks`` marks the sampled documents that each rule rejects. Metrics missing from
    ``costs`` are free. Rejection counts are smoothed by adding 0.5, so that rules that reject
    nothing run cheapest first.
    """
    pending, remaining_costs, ordered = (
        dict(zip(rules, rejection_masks)),
        dict(costs),
        [],
    )

    def cost_per_rejection(rule: Rule) -> float:
        return sum(remaining_costs.get(name, 0.0) for name in rule.measures) / (
            pending[rule].sum() + 0.5
        )

    while pending:
        ordered.append(min(pending, key=cost_per_rejection))
        rejected = pending.pop(ordered[-1])
        pending = {rule: mask & ~rejected for rule, mask in pending.items()}
        remaining_costs = {
            name: cost
            for name, cost in remaining_costs.items()
            if name not in ordered[-1].measures
        }
    return ordered


def run_cascade(
    cascade: Sequence[Rule],
    texts: TextBatch,
    precomputed: Mapping[str, np.ndarray] | None = None,
) -> np.ndarray:
    """Return a mask of the texts that pass every rule, skipping further metrics for rejected texts."""
    metrics, active_indices, active_texts = (
        dict(precomputed or {}),
        np.arange(len(texts)),
        texts,
    )
    for rule in cascade:
        for name in rule.measures:
            if name not in metrics:
                if len(active_texts) > len(active_indices):
                    active_texts = texts.take(active_indices)
                metrics[name] = np.zeros(len(texts), np.int64)
                metrics[name][active_indices] = METRICS[name](active_texts)
        active_indices = active_indices[
            ~rule.rejects(*(metrics[name][active_indices] for name in rule.measures))
        ]
    return np.isin(np.arange(len(texts)), active_indices)
