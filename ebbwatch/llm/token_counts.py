"""Exact token statistics for any context limit, computed from one document length histogram."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, greatest, lit, when

from ebbwatch.errors import SettingsError
from ebbwatch.llm.tasks import map_texts
from ebbwatch.llm.texts import text_or_empty
from ebbwatch.llm.tokens import ENCODING_PIECE_BYTES, Encoder
from ebbwatch.operators.ranking import ShardedOrder
from ebbwatch.sources.scratch import materialize


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct encoded ``length``, with totals over that length and above.

    ``n_docs`` is the number of documents of this length. ``docs_at_least`` and ``tokens_at_least``
    are the suffix sums, ``total_docs`` and ``total_tokens`` are corpus totals, ``share_at_most`` is
    the fraction of documents of at most this length, and ``truncated_tokens`` is the number of
    tokens that remain if every document is truncated to this length.

    A corpus of ``n`` tokens has fewer than ``sqrt(2 n) + 1`` distinct lengths. Null text is treated
    as empty, duplicate rows are counted, columns other than ``text`` are ignored, and empty input
    produces no rows.
    """
    lengths_df = map_texts(
        docs.select(text_or_empty()),
        lambda chunk: [np.diff(encoder.encode(chunk["text"])[1])],
        "length bigint",
        ENCODING_PIECE_BYTES,
    )
    length, n_docs = col("length"), col("n_docs")
    counts_df = materialize(lengths_df.groupBy(length).agg(count("*").alias("n_docs")))
    counts_df = counts_df.withColumn("descending", -length)
    cumulative_df = ShardedOrder.of(counts_df, (), ["descending"]).running_totals(
        counts_df, {"docs": n_docs, "tokens": length * n_docs}
    )
    docs_at_least = col("docs")
    tokens_at_least = col("tokens")
    total_docs = col("docs_total")
    total_tokens = col("tokens_total")
    return cumulative_df.select(
        length,
        n_docs,
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - docs_at_least + n_docs) / total_docs).alias("share_at_most"),
        (total_tokens - tokens_at_least + length * docs_at_least).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``length`` covering that fraction of documents."""
    if not shares or not all(0 <= share <= 1 for share in shares):
        raise SettingsError("give one or more shares between 0 and 1")
    decimal_shares = array(
        *(lit(Decimal(str(share))).cast("decimal(13, 12)") for share in shares)
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    n_shorter_docs = col("total_docs") - col("docs_at_least")
    return (
        histogram.withColumn("share", explode(decimal_shares))
        .filter(rank.between(n_shorter_docs + 1, n_shorter_docs + col("n_docs")))
        .select(col("share").cast("double"), "length")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count retained ``tokens`` and truncated documents (``docs_cut``)."""
    if not limits or min(limits) < 0:
        raise SettingsError("give one or more context limits of 0 or more")
    limit = col("context_limit")
    n_long_docs, long_doc_tokens = (
        F.max(when(col("length") > limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            (F.max("total_tokens") - long_doc_tokens + limit * n_long_docs).alias(
                "tokens"
            ),
            n_long_docs.alias("docs_cut"),
        )
    )
