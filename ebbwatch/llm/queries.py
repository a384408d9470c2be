"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ebbwatch.llm.mixing import MixSettings, plan_mix, cyclic_weights
from ebbwatch.llm.near_dedup import cluster_near_duplicates
from ebbwatch.llm.packing import pack_chunks, chunk_documents
from ebbwatch.llm.quality_classifier import fit_quality_model
from ebbwatch.llm.quality_rules import MAX_REPEATED_PERCENT, MIN_WORDS, evaluate_quality
from ebbwatch.llm.secret_scan import BASE_KINDS, scan_secrets
from ebbwatch.llm.substring_dedup import remove_repeated_substrings
from ebbwatch.llm.token_counts import length_histogram
from ebbwatch.llm.token_files import read_token_files, write_token_files
from ebbwatch.llm.tokens import Encoder
from ebbwatch.llm.top_k import quantize, top_k_search
from ebbwatch.sources.catalog import read_table
from ebbwatch.sources.scratch import new_scratch_path

MIX = MixSettings(weights=cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2)
CONTEXT_TOKENS = 1024
QUALITY_SCORE_THRESHOLD = 0.7


def training_encoder() -> Encoder:
    """Return the encoder (vocabulary and EOS token id) used to count tokens and pack sequences."""
    return Encoder.named("byte_bpe_50k.json", end_id=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte repeats; return each document's removal counts and the remainder's SHA-256."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files; return each document's offset, size and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = Encoder.named("word_bpe_49k.json", end_id=1)
    write_token_files(_read_documents(spark, data_dir), output_dir, encoder)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score, holding a quarter of the ids out of training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", col("quality").alias("label")
    )
    scored_df = fit_quality_model(docs, train_labels).score(docs)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    evaluated_df = evaluate_quality(
        _read_documents(spark, data_dir), report=metric_names
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated total per length."""
    return length_histogram(_read_documents(spark, data_dir), training_encoder())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, and its spans as ``kind:start:end``."""

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(filter_spans("kind", *BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the data mix, its source's target, and its shards."""
    return plan_mix(_read_documents(spark, data_dir), MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("shards")).alias("taken"),
        "source",
        array_join(col("shards").cast("array<string>"), ",").alias("shards"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings for every 50th id, with vectors quantized in steps of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(vectors, col("vec_id") % 50 == 0, k=5)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks_df = chunk_documents(docs, training_encoder(), CONTEXT_TOKENS)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return one row per chunk."""
    return packing_layout(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))
