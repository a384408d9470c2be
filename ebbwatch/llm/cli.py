"""Corpus CLI with one subcommand per operator. Each reads Parquet and writes to a new directory."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import EbbwatchError, MissingInputError, SchemaError, SettingsError
from ebbwatch.llm.mixing import MixSettings, mix_sources
from ebbwatch.llm.near_dedup import NearDedupSettings, drop_near_duplicates
from ebbwatch.llm.packing import assemble_sequences, pack_chunks, chunk_documents
from ebbwatch.llm.quality_classifier import fit_quality_model
from ebbwatch.llm.quality_rules import filter_by_quality
from ebbwatch.llm.secret_scan import OwnershipSettings, redact_secrets
from ebbwatch.llm.substring_dedup import WINDOW_BYTES, remove_repeated_substrings
from ebbwatch.llm.token_counts import length_histogram
from ebbwatch.llm.token_files import SEQUENCE_LENGTH, write_token_files
from ebbwatch.llm.tokens import Encoder
from ebbwatch.llm.top_k import quantize, top_k_search
from ebbwatch.session import build_session
from ebbwatch.sources import files
from ebbwatch.sources.logs import read_parquet
from ebbwatch.sources.scratch import temporary_tables

Job = Callable[[SparkSession, Namespace], None]


def _read(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    df = read_parquet(spark, path)
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{path} has no column {', '.join(missing)}")
    return df


def _read_docs(
    spark: SparkSession, args: Namespace, *required_columns: str
) -> DataFrame:
    return _read(spark, args.docs, "doc_id", "text", *required_columns)


def _build_encoder(args: Namespace) -> Encoder:
    if not args.tokenizer.is_file():
        raise MissingInputError(f"no vocabulary file at {args.tokenizer}")
    return Encoder(str(args.tokenizer.absolute()), args.end_id)


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass every quality rule."""
    filter_by_quality(_read_docs(spark, args)).write.parquet(args.out)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Train a quality classifier on the labelled documents, then score all documents."""
    docs = _read_docs(spark, args)
    labels = _read(spark, args.labels, "doc_id", args.label)
    examples = labels.select("doc_id", labels[args.label].alias("label"))
    fit_quality_model(docs, examples).score(docs).write.parquet(args.out)


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    settings = NearDedupSettings.for_threshold(args.threshold)
    drop_near_duplicates(_read_docs(spark, args), settings).write.parquet(args.out)


def _dedup_substrings(spark: SparkSession, args: Namespace) -> None:
    """Remove long byte substrings that occur more than once in the corpus."""
    remove_repeated_substrings(_read_docs(spark, args), args.bytes).write.parquet(
        args.out
    )


def _mask_secrets(spark: SparkSession, args: Namespace) -> None:
    """Replace credentials with a placeholder that indicates whether they are likely live."""
    docs = _read_docs(spark, args, args.owner, args.repository)
    redact_secrets(docs, OwnershipSettings(args.owner, args.repository)).write.parquet(
        args.out
    )


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample or downsample sources to their target weights and write shuffled shards."""
    settings = MixSettings(
        dict(args.weights), args.volume, args.max_epochs, seed=args.seed
    )
    mix_sources(
        _read_docs(spark, args, "source"), settings, shard="shard"
    ).write.parquet(args.out)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize and bin-pack documents into sequences, splitting only those that are too long."""
    chunks = chunk_documents(
        _read_docs(spark, args), _build_encoder(args), args.context
    )
    assemble_sequences(pack_chunks(chunks, args.context)).write.parquet(args.out)


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Write the documents' concatenated token ids as Arrow files of fixed-length sequences."""
    write_token_files(
        _read_docs(spark, args), args.out, _build_encoder(args), args.context
    )


def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Build a histogram of document token counts, with totals for each context limit."""
    length_histogram(_read_docs(spark, args), _build_encoder(args)).write.parquet(
        args.out
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k embeddings for each query by inner product."""
    candidates, queries = (
        quantize(_read(spark, path, "vec_id", "embedding"), args.scale)
        for path in (args.embeddings, args.queries)
    )
    top_k_search(candidates, queries, args.top).write.parquet(args.out)


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _required_option(help_text: str, **kwargs: object) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _optional_option(help_text: str, default: object) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_OPTIONS = {
    "--docs": _required_option(
        "documents with doc_id and text, a Parquet file or folder"
    ),
    "--labels": _required_option("table with doc_id and a label of 0 or 1"),
    "--label": _optional_option("the column that holds the label", "quality"),
    "--threshold": _optional_option(
        "least similarity of near copies", NearDedupSettings.threshold
    ),
    "--bytes": _optional_option("length from which a repeat is cut", WINDOW_BYTES),
    "--owner": _optional_option(
        "the column that names a document's owner", OwnershipSettings.owner
    ),
    "--repository": _optional_option(
        "the column that names its repository", OwnershipSettings.repository
    ),
    "--weights": _required_option(
        "such as books=3 web=1; others are left out", nargs="+", type=_parse_weight
    ),
    "--volume": _optional_option(
        "words in the mix per word of the corpus", MixSettings.volume
    ),
    "--max-epochs": _optional_option(
        "how often a source may be repeated", MixSettings.max_epochs
    ),
    "--seed": _optional_option("fixes the draw and the order", MixSettings.seed),
    "--tokenizer": _required_option(
        "vocabulary file, at this path on every executor", type=Path
    ),
    "--end-id": _required_option("the token id that ends each document", type=int),
    "--context": _optional_option("tokens per sequence", SEQUENCE_LENGTH),
    "--embeddings": _required_option("table with vec_id and embedding to search in"),
    "--queries": _required_option("table with vec_id and embedding to search for"),
    "--top": _optional_option("results per query", 5),
    "--scale": _optional_option(
        "components are multiplied by this and rounded down", 256
    ),
    "--out": _required_option("folder for the result; it must not exist yet"),
    "--cores": {
        "type": int,
        "help": "run on this many local cores; omit under spark-submit",
    },
}
_SHARED_OPTIONS = ("--out", "--cores")

_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {
    "filter": (_filter, ("--docs",)),
    "score": (_score, ("--docs", "--labels", "--label")),
    "dedup": (_dedup, ("--docs", "--threshold")),
    "cut-repeats": (_dedup_substrings, ("--docs", "--bytes")),
    "mask-secrets": (_mask_secrets, ("--docs", "--owner", "--repository")),
    "mix": (_mix, ("--docs", "--weights", "--volume", "--max-epochs", "--seed")),
    "pack": (_pack, ("--docs", "--tokenizer", "--end-id", "--context")),
    "encode": (_encode, ("--docs", "--tokenizer", "--end-id", "--context")),
    "count-tokens": (_count_tokens, ("--docs", "--tokenizer", "--end-id")),
    "search": (_search, ("--embeddings", "--queries", "--top", "--scale")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbwatch.llm", description="Corpus preparation on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options + _SHARED_OPTIONS:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success; on invalid input or settings, print an error and return 2."""
    args = _build_parser().parse_args(argv)
    try:
        spark = SparkSession.getActiveSession() or build_session(args.cores)
        if files.exists(spark, args.out):
            raise SettingsError(
                f"{args.out} exists already; choose a new output folder"
            )
        with temporary_tables():
            args.job(spark, args)
    except EbbwatchError as error:
        print(f"ebbwatch.llm: {error}", file=sys.stderr)
        return 2
    return 0
