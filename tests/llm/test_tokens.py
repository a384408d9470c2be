"""Test encoding, token files and token counts against full-text tokenization."""

import functools
import itertools
import math
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ebbwatch.errors import SettingsError
from ebbwatch.llm import queries, tokens
from ebbwatch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from ebbwatch.llm.token_files import SequenceFile, read_token_files, write_token_files
from ebbwatch.llm.tokens import ID_TYPE, Encoder
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎  　﻿́'._|aSΣİéǅЖ×9漢😀<",
    *("  ", " \n", "'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"),
]

load = functools.cache(Tokenizer.from_file)


def reference_token_ids(encoder, text):
    return [
        *load(encoder.path).encode(text or "", add_special_tokens=False).ids,
        encoder.end_id,
    ]


def assert_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [reference_token_ids(encoder, text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    assert_matches_tokenizer(Encoder.named(name, end_id=1), texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    for seed in (1, 2, 3, 1, 2, 1):
        assert_matches_tokenizer(queries.training_encoder(), [generate_text(seed, 80)])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(queries.training_encoder().path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder.named("prefixed.json", end_id=1, folder=str(tmp_path))
    assert_matches_tokenizer(encoder, ["one\ntwo three", None])


def expected_stored_documents(encoder, rows):
    """Yield each document's ID, token offset, token count and token bytes, in file order."""
    offset = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = reference_token_ids(encoder, text)
        yield doc_id, offset, len(ids), np.array(ids, ID_TYPE).tobytes()
        offset += len(ids)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_files_round_trip_all_documents(spark, tmp_path, rows):
    encoder = Encoder.named("word_bpe_49k.json", end_id=1)
    output_dir = f"{tmp_path}/my tokens"
    write_token_files(
        with_conflicting_columns(documents(spark, rows)), output_dir, encoder, 64, 5
    )
    assert to_multiset(read_token_files(spark, output_dir)) == Counter(
        expected_stored_documents(encoder, rows)
    )
    with pytest.raises(SettingsError, match="already holds"):
        write_token_files(documents(spark, rows), output_dir, encoder)


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_sequence_files_support_zero_copy_random_access(
    spark, tmp_path, end_id, id_type
):
    encoder = Encoder.named("byte_bpe_50k.json", end_id)
    rows = [(97 * i % 101, generate_text(i, i)) for i in range(101)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest_df = write_token_files(
            documents(spark, rows), str(tmp_path), encoder, 16, 3
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    manifest = manifest_df.collect()
    assert len(manifest) > 1
    expected = list(expected_stored_documents(encoder, rows))
    assert to_multiset(read_token_files(spark, str(tmp_path))) == Counter(expected)

    token_stream = []
    for entry in sorted(manifest, key=lambda entry: entry.first_sequence):
        schema = pa.ipc.open_stream(tmp_path / entry.file).schema
        assert schema.field("input_ids").type == pa.list_(id_type, 16)
        file, allocated_before = (
            SequenceFile(tmp_path.as_uri(), entry),
            pa.total_allocated_bytes(),
        )
        reversed_sequences = [file[i] for i in reversed(range(len(file)))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert all(mask.true_count == 16 for _, mask in reversed_sequences[1:])
        token_stream += [
            n
            for ids, mask in reversed(reversed_sequences)
            for n in ids.filter(mask).to_pylist()
        ]
    assert np.array(token_stream, ID_TYPE).tobytes() == b"".join(
        ids for *_, ids in expected
    )


def test_token_file_query_checksums_each_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    encoder = Encoder.named("word_bpe_49k.json", end_id=1)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = Counter(
        (*row, zlib.crc32(ids))
        for *row, ids in expected_stored_documents(encoder, rows)
    )
    assert to_multiset(queries.token_file_contents(spark, data_dir)) == expected


def test_histogram_totals_quantiles_and_truncation_match_reference(spark, as_if_large):
    encoder = queries.training_encoder()
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, i % 9)) for i in range(88)
    ]
    lengths = sorted(len(reference_token_ids(encoder, row[1])) for row in rows)
    histogram_df = length_histogram(
        with_conflicting_columns(documents(spark, rows)), encoder
    )
    assert to_multiset(histogram_df) == Counter(
        (
            length,
            lengths.count(length),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            100,
            sum(lengths),
            sum(n <= length for n in lengths) / 100,
            sum(min(n, length) for n in lengths),
        )
        for length in set(lengths)
    )
    quantiles = [0, 0.07, 0.5, 0.555, 0.99, 1]
    limits = [0, 1, 7, 1024, 10**7]
    assert dict(length_quantiles(histogram_df, quantiles).collect()) == {
        q: lengths[max(1, math.ceil(Fraction(str(q)) * 100)) - 1] for q in quantiles
    }
    assert to_multiset(truncated_totals(histogram_df, limits)) == Counter(
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    )


def test_empty_input_returns_empty_histogram(spark):
    histogram_df = length_histogram(documents(spark, []), queries.training_encoder())
    assert histogram_df.count() == truncated_totals(histogram_df, [8]).count() == 0


def test_histogram_query_counts_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    encoder = queries.training_encoder()
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    actual = (
        queries.token_length_histogram(spark, data_dir)
        .select("length", "n_docs")
        .collect()
    )
    assert dict(actual) == Counter(
        len(reference_token_ids(encoder, row.text)) for row in rows
    )
