"""End-to-end tests for the corpus CLI commands, from input files to output directory."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ebbwatch.llm.cli import main
from ebbwatch.llm.token_files import read_token_files
from tests.llm.corpus import to_multiset, documents, replace_random_words, generate_text

# The password is a dummy value for the test.
CLEAN_ROWS = [(i, generate_text(i, 120), "ab"[i % 2]) for i in range(8)]
SECRET_ROW = (8, f"{generate_text(8, 99)} password=q1w2e3r4t5", "a")
NEAR_DUPLICATE_ROW = (9, replace_random_words(CLEAN_ROWS[0][1], 1, 0), "b")
LOW_QUALITY_ROW = (10, "buy now " * 99, "b")
ROWS = [*CLEAN_ROWS, SECRET_ROW, NEAR_DUPLICATE_ROW, LOW_QUALITY_ROW]


@pytest.fixture
def docs(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/docs")
    return f"{tmp_path}/docs"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *options):
        assert main([name, *map(str, options), "--out", f"{tmp_path}/{name}"]) == 0
        return f"{tmp_path}/{name}"

    return run_command


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(vocabulary, texts):
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding.ids) + 1 for encoding in encodings]


def column(folder, name):
    return pq.read_table(folder)[name].to_pylist()


def test_commands_chain_from_raw_documents_to_packed_sequences(docs, run, vocabulary):
    for name in ("filter", "dedup", "mask-secrets"):
        docs = run(name, "--docs", docs)
    assert sorted(column(docs, "doc_id")) == list(range(9))
    assert f"{generate_text(8, 99)} password=[SECRET]" in column(docs, "text")

    mixed_dir = run("mix", "--docs", docs, "--weights", "a=1", "--volume", 9)
    assert sorted(column(mixed_dir, "doc_id")) == sorted([0, 2, 4, 6, 8] * 2)

    packed_dir = run(
        "pack", "--docs", mixed_dir, "--tokenizer", vocabulary, "--end-id", 2
    )
    sequence_lengths = [len(ids) // 4 for ids in column(packed_dir, "ids")]
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) == sum(
        count_tokens(vocabulary, column(mixed_dir, "text"))
    )


def test_encode_and_count_tokens_match_tokenizer(spark, docs, run, vocabulary):
    options = ("--docs", docs, "--tokenizer", vocabulary, "--end-id", 2)
    expected = count_tokens(vocabulary, [text for _, text, _ in ROWS])
    tokens_df = read_token_files(spark, run("encode", *options, "--context", 64))
    assert sorted(to_multiset(tokens_df, "doc_id", "n_tokens")) == list(
        enumerate(expected)
    )
    assert set(column(run("count-tokens", *options), "total_tokens")) == {sum(expected)}


def test_cut_repeats_removes_only_duplicated_text(docs, run):
    rows = pq.read_table(run("cut-repeats", "--docs", docs, "--bytes", 100)).to_pylist()
    assert {row["doc_id"] for row in rows if row["removed"]} == {0, 9, 10}


def test_low_quality_document_gets_lowest_score(docs, run, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 10], "good": [1, 1, 0]}), tmp_path / "labels"
    )
    scores_dir = run(
        "score", "--docs", docs, "--labels", tmp_path / "labels", "--label", "good"
    )
    assert min(zip(column(scores_dir, "score"), column(scores_dir, "doc_id")))[1] == 10


def test_search_finds_maximum_inner_product(spark, run, tmp_path):
    vectors_path = tmp_path / "vectors"
    table = pa.table(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [2.0, 0.5], [-1.0, 1.0]]}
    )
    pq.write_table(table, vectors_path)
    results_dir = run(
        "search", "--embeddings", vectors_path, "--queries", vectors_path, "--top", 1
    )
    assert set(to_multiset(spark.read.parquet(results_dir), "query_id", "vec_id")) == {
        (1, 2),
        (2, 2),
        (3, 3),
    }


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("filter --docs {docs} --out {docs}", "exists already"),
        ("filter --docs {docs}-absent --out {docs}-out", "no Parquet data"),
        ("mask-secrets --docs {docs} --owner team --out {docs}-out", "no column team"),
        ("dedup --docs {docs} --threshold 2 --out {docs}-out", "threshold"),
        (
            "pack --docs {docs} --tokenizer none --end-id 2 --out {docs}-out",
            "no vocabulary",
        ),
    ],
)
def test_invalid_arguments_report_error_without_side_effects(
    docs, capsys, line, complaint
):
    assert main([arg.format(docs=docs) for arg in line.split()]) == 2
    assert complaint in capsys.readouterr().err
    assert len(column(docs, "doc_id")) == len(ROWS) and not os.path.exists(
        f"{docs}-out"
    )
