"""Small test corpora. All words and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.llm.texts import WORD_PATTERN
from ebbwatch.sources.frames import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key checksum start end spans kept score label n_words length ids size target group draw "
    "amount before shard row digest node root document bytes tail kind sequence_id a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstuéß"
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice("       \n") for word in words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a 3-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    sized_records = [
        r | {"n_chars": None if r["text"] is None else len(r["text"])} for r in records
    ]
    return create_local_dataframe(spark, sized_records, SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, duplicate rows and ids, and empty, blank, tiny and huge texts."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\r ", "a"),
        (4, "one", "b"),
        (None, generate_text(1, 120), "b"),
        (None, None, None),
        (5, generate_text(2, 150), "a"),
        (5, generate_text(2, 150), "a"),
        (5, generate_text(3, 90), "b"),
        (-7, "😀 é x\x00y z  <|endoftext|>\n\n it's 漢字" * 30, "é"),
        (2**62, generate_text(4, 190_000), "a"),
        (0, generate_text(5, 80) + ' token = "q7w8e9r0t1y2"', None),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
