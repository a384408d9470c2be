"""Detect credentials and use corpus-wide ownership to classify which are likely to be live.

A value shared by many owners is assumed to be copied from documentation or a template. A value with
a single owner is probably a real credential, however many of their repositories contain it. Only
the SHA-256 of a value is stored or shuffled. The module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ebbwatch.llm.texts import doc_id, text_or_empty
from ebbwatch.operators.ranking import before, cumulative_frame
from ebbwatch.sources.scratch import materialize

_KEYWORD_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?"""
_VALUE_PATTERN = r"""\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Patterns by kind, in tie-break order for spans with the same start. After the three base kinds,
# "owned" matches an unlabelled token, which is reported only if classified as live, and "chained"
# matches an assignment whose keyword was consumed as part of the previous assignment's value.
PATTERNS = {
    "assign": rf"{_KEYWORD_PATTERN}\x20*[:=]{_VALUE_PATTERN}",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "owned": r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{24,}",
    "chained": rf"[:=](?<={_KEYWORD_PATTERN}\x20{{0,64}}[:=]){_VALUE_PATTERN}(?<=[A-Za-z0-9+/_.=-]{{8}})",
}
KINDS = tuple(PATTERNS)
BASE_KINDS = KINDS[:3]
MIN_VALUE_CHARS = 8

# Generated keys alternate often between letters and digits. Names, dates and UUIDs are not keys.
_HIGH_ENTROPY_PATTERN = r"^(?>.*?(?:[A-Za-z][0-9]|[0-9][A-Za-z])){4}"
_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|changeme|placeholder|dummy|redacted|your[_-]|(.)\1{7}"
)

# Replacement text for redacted values, by verdict.
MASKS = {"live": "[SECRET]", "example": "[EXAMPLE]", "placeholder": "[EXAMPLE]"}


@dataclass(frozen=True)
class OwnershipSettings:
    """Ownership column names and the thresholds for classifying a value as a copied example.

    A value is an example if it has at least ``example_owners`` owners, or more than one owner and
    at least ``example_repositories`` repositories. Repositories are scoped to their owner, and null
    counts as a distinct owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return one row per reported match, leftmost and non-overlapping within its ``kind``.

    ``start`` and the exclusive ``end`` are code point offsets and include an assignment's keyword;
    ``value_start`` and ``value_end`` are UTF-8 byte offsets of the value alone. ``secret`` is the
    value's hash, ``n_owners`` and ``n_repositories`` count the owners and repositories containing
    it, and ``verdict`` is ``example``, ``placeholder`` or ``live``. ``document`` is the input row's
    key; duplicate rows are treated as one document.
    """
    candidates_df = materialize(_find_candidates(docs, ownership))
    ownership_counts_df = materialize(
        candidates_df.select("secret", "document.owner", "document.repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_copied = (n_owners >= ownership.example_owners) | (
        (n_owners > 1) & (n_repositories >= ownership.example_repositories)
    )
    verdict = (
        when(is_copied, "example")
        .when(col("is_dummy"), "placeholder")
        .otherwise("live")
    )
    return (
        candidates_df.join(ownership_counts_df, "secret")
        .withColumns({"verdict": verdict, "doc_id": col("document.doc_id")})
        .filter((col("kind") != "owned") | (col("verdict") == "live"))
        .drop("is_dummy")
    )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, with spans sorted by start, then ``KINDS``.

    Each span has ``start``, ``kind_no``, ``kind``, ``end``, ``verdict``, ``n_owners`` and
    ``n_repositories``. Null text has no spans. Ids may be null or duplicated, and other columns are
    ignored.
    """
    span = struct(
        "start", "kind_no", "kind", "end", "verdict", "n_owners", "n_repositories"
    )
    grouped_secrets = find_secrets(docs, ownership).groupBy("document")
    spans_df = grouped_secrets.agg(sort_array(collect_list(span)).alias("spans"))
    return (
        docs.select(_document_key(ownership))
        .join(spans_df, "document", "left")
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``docs`` with each reported value replaced by the mask for its verdict.

    Overlapping values share one mask, and ``n_chars`` is updated if the column exists. No rows are
    dropped, and rows without secrets, including those with null text, are unchanged.
    """
    window = Window.partitionBy("document").orderBy("value_start", "kind_no")
    prev_max_end = coalesce(F.max("value_end").over(before(window)), lit(0))
    mask = create_map(*(lit(item) for pair in MASKS.items() for item in pair))[
        col("verdict")
    ]
    gap = struct("reached", "value_start", mask.alias("mask"))
    starts_new_span = col("value_start") >= col("reached")
    edits_df = (
        find_secrets(docs, ownership)
        .withColumn("reached", prev_max_end)
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
            F.max("value_end").alias("tail"),
        )
    )

    def slice_text(start: Column, end: Column) -> Column:
        return substr("bytes", (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    masked_segments = transform(
        "gaps", lambda g: concat(slice_text(g.reached, g.value_start), g.mask)
    )
    redacted = concat(
        array_join(masked_segments, ""), slice_text(col("tail"), length("bytes"))
    )
    redacted_df = (
        docs.select(_document_key(ownership), struct("*").alias("row"))
        .join(edits_df, "document", "left")
        .withColumn("bytes", col("row.text").cast("binary"))
        .select("row", redacted.alias("redacted"))
    )
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    columns = {name: col("row")[name] for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = coalesce(
            updates[name].cast(docs.schema[name].dataType), columns[name]
        )
    return redacted_df.select([column.alias(name) for name, column in columns.items()])


def _document_key(ownership: OwnershipSettings) -> Column:
    """Build the composite join key that identifies a document. Null fields compare as equal."""
    return struct(
        doc_id(),
        col(ownership.owner).cast("string").alias("owner"),
        col(ownership.repository).cast("string").alias("repository"),
        xxhash64(text_or_empty()).alias("checksum"),
    ).alias("document")


def _find_matches(docs: DataFrame, ownership: OwnershipSettings) -> DataFrame:
    """Return all pattern matches, with the char and byte gap since that pattern's previous match."""
    pattern_matches = [
        struct(
            lit(kind_no).alias("kind_no"),
            lit(kind).alias("kind"),
            lit(pattern).alias("pattern"),
            regexp_extract_all("text", lit(pattern), 0).alias("match"),
        )
        for kind_no, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    gap_lengths = transform(
        split("text", col("pattern")),
        lambda gap: struct(
            length(gap).alias("chars"), octet_length(gap).alias("bytes")
        ),
    )
    exploded_matches = posexplode(arrays_zip("match", gap_lengths.alias("gap"))).alias(
        "number", "found"
    )
    return (
        docs.select(_document_key(ownership), text_or_empty())
        .select("document", "text", inline(array(*pattern_matches)))
        .filter(size("match") > 0)
        .select("document", "kind_no", "kind", exploded_matches)
        .select("document", "kind_no", "kind", "number", "found.*")
        .filter(col("match").isNotNull())
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipSettings) -> DataFrame:
    """Return the matches that pass the filters for their kind, with offsets and the value's hash."""
    kind, value = col("kind"), col("value")
    is_base = kind.isin(*BASE_KINDS)
    cumulative_window = cumulative_frame(
        Window.partitionBy("document", "kind_no").orderBy("number")
    )
    preceding_window = before(
        Window.partitionBy("document").orderBy("start", "kind_no")
    )
    assigned_value = when(
        kind.isin("assign", "chained"),
        regexp_extract("match", f"[:=]{_VALUE_PATTERN}", 1),
    )
    looks_generated = value.rlike(_HIGH_ENTROPY_PATTERN) & ~value.rlike(_UUID_PATTERN)
    return (
        _find_matches(docs, ownership)
        .repartition("document")
        .distinct()
        .withColumns(
            {
                "end": F.sum(col("gap.chars") + length("match")).over(
                    cumulative_window
                ),
                "value_end": F.sum(col("gap.bytes") + octet_length("match")).over(
                    cumulative_window
                ),
                "value": coalesce(assigned_value, "match"),
            }
        )
        .filter(
            (length(value) >= MIN_VALUE_CHARS) & ((kind != "owned") | looks_generated)
        )
        .withColumn("start", col("end") - length("match"))
        .withColumn(
            "base_reach", F.max(when(is_base, col("end"))).over(preceding_window)
        )
        .filter(is_base | (coalesce("base_reach", lit(0)) < col("end")))
        .select(
            "document",
            "kind_no",
            "kind",
            "start",
            "end",
            (col("value_end") - octet_length(value)).alias("value_start"),
            "value_end",
            sha2(value, 256).alias("secret"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_dummy"),
        )
    )
