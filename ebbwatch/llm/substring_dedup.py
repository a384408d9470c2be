"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a byte string of the given length. Its *anchor* is its minimizer: the smallest hash
among its substrings of a shorter, fixed length. Equal windows have equal anchors, so:

1. Windows whose anchor occurs once in the corpus are unique and are filtered out.
2. All windows with the same anchor are shuffled to one *bucket* (the ``home`` column), identified
   by one of the anchor's locations. Duplicated passages therefore stay in contiguous *segments*,
   and a suffix array over a few buckets' segments finds exactly which of their windows repeat.
3. A *hot* anchor, one too frequent for a single bucket, is not assigned a bucket. Its segments are
   range-partitioned (by the ``crowd`` column) and searched in bounded chunks. This resolves the
   repeats within each chunk, and one copy of each of the chunk's windows is processed recursively
   with longer anchors. The longest anchor is the window itself, so at that level a hot anchor
   implies a repeated window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.arrays import SpanHashes, factorize, first_occurrences, run_bounds
from ebbwatch.llm.suffix_array import (
    mark_repeated_and_first_windows,
    mark_repeated_windows,
)
from ebbwatch.llm.tasks import (
    Batches,
    map_partitions,
    map_text_groups,
    map_texts,
    materialize_narrow,
    pieces,
    repartition_narrow,
)
from ebbwatch.llm.texts import TextBatch, doc_id, text_or_empty
from ebbwatch.sources.scratch import materialize

WINDOW_BYTES = 400
# A bucket covers the anchors in HOME_BYTES of one text, each with at most HOME_COPIES occurrences.
HOME_BYTES = 8192
HOME_COPIES = 128

_WINDOWS_AT_ONCE = 1 << 16

# Composite key of a text. Rows with the same key have equal texts, so the same bytes are removed.
_KEY = ["key", "checksum"]
_KEY_SCHEMA = "key bigint, checksum bigint"


def remove_repeated_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES, home_copies: int = HOME_COPIES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the original input and never cross document boundaries. ``home_copies``
    bounds per-task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans,
    as UTF-8 byte offsets ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes, as
    ``binary`` because a span may split a character). Null text is treated as empty, ids may be null
    or duplicated, duplicate rows count as repeats of each other, and other columns are ignored.
    """
    if length < 1 or home_copies < 2:
        raise SettingsError("length must be at least 1 and home_copies at least 2")
    texts_df = docs.select(
        doc_id(), text_or_empty().cast("binary").alias("text")
    ).withColumns({"key": coalesce("doc_id", lit(0)), "checksum": xxhash64("text")})
    anchor_lengths = sorted({max(1, length // 3), length - length // 12, length})
    spans_df = _find_repeated_spans(
        texts_df.drop("doc_id"), length, anchor_lengths, home_copies
    )
    text_spans_df = spans_df.groupBy(_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return map_texts(
        texts_df.join(text_spans_df, _KEY, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start:long,end:long>>, kept binary",
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, anchor_lengths: Sequence[int], home_copies: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover the repeated windows in ``texts_df``."""
    anchor_length, *longer_anchor_lengths = anchor_lengths
    segments_df = _find_candidate_segments(texts_df, length, anchor_length, home_copies)
    spans_df = map_text_groups(
        segments_df.filter(col("home").isNotNull()),
        "home",
        functools.partial(_find_repeats_in_buckets, length=length),
        f"{_KEY_SCHEMA}, start bigint, end bigint",
    )
    hot_df = segments_df.filter(col("home").isNull())
    if not longer_anchor_lengths:
        return spans_df.union(
            hot_df.select(*_KEY, "start", col("start") + F.length("text"))
        )
    hot_count = hot_df.count()
    if hot_count == 0:
        return spans_df

    sorted_hot_df = hot_df.repartitionByRange(
        "crowd", *_KEY, "start"
    ).sortWithinPartitions("crowd")
    reduced_df = materialize(
        map_texts(
            sorted_hot_df,
            functools.partial(_reduce_hot_buckets, length=length),
            f"{_KEY_SCHEMA}, start bigint, end bigint, text binary",
        )
    )
    resolved_df = reduced_df.filter(col("text").isNull()).drop("text")
    unresolved_df = reduced_df.filter(col("text").isNotNull())

    content_key = [
        xxhash64(lit(1), "text").alias("key"),
        xxhash64("text").alias("checksum"),
    ]
    origins_df = unresolved_df.select(
        *content_key, "text", struct(*_KEY, "start").alias("origin")
    )
    distinct_df = materialize(origins_df.groupBy(*_KEY, "text").count())
    duplicates_df = distinct_df.filter(col("count") > 1).select(
        *_KEY, lit(0), F.length("text")
    )
    segment_spans_df = _find_repeated_spans(
        distinct_df.drop("count"), length, longer_anchor_lengths, home_copies
    ).union(duplicates_df)
    source_offsets = (col("origin.start") + col(name) for name in ("start", "end"))
    source_spans_df = origins_df.join(segment_spans_df, _KEY).select(
        "origin.key", "origin.checksum", *source_offsets
    )
    return spans_df.union(resolved_df).union(
        materialize_narrow(source_spans_df, hot_count)
    )


def _find_candidate_segments(
    texts_df: DataFrame, length: int, anchor_length: int, home_copies: int
) -> DataFrame:
    """Group the windows whose anchor occurs more than once into segments, each window in one.

    For segments with hot anchors, ``home`` is null and ``crowd`` is the smallest of those anchors.
    """
    runs_df = materialize(
        map_partitions(
            texts_df,
            functools.partial(
                _find_anchor_runs, length=length, anchor_length=anchor_length
            ),
            f"{_KEY_SCHEMA}, anchor bigint, first int, last int, places int",
        )
    )
    location_hash = xxhash64(*_KEY, floor(col("first") / HOME_BYTES))
    buckets_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("places").alias("copies"), F.min(location_hash).alias("home"))
        .filter(col("copies") > 1)
        .select("anchor", when(col("copies") <= home_copies, col("home")).alias("home"))
    )
    hot_anchor = when(col("home").isNull(), col("anchor")).otherwise(0).alias("crowd")
    candidate_runs_df = (
        runs_df.join(repartition_narrow(buckets_df, runs_df.count()), "anchor")
        .groupBy(_KEY)
        .agg(
            sort_array(collect_set(struct("first", "last", "home", hot_anchor))).alias(
                "runs"
            )
        )
    )
    return materialize(
        map_texts(
            texts_df.join(candidate_runs_df, _KEY),
            functools.partial(_extract_segments, length=length),
            f"{_KEY_SCHEMA}, home bigint, crowd bigint, start bigint, text binary",
        )
    )


def _find_anchor_runs(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[list]:
    """Yield runs of consecutive windows sharing an anchor, with first and last window offsets."""
    for piece in pieces(batches):
        texts = TextBatch.of(piece["text"])
        block_runs = [
            _find_runs_in_block(texts, block_start, length, anchor_length)
            for block_start in range(0, len(texts.data) - length + 1, _WINDOWS_AT_ONCE)
        ]
        if block_runs:
            row, *columns = map(np.concatenate, zip(*block_runs))
            yield [*(piece[name].take(row) for name in _KEY), *columns]


def _find_runs_in_block(
    texts: TextBatch, block_start: int, length: int, anchor_length: int
) -> tuple:
    """Return the anchor runs for windows that start in one block of bytes, as column arrays.

    The occurrence count (the ``places`` column) is 2 if the anchor recurs within the run, since the
    run may then contain repeats of its own windows.
    """
    data = texts.data[block_start : block_start + _WINDOWS_AT_ONCE + length - 1]
    hashes = SpanHashes(data)(
        slice(len(data) - anchor_length + 1), slice(anchor_length, None)
    )
    anchors = hashes
    covered = 1
    width = length - anchor_length + 1
    while covered < width:
        step = min(covered, width - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step

    bounds = np.union1d(
        run_bounds(anchors), np.clip(texts.bounds - block_start, 0, len(anchors))
    )
    row = np.searchsorted(texts.bounds, block_start + bounds[:-1], "right") - 1
    last = np.minimum(bounds[1:] - 1, texts.bounds[row + 1] - block_start - length)
    in_bounds = bounds[:-1] <= last
    row = row[in_bounds]
    first = bounds[:-1][in_bounds]
    last = last[in_bounds]
    recurrences = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    occurrences = 1 + (
        np.searchsorted(recurrences, last) > np.searchsorted(recurrences, first)
    )
    offset = block_start - texts.bounds[row]
    return (
        row,
        anchors[first].view(np.int64),
        first + offset,
        last + offset,
        occurrences,
    )


def _extract_segments(piece: pa.RecordBatch, length: int) -> list:
    """Merge each text's adjacent runs that share a bucket into segments and extract their bytes."""
    texts = TextBatch.of(piece["text"])
    row = piece["runs"].value_parent_indices().to_numpy()
    first, last, buckets, hot_anchors = piece["runs"].flatten().flatten()
    first = first.to_numpy().astype(np.int64)
    last = last.to_numpy().astype(np.int64)
    island_ids = np.cumsum(first != np.append(0, last[:-1] + 1))
    bounds = run_bounds(
        row, island_ids, buckets.dictionary_encode("encode").indices.to_numpy()
    )
    first_run, last_run = bounds[:-1], bounds[1:] - 1
    base = texts.bounds[row[first_run]]
    content = _slice_bytes(
        texts, base + first[first_run], base + last[last_run] + length
    )
    min_anchors = np.minimum.reduceat(
        hot_anchors.to_numpy().view(np.uint64), first_run
    ).view(np.int64)
    keys = (piece[name].take(row[first_run]) for name in _KEY)
    return [*keys, buckets.take(first_run), min_anchors, first[first_run], content]


def _slice_bytes(texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        texts.data[start:end].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _find_repeats_in_buckets(piece: pa.RecordBatch, length: int) -> list:
    """Return the repeated spans in segments, deduplicating segments before suffix sorting."""
    ids = factorize(piece["text"])
    distinct = TextBatch.of(piece["text"]).take(first_occurrences(ids))
    return _add_duplicate_segment_spans(
        piece,
        ids,
        *_windows_to_spans(distinct, mark_repeated_windows(distinct, length), length),
    )


def _reduce_hot_buckets(piece: pa.RecordBatch, length: int) -> list:
    """Return the chunk's repeated spans (null text) and segments with one copy of each window."""
    ids = factorize(piece["text"])
    distinct_rows = piece.take(first_occurrences(ids))
    distinct = TextBatch.of(distinct_rows["text"])
    repeated_mask, first_mask = mark_repeated_and_first_windows(distinct, length)
    resolved_spans = _add_duplicate_segment_spans(
        piece, ids, *_windows_to_spans(distinct, repeated_mask, length)
    )

    row, start, end = _windows_to_spans(distinct, first_mask, length)
    content = _slice_bytes(
        distinct, distinct.bounds[row] + start, distinct.bounds[row] + end
    )
    spans = map(
        np.concatenate,
        zip(resolved_spans, _to_document_spans(distinct_rows, row, start, end)),
    )
    return [*spans, [None] * len(resolved_spans[0]) + content]


def _windows_to_spans(texts: TextBatch, mask: np.ndarray, length: int) -> tuple:
    """Convert each run of marked windows to a text index and start and end offsets in that text."""
    windows = np.flatnonzero(mask)
    text_idx = np.searchsorted(texts.bounds, windows, "right") - 1
    runs = run_bounds(windows - np.arange(len(windows)), text_idx)
    offsets = windows - texts.bounds[text_idx]
    return text_idx[runs[:-1]], offsets[runs[:-1]], offsets[runs[1:] - 1] + length


def _add_duplicate_segment_spans(
    piece: pa.RecordBatch,
    ids: np.ndarray,
    owner: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> list:
    """Combine the spans found in distinct segments with a full span for each duplicated segment."""
    duplicate_rows = np.flatnonzero(np.bincount(ids)[ids] > 1)
    row = np.concatenate([first_occurrences(ids)[owner], duplicate_rows])
    start = np.concatenate([start, np.zeros_like(duplicate_rows)])
    end = np.concatenate(
        [end, np.diff(TextBatch.of(piece["text"]).bounds)[duplicate_rows]]
    )
    return _to_document_spans(piece, row, start, end)


def _to_document_spans(
    piece: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list:
    """Convert segment-relative spans to spans in the segments' source texts."""
    base = piece["start"].to_numpy()[row]
    return [*(piece[name].take(row) for name in _KEY), base + start, base + end]


def _remove_spans(piece: pa.RecordBatch) -> list:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    sizes, all_removed, all_kept = [], [], []
    for text, spans in zip(piece["text"].to_pylist(), piece["spans"].to_pylist()):
        removed, kept_parts, cursor = [], [], 0
        for start, end in sorted(spans or ()):
            if start > cursor or not removed:
                kept_parts.append(text[cursor:start])
                removed.append({"start": start})
            removed[-1]["end"] = cursor = max(cursor, end)
        sizes.append(len(text))
        all_removed.append(removed)
        all_kept.append(b"".join([*kept_parts, text[cursor:]]))
    return [piece["doc_id"], sizes, all_removed, all_kept]
