"""Pack documents into fixed-capacity sequences using dominance reduction and best-fit decreasing.

Chunks of equal length are interchangeable, so the whole corpus is one bin-packing instance
described by a histogram of at most ``capacity`` counts. Solving it on the histogram yields
*patterns* of lengths and a repeat count for each. Spark then ranks the chunks of each length and
maps each rank to a slot in a sequence.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ebbwatch.errors import SchemaError, SettingsError
from ebbwatch.llm.arrays import binary_array, expand_ranges
from ebbwatch.llm.offsets import with_offsets
from ebbwatch.llm.tasks import map_texts
from ebbwatch.llm.texts import doc_id, text_or_empty
from ebbwatch.llm.tokens import ENCODING_PIECE_BYTES, Encoder
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.scratch import materialize

# Pairs of (chunk lengths in one sequence in descending order, number of such sequences).
Patterns = list[tuple[tuple[int, ...], int]]


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each text and split those longer than ``capacity``, with the partial chunk first.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length``, and ``ids`` as little-endian 32-bit integers. Null text is treated as empty and
    yields a chunk only if the encoder has an end token. Document IDs may be null or duplicated,
    duplicate rows are chunked separately, and other columns are ignored.
    """
    if capacity < 1:
        raise SettingsError("capacity must be at least 1")

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, doc_bounds = encoder.encode(batch["text"])
        doc_lengths = np.diff(doc_bounds)
        num_chunks = -(-doc_lengths // capacity)
        row_idx, chunk_idx = expand_ranges(np.zeros_like(num_chunks), num_chunks)
        starts = np.maximum(
            doc_lengths[row_idx] - (num_chunks[row_idx] - chunk_idx) * capacity, 0
        )
        chunk_bounds = np.append(doc_bounds[row_idx] + starts, len(token_ids))
        return [
            batch["doc_id"].take(row_idx),
            chunk_idx,
            starts,
            np.diff(chunk_bounds),
            binary_array(token_ids, chunk_bounds),
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        docs.select(doc_id(), text_or_empty()),
        chunk_batch,
        schema,
        ENCODING_PIECE_BYTES,
    )


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all others are preserved. Chunks of equal length are assigned to slots
    deterministically, based only on their content.
    """
    hashed_df = materialize(
        chunks_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("int").alias("group"),
            xxhash64("*").alias("draw"),
        )
    ).withColumn("amount", lit(1))
    valid_length = when(col("group").between(1, capacity), col("group"))
    counts = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise SchemaError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    slots_df = create_local_dataframe(
        chunks_df.sparkSession,
        _generate_slots(
            fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
        ),
        "size int, first bigint, end bigint, abreast int, sequence bigint, lead bigint",
    )
    rank = col("before") - col("first")
    per_sequence = col("abreast")
    join_condition = (
        (col("group") == col("size")) & (rank >= 0) & (col("before") < col("end"))
    )
    return (
        with_offsets(hashed_df, hashed_df, counts)
        .join(broadcast(slots_df), join_condition)
        .select(
            "row.*",
            (col("sequence") + call_function("div", rank, per_sequence)).alias(
                "sequence_id"
            ),
            (col("lead") + rank % per_sequence * col("size")).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``doc_ids``, ``lengths`` and concatenated ``ids`` per sequence."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


class _LengthMultiset:
    """A sorted multiset of chunk lengths."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self._lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            bisect.insort(self._lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self._lengths[bisect.bisect_left(self._lengths, length)]

    def smallest(self, k: int) -> list[int]:
        """Return up to ``k`` of the shortest items."""
        return self._items(self._lengths[:k], k)

    def largest(self, k: int, max_length: int) -> list[int]:
        """Return up to ``k`` of the longest items that do not exceed ``max_length``."""
        end = bisect.bisect_right(self._lengths, max_length)
        return self._items(self._lengths[max(0, end - k) : end][::-1], k)

    def lengths_between(self, low: int, high: int) -> list[int]:
        """Return the distinct lengths in ``(low, high]`` in ascending order."""
        upper_bound = bisect.bisect_right
        return self._lengths[
            upper_bound(self._lengths, low) : upper_bound(self._lengths, high)
        ]

    def pairs(self, free_space: int) -> Iterator[tuple[int, int]]:
        """Yield ``(longer, shorter)``, pairing each shorter length with the longest that fits."""
        for shorter in self.lengths_between(0, free_space // 2):
            (longer,) = self.largest(1, free_space - shorter)
            if longer > shorter or self.counts[shorter] > 1:
                yield longer, shorter

    def _items(self, lengths: list[int], k: int) -> list[int]:
        return [n for n in lengths for _ in range(min(k, self.counts[n]))][:k]


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[Patterns, Counter]:
    """Find patterns of up to three chunks used by some optimal packing (Martello and Toth, 1990).

    Returns these fixed patterns and the remaining counts. Removing chunks only eliminates
    alternatives, so a dominant set is repeated until its chunks are exhausted.
    """
    remaining = _LengthMultiset(counts)
    fixed_patterns = []
    for length in sorted(counts, reverse=True):
        while remaining.counts[length]:
            remaining.change(length, -1)
            dominant_items = _find_dominant_items(remaining, capacity - length)
            remaining.change(length, 1)
            if dominant_items is None:
                break
            pattern = tuple(sorted((length, *dominant_items), reverse=True))
            pattern_counts = Counter(pattern)
            repeats = min(
                remaining.counts[item] // count
                for item, count in pattern_counts.items()
            )
            for item, count in pattern_counts.items():
                remaining.change(item, -count * repeats)
            fixed_patterns.append((pattern, repeats))
    return fixed_patterns, +remaining.counts


def _find_dominant_items(
    remaining: _LengthMultiset, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate all other ways to fill ``free_space``, or ``None``.

    Set A dominates set B if B can be partitioned into subsets that each sum to at most a distinct
    item of A. The two sets can then be swapped in any packing.
    """
    smallest = remaining.smallest(3)
    max_items = sum(total <= free_space for total in itertools.accumulate(smallest))
    if max_items == 0:
        return ()
    (longest,) = remaining.largest(1, free_space)
    if max_items == 1 or longest == free_space:
        return (longest,)
    if max_items > 2:
        return None
    pairs = list(remaining.pairs(free_space))
    if max(map(sum, pairs)) <= longest:
        return (longest,)
    # The last pair has the longest second item, so it dominates if its first item is also longest.
    return pairs[-1] if pairs[-1][0] == longest else None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Patterns:
    """Run best-fit decreasing, filling all sequences that share a pattern in one step.

    The best-fitting sequence remains the best fit after receiving a chunk, so it is filled with as
    many chunks of that length as possible before the next sequence is used. Each length therefore
    adds at most two patterns.
    """
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_idx = bisect.bisect_left(bins, (length,))
            is_new = best_idx == len(bins)
            free_space, pattern, available = (
                (capacity, (), remaining) if is_new else bins.pop(best_idx)
            )
            per_sequence = min(free_space // length, remaining)
            repeats = min(available, remaining // per_sequence)
            bisect.insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    repeats,
                ),
            )
            if available > repeats and not is_new:
                bisect.insort(bins, (free_space, pattern, available - repeats))
            remaining -= per_sequence * repeats
    return [(pattern, repeats) for _, pattern, repeats in bins]


def _generate_slots(patterns: Patterns) -> Iterator[dict]:
    """Yield the range of chunk ranks assigned to each length in each pattern.

    Each sequence holds ``abreast`` chunks of that length, starting at offset ``lead``. The row
    count depends on the capacity, not on corpus size: there are a few patterns per length, and a
    pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    sequence_id, next_rank = 0, Counter()
    for pattern, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            yield {
                "size": length,
                "first": first_rank,
                "end": next_rank[length],
                "abreast": per_sequence,
                "sequence": sequence_id,
                "lead": offset,
            }
            offset += length * per_sequence
        sequence_id += repeats
