"""Text and word definitions shared by the corpus operators, for both Spark and NumPy."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from ebbwatch.llm.arrays import SpanHashes, binary_array, factorize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to ``bigint``."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def word_count() -> Column:
    """Return the number of words in the ``text`` column, or 0 for null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous UTF-8 buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> TextBatch:
        """Return the texts at the given indices."""
        return TextBatch.of(binary_array(self.data, self.bounds).take(indices))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def between(self, low: int, high: int) -> np.ndarray:
        """Return a mask of the bytes with values between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(low) <= high - low

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    @functools.cached_property
    def words(self) -> Spans:
        """The spans that match ``WORD_PATTERN``."""
        return self.runs(~(self.between(0x09, 0x0D) | (self.data == 0x20)))

    def word_hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        return SpanHashes(self.data)(self.words.starts, self.words.ends)

    def ids_of(self, spans: Spans) -> np.ndarray:
        """Factorize spans into zero-based ids that are equal if and only if the bytes are equal."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.data))
        return factorize(
            binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))
        )
