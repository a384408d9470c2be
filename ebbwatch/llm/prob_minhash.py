"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHashes,
    factorize,
    first_occurrences,
    expand_ranges,
    run_bounds,
    mix64,
)
from ebbwatch.llm.texts import TextBatch

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text and their relative frequencies (``shares``).

    The shingles of text ``i`` are at ``bounds[i]:bounds[i + 1]``. Every text has at least one.
    """

    hashes: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, ngram_size: int) -> Shingles:
        """Build word n-gram shingles. A text that is too short or empty yields a single shingle."""
        words = texts.words
        counts = np.maximum(words.per_text - ngram_size + 1, 1)
        text_idx, starts = expand_ranges(words.bounds[:-1], counts)
        ends = np.minimum(starts + ngram_size, words.bounds[1:][text_idx])
        hashes = SpanHashes(texts.word_hashes())(starts, ends)
        ids = factorize(hashes + text_idx.view(np.uint64))
        first_seen = first_occurrences(ids)
        return cls(
            hashes[first_seen],
            np.bincount(ids) / counts[text_idx[first_seen]],
            run_bounds(text_idx[first_seen]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def of_texts(self, start: int, end: int) -> Shingles:
        """Return the shingles of the texts in ``[start, end)``."""
        bounds = self.bounds[start : end + 1]
        span = slice(bounds[0], bounds[-1])
        return Shingles(self.hashes[span], self.shares[span], bounds - bounds[0])

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute ProbMinHash signatures (Ertl, 2020).

        Two texts collide in a slot with probability equal to their similarity. Each shingle drives
        a Poisson process seeded by its hash, with a rate equal to its relative frequency. Each
        arrival is assigned to a random slot, which keeps the shingle with the earliest arrival. A
        shingle stops once its arrival time reaches the latest time stored in its text's slots.
        """
        min_times = np.full(len(self) * num_slots, np.inf)
        slot_hashes = np.zeros(len(self) * num_slots, np.uint64)
        text_idx, hashes, rates = self.owners, self.hashes, self.shares
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            steps = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )
            bits = mix64(hashes + steps[:, None] * GOLDEN_RATIO_64)
            times = np.log(((bits >> 32) + 0.5) * 2.0**-32) / -rates
            for step_times in times:
                step_times += elapsed
                elapsed = step_times
            slot_idx = (
                text_idx * num_slots
                + ((bits & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
            ).ravel()
            np.minimum.at(min_times, slot_idx, times.ravel())
            min_idx = np.flatnonzero(min_times[slot_idx] == times.ravel())
            slot_hashes[slot_idx[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                elapsed < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
            )
            text_idx, hashes, rates, elapsed = (
                arr[active] for arr in (text_idx, hashes, rates, elapsed)
            )
            num_draws += len(steps)
        return slot_hashes.reshape(-1, num_slots)

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Return ``bands`` LSH keys per text, each a hash of ``rows`` signature slots."""
        salts = np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        salted = mix64(self.signatures(bands * rows) + salts)
        return salted.reshape(len(self), bands, rows).sum(axis=2).view(np.int64)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the probability Jaccard similarity of two texts (Moulton and Jiang, 2018).

        This is the sum of ``1 / sum(max(x[j] / x[i], y[j] / y[i]))`` over shared shingles ``i``,
        and equals the standard Jaccard similarity when no shingle repeats. With shingles sorted by
        ``x / y``, the maximum is the ``y`` term before ``i`` and the ``x`` term from ``i`` onward.
        """
        left = self.of_texts(left_idx, left_idx + 1)
        right = self.of_texts(right_idx, right_idx + 1)
        _, left_pos, right_pos = np.intersect1d(
            left.hashes, right.hashes, True, return_indices=True
        )
        order = np.argsort(left.shares[left_pos] / right.shares[right_pos])
        x = left.shares[left_pos[order]]
        y = right.shares[right_pos[order]]
        x_mass = 1 - (np.cumsum(x) - x)
        y_mass = 1 - y.sum() + (np.cumsum(y) - y)
        return float(np.sum(1 / (x_mass / x + y_mass / y)))

    def similarity_bounds(self) -> np.ndarray:
        """Return a matrix of upper bounds on the pairwise similarity of the texts.

        If shared shingles make up fractions ``a`` and ``b`` of the two texts' weights, the bound is
        ``1 / (1 / a + 1 / b - 1)``. The bound is exact when no shingle repeats.
        """
        ids = factorize(self.hashes)
        is_shared = np.bincount(ids) > 1
        shared_idx = np.flatnonzero(is_shared[ids])
        text_idx = self.owners[shared_idx]
        weights = self.shares[shared_idx]
        tile_width = max(1, min(_MATRIX_CELLS // len(self), is_shared.sum()))
        tile_idx, col_idx = np.divmod(
            (np.cumsum(is_shared) - 1)[ids[shared_idx]], tile_width
        )
        overlap = np.zeros((len(self), len(self)))
        for tile in range(tile_idx.max(initial=-1) + 1):
            matrix = np.zeros((len(self), tile_width))
            in_tile = tile_idx == tile
            matrix[text_idx[in_tile], col_idx[in_tile]] = weights[in_tile]
            overlap += matrix @ np.sign(matrix).T
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / overlap.T - 1)
