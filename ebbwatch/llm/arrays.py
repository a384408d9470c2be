"""Hashing and ragged-array helpers for the NumPy code that runs inside tasks."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Powers are kept between calls for sequences up to this length.
_NUM_CACHED_POWERS = (1 << 20) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of ``uint64`` values in which every bit depends on every other."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to ``count`` of ``GOLDEN`` and of its inverse, modulo 2**64."""
    bases = (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


_cached_powers = functools.cache(functools.partial(_compute_powers, _NUM_CACHED_POWERS))


class SpanHashes:
    """64-bit hashes of any spans of one sequence, each in constant time (Karp and Rabin).

    Equal spans have equal hashes, in whichever sequence and process they lie.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        powers, self._inverses = (
            _cached_powers()
            if count < _NUM_CACHED_POWERS
            else _compute_powers(count + 1)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        terms = np.add(symbols, 1, dtype=np.uint64)
        terms *= powers[:count]
        np.cumsum(terms, out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``counts[i]`` integers from each ``starts[i]`` on: their ``i``, and the integers."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return (
        owner,
        np.arange(len(owner)) + (starts - counts_to_offsets(counts)[:-1])[owner],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = functools.reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return np.flatnonzero(changes)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in the order in which they first occur."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrences(ids: np.ndarray) -> np.ndarray:
    """Where each of the ``dense_ids`` first occurs."""
    return run_bounds(np.maximum.accumulate(ids))[:-1]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive ``bounds``, without a copy."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
