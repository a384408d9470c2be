"""Suffix array construction by Lyndon grouping, and repeated-window detection built on it."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ebbwatch.llm.arrays import (
    SpanHashes,
    binary_array,
    factorize,
    expand_ranges,
    run_bounds,
)
from ebbwatch.llm.texts import TextBatch

_SPACE_BYTE = 0x20
_COMPARE_CHUNK_BYTES = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of non-negative ``symbols``, in suffix order.

    Uses Baier's grouping algorithm (2016), which needs neither recursion nor symbol renaming.
    """
    text = np.append(symbols.astype(np.int64), -1)
    group, previous_smaller = _group_by_lyndon_prefix(text)
    return np.array(_order_within_groups(group, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group and its previous smaller suffix (-1 if there is none).

    A group's id is its first index in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. The current group's prefix is appended to
    the prefixes of its members' previous smaller suffixes, which therefore move to the top of their
    own groups; those it is appended to most often rank highest. ``text`` ends with its smallest
    symbol, so index -1 acts as a sentinel for every leftward scan.
    """
    count = len(text)
    by_symbol = np.argsort(text, kind="stable")
    bounds = run_bounds(text[by_symbol])
    group_starts = np.empty(count, np.int64)
    group_starts[by_symbol] = np.repeat(bounds[:-1], np.diff(bounds))
    group = group_starts.tolist()
    suffixes = by_symbol.tolist()
    group_size = [0] * count
    previous_smaller = [-1] * count
    # Member lists may hold stale entries for suffixes that have moved; ``group`` is authoritative.
    members: list[list[int] | None] = [None] * count
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        members[start], group_size[start] = suffixes[start:end], end - start

    for current_group in range(count - 1, 0, -1):
        candidates = members.pop()
        if candidates is None:
            continue
        child_counts: dict[int, int] = {}
        for suffix in candidates:
            if group[suffix] == current_group:
                smaller = suffix - 1
                while group[smaller] >= current_group:
                    smaller = previous_smaller[smaller]
                previous_smaller[suffix] = smaller
                if group_size[group[smaller]] > 1:
                    child_counts[smaller] = child_counts.get(smaller, 0) + 1
        if not child_counts:
            continue
        moves: dict[tuple[int, int], list[int]] = {}
        for suffix, child_count in child_counts.items():
            moves.setdefault((child_count, group[suffix]), []).append(suffix)
        for (_, old_group), moved in sorted(moves.items(), reverse=True):
            group_size[old_group] -= len(moved)
            new_group = old_group + group_size[old_group]
            members[new_group], group_size[new_group] = moved, len(moved)
            for suffix in moved:
                group[suffix] = new_group
    return group, previous_smaller


def _order_within_groups(group: list[int], previous_smaller: list[int]) -> list[int]:
    """Induce the order left to right: each suffix inserts those whose prefix ends just before it."""
    count = len(group)
    order = [count - 1] * count
    next_slot = list(range(count))
    placed = [False] * (count - 1) + [True]
    for suffix in order:
        predecessor = suffix - 1
        while not placed[predecessor]:
            placed[predecessor] = True
            group_id = group[predecessor]
            order[next_slot[group_id]] = predecessor
            next_slot[group_id] += 1
            predecessor = previous_smaller[predecessor]
    return order


def mark_repeated_windows(texts: TextBatch, length: int) -> np.ndarray:
    """Return a mask of the start of each repeated ``length``-byte window. None spans two texts."""
    _, matches, predecessors = _find_equal_neighbours(texts, length)
    return _positions_to_mask(texts, matches, predecessors)


def mark_repeated_and_first_windows(
    texts: TextBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``mark_repeated_windows`` mask and a mask of each window's first occurrence."""
    sorted_starts, matches, predecessors = _find_equal_neighbours(texts, length)
    first_starts = np.minimum.reduceat(
        sorted_starts,
        np.flatnonzero(~_positions_to_mask(texts, matches)[sorted_starts]),
    )
    return _positions_to_mask(texts, matches, predecessors), _positions_to_mask(
        texts, first_starts
    )


def _positions_to_mask(texts: TextBatch, *positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(texts.data), bool)
    for indices in positions:
        mask[indices] = True
    return mask


def _find_equal_neighbours(
    texts: TextBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted window starts, those matching their predecessor, and those predecessors.

    Equal windows are adjacent in suffix order. Each match is verified by comparing bytes.
    """
    data = np.append(texts.data, np.uint8(_SPACE_BYTE))
    _, starts = expand_ranges(
        texts.bounds[:-1], np.maximum(np.diff(texts.bounds) - length + 1, 0)
    )
    sorted_starts = starts[np.argsort(_suffix_keys(data, length)[starts])]
    neighbour = np.full(len(data), -1)
    neighbour[sorted_starts[1:]] = sorted_starts[:-1]
    candidates = np.flatnonzero((neighbour >= 0) & (data == data[neighbour]))
    predecessors = neighbour[candidates]

    # When consecutive positions have consecutive predecessors, each pair's common prefix is one
    # byte longer than the next pair's, so only the last pair in the chain needs to be compared.
    chain_bounds = run_bounds(
        candidates - np.arange(len(candidates)), predecessors - candidates
    )
    last = chain_bounds[1:] - 1
    match_ends = candidates[last] + _common_prefix_lengths(
        data, candidates[last], predecessors[last], length
    )
    is_match = np.repeat(match_ends, np.diff(chain_bounds)) - candidates >= length
    return sorted_starts, candidates[is_match], predecessors[is_match]


def _suffix_keys(data: np.ndarray, length: int) -> np.ndarray:
    """Return a sort key per byte that makes suffixes with a common ``length``-byte prefix adjacent.

    Words include their trailing space, so no word is a prefix of another and the suffix array of
    the word ranks orders all suffixes that start at a word boundary. Any other suffix is the tail
    of a word followed by one of those suffixes. Tails are truncated to ``length`` bytes.
    """
    word_bounds = np.append(0, np.flatnonzero(data == _SPACE_BYTE) + 1)
    words = binary_array(data, word_bounds).dictionary_encode()
    word_ids = words.indices.to_numpy()
    ranks = np.zeros(len(word_ids) + 1, np.int64)
    ranks[suffix_array(pc.rank(words.dictionary).to_numpy()[word_ids])] = np.arange(
        1, len(ranks)
    )

    vocab = TextBatch.of(words.dictionary)
    vocab_idx, tail_starts = expand_ranges(vocab.bounds[:-1], np.diff(vocab.bounds))
    tail_ends = np.minimum(vocab.bounds[1:][vocab_idx], tail_starts + length)
    tail_ids = factorize(SpanHashes(vocab.data)(tail_starts, tail_ends))
    word_idx, tail_idx = expand_ranges(vocab.bounds[word_ids], np.diff(word_bounds))
    return tail_ids[tail_idx] * len(ranks) + ranks[word_idx + 1]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix pair's common prefix length, stopping once it reaches ``limit``."""
    padded = np.append(data, np.zeros(limit + _COMPARE_CHUNK_BYTES, np.uint8))
    blocks = sliding_window_view(padded, _COMPARE_CHUNK_BYTES)
    prefix_lengths = np.full(len(left), limit)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, _COMPARE_CHUNK_BYTES):
        mismatches = (
            blocks[left[active_pairs] + offset] != blocks[right[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        prefix_lengths[active_pairs[has_mismatch]] = (
            offset + first_mismatch[has_mismatch]
        )
        active_pairs = active_pairs[~has_mismatch]
    return prefix_lengths
