"""Vectorised suffix arrays, longest common prefix (LCP) arrays and maximal repeats of integer sequences.

Each sequence must end with a unique sentinel symbol, so that no comparison runs past its end.
"""

from typing import NamedTuple

import numpy as np

# Approximate number of symbols compared per iteration, no matter how few suffix pairs remain.
COMPARE_BATCH_SIZE = 1 << 14


class Repeats(NamedTuple):
    """Occurrences of maximal repeats, sorted by start position. No occurrence contains another."""

    starts: np.ndarray
    lengths: np.ndarray

    def cover(self, size: int, min_length: int) -> np.ndarray:
        """Return a boolean mask of the positions inside a repeat of at least ``min_length`` symbols."""
        meets_min_length = self.lengths >= min_length
        repeat_ends = np.zeros(size, np.int64)
        repeat_ends[self.starts[meets_min_length]] = (self.starts + self.lengths)[
            meets_min_length
        ]
        return np.maximum.accumulate(repeat_ends) > np.arange(size)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    2007). A suffix's rank is the first suffix array index of its tie group.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    sort_keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_indices] = suffix_array[tied_indices][sort_order]
        is_group_start = np.append(True, np.diff(sort_keys[sort_order]) != 0)
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        sort_keys = (
            rank[suffix_array[tied_indices]] * size
            + rank[suffix_array[tied_indices] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than the value at
    the previous text position. Only the remaining (irreducible) pairs are compared, which takes
    O(n log n) in total (Kärkkäinen et al., 2009).
    """
    size = len(symbols)
    starts, prev_starts = suffix_array[1:], suffix_array[:-1]
    irreducible = symbols[starts - 1] != symbols[prev_starts - 1]
    starts, prev_starts = starts[irreducible], prev_starts[irreducible]
    match_ends, matched_length = np.arange(size), 0
    while len(starts):
        offsets = matched_length + np.arange(max(1, COMPARE_BATCH_SIZE // len(starts)))
        block, prev_block = (
            symbols.take(start[:, None] + offsets, mode="clip")
            for start in (starts, prev_starts)
        )
        prefix_matches = np.logical_and.accumulate(block == prev_block, axis=1)
        match_ends[starts] += prefix_matches.sum(axis=1)
        starts, prev_starts = (
            starts[prefix_matches[:, -1]],
            prev_starts[prefix_matches[:, -1]],
        )
        matched_length += len(offsets)
    return (np.maximum.accumulate(match_ends) - np.arange(size))[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> Repeats:
    """Find the outermost occurrences of substrings that appear at least twice, possibly overlapping.

    The longest repeat starting at a suffix is given by its innermost LCP interval, whose value is
    the larger of the two adjacent LCP values. That repeat is also left-maximal unless it is contained
    in the repeat starting one position earlier.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return Repeats(starts, repeat_lengths[starts])
