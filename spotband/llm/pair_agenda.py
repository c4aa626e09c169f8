"""Byte-pair encoding (BPE) merges using a priority queue of adjacent symbol pairs.

A word's queue holds every adjacent pair that forms a vocabulary piece. The best-scoring pair (the
leftmost on ties) is merged and the pairs formed by the new symbol are enqueued, until the queue is
empty. Short words are vectorised, with their queues stored as rows of one array; each long word uses
a heap, which keeps its cost at O(n log n).
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

LONG_WORD_THRESHOLD = 32
# A queue entry packs a piece's score rank into the high 32 bits and its symbol into the low 32 bits.
SYMBOL_BITS = 32
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
NO_MERGE = np.iinfo(np.int64).max


class BpeMerger:
    """Applies BPE merges from a table mapping (left, right) to the merged piece's (rank, symbol)."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self.merges = merges
        self.pairs = pd.Index([_pack(*pair) for pair in merges], np.int64)
        self.entries = np.array(
            [*(_pack(*merge) for merge in merges.values()), NO_MERGE]
        )

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply all merges to the words concatenated in ``symbols`` and return each word's symbols."""
        starts = np.cumsum(lengths) - lengths
        symbols = symbols.astype(np.int64)
        merged_lengths = lengths.copy()
        for word_idx in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            merged = self.merge_word(
                symbols[starts[word_idx] :][: lengths[word_idx]].tolist()
            )
            symbols[starts[word_idx] :][: len(merged)], merged_lengths[word_idx] = (
                merged,
                len(merged),
            )

        # Each iteration shortens the active words by one symbol, then words of that length join the batch.
        active_words = np.zeros(0, int)
        rows = np.zeros(0, int)
        queues = np.zeros(0, int)
        for length in range(min(LONG_WORD_THRESHOLD, lengths.max(initial=0)), 1, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows = symbols[starts[new_words, None] + np.arange(length)]
            active_words = np.append(active_words, new_words)
            rows = np.append(rows, new_rows).reshape(-1, length)
            queues = np.append(
                queues, self._entries(new_rows[:, :-1], new_rows[:, 1:])
            ).reshape(-1, length - 1)
            has_merge, merged_rows, queues = self._merge_best(rows, queues)
            finished_words = active_words[~has_merge]
            (
                symbols[starts[finished_words, None] + np.arange(length)],
                merged_lengths[finished_words],
            ) = (rows[~has_merge], length)
            active_words = active_words[has_merge]
            rows = merged_rows
        symbols[starts[active_words]], merged_lengths[active_words] = rows.ravel(), 1

        output_mask = np.arange(len(symbols)) < np.repeat(
            starts + merged_lengths, lengths
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(merged_lengths)), symbols[output_mask]
        )

    def merge_word(self, word: list[int]) -> list[int]:
        """Apply all merges to one word, skipping stale heap entries whose symbols have since merged."""
        symbols: list[int | None] = [*word, None]
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 2))
        heap: list[tuple] = []

        def push_pair(left: int, right: int) -> None:
            if merge := self.merges.get(pair := (symbols[left], symbols[right])):
                heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for i in range(len(word) - 1):
            push_pair(i, i + 1)
        while heap:
            _, left, right, pair, merged = heapq.heappop(heap)
            if pair == (symbols[left], symbols[right]):
                symbols[left], symbols[right] = merged, None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_best(
        self, rows: np.ndarray, queues: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge each word's best pair; return a mask of the merged words and their new symbols and queues."""
        best = (queues >> SYMBOL_BITS).argmin(axis=1)
        entries = queues[np.arange(len(rows)), best]
        has_merge = entries != NO_MERGE
        keep_mask = has_merge[:, None] & (np.arange(rows.shape[1]) != best[:, None])
        best = best[has_merge]
        row_indices = np.arange(has_merge.sum())
        rows = rows[keep_mask].reshape(len(row_indices), rows.shape[1] - 1)
        queues = queues[keep_mask[:, :-1]].reshape(
            len(row_indices), queues.shape[1] - 1
        )
        rows[row_indices, best] = entries[has_merge] & SYMBOL_MASK
        for positions in (best - 1, best):
            in_bounds = (positions >= 0) & (positions < queues.shape[1])
            row = row_indices[in_bounds]
            col = positions[in_bounds]
            queues[row, col] = self._entries(rows[row, col], rows[row, col + 1])
        return has_merge, rows, queues

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's queue entry. Unknown pairs get index -1, the ``NO_MERGE`` sentinel."""
        return self.entries[self.pairs.get_indexer(_pack(left, right).ravel())]


def _pack(high: int | np.ndarray, low: int | np.ndarray) -> int | np.ndarray:
    return high << SYMBOL_BITS | low
