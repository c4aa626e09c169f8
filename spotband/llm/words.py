"""Split Arrow string arrays into words and cache per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_BATCH = 1 << 14


class WordCache:
    """Caches the computed values of up to ``capacity`` words across calls."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array], capacity: int):
        self.compute, self.capacity = compute, capacity
        self.words = pa.array([""])
        self.values = compute(self.words)

    def look_up(self, words: pa.StringArray) -> pa.Array:
        """Return each word's value. Entries are never evicted, since frequent words tend to appear early.

        The hash table is built on the distinct input words, the smaller side, and probed with the cache.
        """
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self.words, encoded.dictionary)
        value_indices = np.full(len(encoded.dictionary), -1, np.int32)
        value_indices[dictionary_indices.drop_null()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        )
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self.words) + np.arange(len(misses))

        new_words = encoded.dictionary.take(misses)
        batches = (
            new_words.slice(start, WORDS_PER_BATCH)
            for start in range(0, len(misses), WORDS_PER_BATCH)
        )
        values = pa.concat_arrays([self.values, *map(self.compute, batches)])
        if len(values) <= self.capacity:
            self.words, self.values = pa.concat_arrays([self.words, new_words]), values
        # The allocator would otherwise retain the memory of the hash tables and old array copies.
        pa.default_memory_pool().release_unused()
        return values.take(value_indices).take(encoded.indices)


def split_words_with_end_token(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace and append an empty string as the end token."""
    padded = pc.binary_join_element_wise(texts, "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def concat_lists_by_group(groups: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists within each group, given one list per group element."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)


def concat_byte_ranges(parts: pa.BinaryArray, boundaries: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between consecutive boundaries, sharing the input's data buffer."""
    _, offsets, data = parts.buffers()
    starts = np.frombuffer(offsets, np.int32)[parts.offset + boundaries]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, pa.py_buffer(starts), data]
    )
