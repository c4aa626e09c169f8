"""Boolean trigram queries for regular expressions, and an inverted index to run them on (Cox, 2012).

A trigram is three UTF-8 bytes, with A-Z lowercased, packed into an integer. A pattern's query is a
prefilter: it selects every text that the pattern can match, with few false positives.
"""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple, TypeVar

import numpy as np

T = TypeVar("T")

# Maximum number of literal strings that a subpattern may be expanded into.
MAX_EXPANSIONS = 16
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["Query | int"]

    def evaluate(
        self,
        get_postings: Callable[[int], T],
        intersect: Callable[[T, T], T],
        union: Callable[[T, T], T],
    ) -> T:
        """Combine the trigrams' posting lists, using ``intersect`` for AND and ``union`` for OR."""
        values = (
            (
                term.evaluate(get_postings, intersect, union)
                if isinstance(term, Query)
                else get_postings(term)
            )
            for term in self.terms
        )
        return reduce(intersect if self.needs_all else union, values)

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return self.evaluate(lambda trigram: {trigram}, set.union, set.union)


def trigram_query(pattern: str) -> Query | None:
    """Build the query for a pattern under ``re.ASCII``, or return ``None`` if no trigram is required."""
    return _build_sequence_query(syntax.parse(pattern, re.ASCII))


class SegmentIndex:
    """An inverted index that maps each trigram to the indices of the texts containing it.

    ``trigram_mask`` is an optional boolean mask over all 2**24 trigrams, used to skip postings that
    will never be queried.
    """

    def __init__(self, texts: list[bytes], trigram_mask: np.ndarray | None = None):
        ends = np.cumsum([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        starts = (
            np.arange(len(codes))
            if trigram_mask is None
            else np.flatnonzero(trigram_mask[codes])
        )
        text_indices = np.searchsorted(ends, starts, side="right")
        pairs = np.sort(
            (codes[starts].astype(np.int64) << 32 | text_indices)[
                starts + 3 <= ends[text_indices]
            ]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        posting_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        self.trigrams = pairs[posting_starts] >> 32
        self.offsets = np.append(posting_starts, len(pairs))
        self.holders = pairs & 0xFFFFFFFF

    def postings(self, trigram: int) -> np.ndarray:
        """Return the sorted indices of the texts that contain the trigram."""
        start, stop = self.offsets[
            np.searchsorted(self.trigrams, [trigram, trigram + 1])
        ]
        return self.holders[start:stop]

    def candidates(self, query: Query) -> list[int]:
        """Return the sorted indices of the texts that satisfy the query."""
        return query.evaluate(self.postings, np.intersect1d, np.union1d).tolist()


def _build_sequence_query(nodes: Iterable[tuple]) -> Query | None:
    """Expand runs of adjacent nodes into literals, then AND the queries of the runs and other nodes."""
    terms, run_expansions = [], {b""}
    for node in nodes:
        node_expansions = _expand_node(*node)
        if extended := _concat_expansions(run_expansions, node_expansions):
            run_expansions = extended
        else:
            terms += [
                _build_expansions_query(run_expansions),
                None if node_expansions else _build_node_query(*node),
            ]
            run_expansions = node_expansions or {b""}
    return _all_of([*terms, _build_expansions_query(run_expansions)])


def _build_node_query(opcode: int, operand: tuple) -> Query | None:
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, operand[1]))
    if opcode in REPEAT_OPCODES and operand[0] > 0:
        return _build_sequence_query(operand[2])
    if _is_ascii_group(opcode, operand):
        return _build_sequence_query(operand[3])
    return None


def _expand_node(opcode: int, operand: tuple) -> set[bytes] | None:
    """Return all strings a node matches, lowercased, or ``None`` if they are unknown or too many."""
    if opcode is syntax.LITERAL:
        return {chr(operand).encode(errors="surrogatepass").lower()}
    if opcode in ZERO_WIDTH_OPCODES:
        return {b""}
    if opcode is syntax.RANGE and operand[1] - operand[0] < MAX_EXPANSIONS:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code)
            for code in range(operand[0], operand[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in operand)
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, operand[1]))
    if opcode in REPEAT_OPCODES and operand[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = operand
        return _union_expansions(
            _expand_sequence(list(body) * count)
            for count in range(min_count, max_count + 1)
        )
    if _is_ascii_group(opcode, operand):
        return _expand_sequence(operand[3])
    return None


def _is_ascii_group(opcode: int, operand: tuple) -> bool:
    """Check for a group without the Unicode flag, which may case-fold more letters than the index does."""
    return opcode is syntax.SUBPATTERN and not operand[1] & re.UNICODE


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {b""})


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    if (
        None in alternatives
        or len(merged := set().union(*alternatives)) > MAX_EXPANSIONS
    ):
        return None
    return merged


def _build_expansions_query(expansions: set[bytes]) -> Query | None:
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in expansions
    )


def _all_of(terms: Iterable[Query | int | None]) -> Query | None:
    required_terms = frozenset(terms) - {None}
    return Query(True, required_terms) if required_terms else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = frozenset(terms)
    return None if None in alternatives else Query(False, alternatives)
