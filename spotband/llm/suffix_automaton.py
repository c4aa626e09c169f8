"""A generalised suffix automaton over word sequences (Blumer et al., 1985)."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from spotband.llm.spans import Span

ROOT_STATE = 0


class BenchmarkItem(NamedTuple):
    """A benchmark word sequence. Any n-gram of ``window`` consecutive words counts as a match."""

    name: str | None
    words: Sequence[bytes]
    window: int


class Matches(NamedTuple):
    """The word spans of matched n-grams, the matched item names, and the longest match length."""

    spans: list[Span]
    names: set[str]
    longest: int


class SuffixAutomaton:
    """Accepts every word-level substring of every item, using at most two states per word.

    Each state represents the substrings that share a set of end positions. ``depth`` is the length
    of the longest one, and ``link`` is the suffix link: the state of the longest suffix that also
    ends at other positions.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for item in items:
            state = ROOT_STATE
            for word in item.words:
                state = self._extend(state, word)
        self.owners = self._window_owners(items)
        self.endings = self._windows_by_state()

    def match(self, words: Sequence[bytes]) -> Matches:
        """Find benchmark n-grams in one pass, tracking the longest match ending at each word."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        ngrams_by_state = self.endings
        spans, matched_ngrams = [], set()
        state = match_length = max_match_length = 0
        for end, word in enumerate(words, 1):
            while (
                next_state := transitions[state].get(word)
            ) is None and state != ROOT_STATE:
                state = link[state]
                match_length = depth[state]
            if next_state is None:
                continue
            state = next_state
            match_length += 1
            if match_length > max_match_length:
                max_match_length = match_length
            for ngram_size, ngram_state in ngrams_by_state[state]:
                if ngram_size <= match_length:
                    spans.append((end - ngram_size, end))
                    matched_ngrams.add((ngram_size, ngram_state))
        names = {name for ngram in matched_ngrams for name in self.owners[ngram]}
        return Matches(spans, names - {None}, max_match_length)

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._direct_successor(state, word)
        new_state = self._add_state({}, ROOT_STATE, self.depth[state] + 1)
        while state >= ROOT_STATE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= ROOT_STATE:
            self.link[new_state] = self._direct_successor(state, word)
        return new_state

    def _direct_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if needed."""
        next_state = self.moves[state][word]
        if self.depth[next_state] == self.depth[state] + 1:
            return next_state
        clone = self._add_state(
            dict(self.moves[next_state]), self.link[next_state], self.depth[state] + 1
        )
        self.link[next_state] = clone
        while state >= ROOT_STATE and self.moves[state].get(word) == next_state:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1

    def _window_owners(
        self, items: Sequence[BenchmarkItem]
    ) -> dict[tuple[int, int], list[str | None]]:
        """Map each n-gram, identified by its size and state, to the names of the items containing it."""
        names_by_ngram = defaultdict(list)
        for item in items:
            state = ROOT_STATE
            for end, word in enumerate(item.words, 1):
                state = self.moves[state][word]
                while self.depth[self.link[state]] >= item.window:
                    state = self.link[state]
                if end >= item.window:
                    names_by_ngram[item.window, state].append(item.name)
        return dict(names_by_ngram)

    def _windows_by_state(self) -> list[tuple[tuple[int, int], ...]]:
        """Return the n-grams that are suffixes of each state's longest substring, at most one per size."""
        ngrams_by_state: list[tuple] = [()] * len(self.moves)
        for ngram_size, state in self.owners:
            ngrams_by_state[state] += ((ngram_size, state),)
        for state in sorted(range(1, len(ngrams_by_state)), key=self.depth.__getitem__):
            ngrams_by_state[state] += ngrams_by_state[self.link[state]]
        return ngrams_by_state
