"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a broadcast suffix automaton, and documents are scanned
within their partitions: the corpus is never shuffled, and the cost is linear in its word count however
often a passage recurs. A benchmark larger than ``Limits.automaton_words`` is split into
chunks, each taking one pass over the corpus, with the same result.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spotband.functions.values import as_column
from spotband.llm.batches import (
    TEXT_COLUMN,
    Columns,
    add_computed_columns,
    unique_column_name,
    to_utf8_bytes,
    sanitize_utf8,
)
from spotband.llm.spans import merge_spans, replace_spans
from spotband.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from spotband.session import checkpoint
from spotband.sources.tables import to_ddl

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
WORD_TRANSLATION_TABLE = bytes(
    code if WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()

SPAN_REPLACEMENT = "\n"
FINDINGS_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "items": "array<string>",
    "spans": "array<struct<start: bigint, end: bigint>>",
    "remainder": "string",
}
# ``rejoins`` is true if the remainder still leaks an item from the most recently scanned chunk.
FINDINGS_TYPE = f"struct<{to_ddl(FINDINGS_FIELDS)}, rejoins boolean>"


@dataclass(frozen=True)
class Limits:
    """Thresholds for flagging overlap with a benchmark item as a leak, and for handling it."""

    # A match is a leak if it has at least this many words or covers this fraction of its item.
    match_words: int = 10
    item_coverage: float = 1.0
    # A document with more than this fraction of leaked words is dropped instead of cleaned.
    document_coverage: float = 0.5
    # Maximum words per broadcast automaton; each word takes about 1 kB in every Python worker.
    automaton_words: int = 400_000

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A leak needs at least one word and an item coverage in (0, 1]"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum number of consecutive words of an item that count as a leak."""
        return min(self.match_words, math.ceil(self.item_coverage * item_words))


DEFAULT_LEAK_THRESHOLDS = Limits()


def normalised_words(text: bytes) -> list[bytes]:
    """Split a text into words, lowercasing A-Z."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Limits = DEFAULT_LEAK_THRESHOLDS,
    text: str = TEXT_COLUMN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns describing each document's overlap with benchmark ``items`` (``item_id``, ``text``).

    ``n_hit`` counts the leaked words out of ``n_words``. ``spans`` holds the leaks' code point ranges,
    ``items`` the distinct ids of the leaked items sorted as strings, and ``longest_match`` the length of
    the longest matching word sequence, even if it is not a leak. ``remainder`` is the text with each
    span replaced by a newline, or null if there are no spans. Items without words never match; an item
    with a null id is matched but not listed in ``items``.
    """
    findings_col = unique_column_name(docs, "_leaks")
    scanned = _scan_documents(
        docs, text, _broadcast_automata(items, thresholds), findings_col, keep
    )
    return scanned.withColumns(
        {name: col(findings_col)[name] for name in FINDINGS_FIELDS}
    ).drop(findings_col)


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Limits = DEFAULT_LEAK_THRESHOLDS,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Remove leaked spans from the texts. Documents without leaks, including null texts, are unchanged.

    A document is dropped if leaks exceed ``thresholds.document_coverage`` of its words, or if removing
    a span joins the surrounding words into a new leak. The result therefore contains no leaks.
    """
    automata = _broadcast_automata(items, thresholds)
    findings_col = unique_column_name(docs, "_leaks")
    remainder_col = unique_column_name(docs, "_remainder")
    findings = col(findings_col)
    should_keep = (
        findings.n_hit <= findings.n_words * thresholds.document_coverage
    ) & ~findings.rejoins
    cleaned = (
        _scan_documents(docs, text, automata, findings_col)
        .filter(should_keep)
        .withColumn(remainder_col, findings.remainder)
    )
    if earlier_automata := automata[:-1]:
        cleaned = _scan_documents(
            cleaned, remainder_col, earlier_automata, findings_col
        ).filter(findings.n_hit == 0)
    return cleaned.withColumn(text, coalesce(remainder_col, as_column(text))).drop(
        findings_col, remainder_col
    )


def _broadcast_automata(items: DataFrame, thresholds: Limits) -> list[Broadcast]:
    sc = items.sparkSession.sparkContext
    return [
        sc.broadcast(SuffixAutomaton(chunk))
        for chunk in _partition_items(items, thresholds)
    ]


def _partition_items(
    items: DataFrame, thresholds: Limits
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one chunk of items; only single-item chunks can exceed ``automaton_words``."""
    chunk, chunk_words = [], 0
    item_texts = items.select(col("item_id").cast("string"), sanitize_utf8(TEXT_COLUMN))
    for item_id, text in item_texts.toLocalIterator():
        if words := normalised_words((text or "").encode()):
            if chunk and chunk_words + len(words) > thresholds.automaton_words:
                yield chunk
                chunk, chunk_words = [], 0
            chunk.append(BenchmarkItem(item_id, words, thresholds.window(len(words))))
            chunk_words += len(words)
    yield chunk


def _scan_documents(
    docs: DataFrame,
    text: str,
    automata: Sequence[Broadcast],
    findings_col: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan the documents once per automaton, accumulating results in the struct ``findings_col``."""

    def scan_with(
        automaton: Broadcast, df: DataFrame, keep_columns: Sequence[str] | None
    ) -> DataFrame:
        def match_items(
            texts: pa.StringArray, previous_findings: pa.StructArray
        ) -> Columns:
            pairs = zip(
                to_utf8_bytes(texts), previous_findings.to_pylist(), strict=True
            )
            return [[_compute_findings(automaton.value, *pair) for pair in pairs]]

        return add_computed_columns(
            df,
            text,
            match_items,
            f"{findings_col} {FINDINGS_TYPE}",
            keep_columns,
            [col(findings_col)],
        )

    docs = docs.withColumn(findings_col, lit(None).cast(FINDINGS_TYPE))
    for automaton in automata[:-1]:
        docs = checkpoint(scan_with(automaton, docs, None))
    return scan_with(automata[-1], docs, keep)


def _compute_findings(
    automaton: SuffixAutomaton, encoded: bytes, previous_findings: dict | None
) -> tuple:
    words = normalised_words(encoded)
    word_spans, item_ids, longest_match = automaton.match(words)
    spans = []
    if previous_findings:
        spans = [(span["start"], span["end"]) for span in previous_findings["spans"]]
        item_ids.update(previous_findings["items"])
        longest_match = max(longest_match, previous_findings["longest_match"])
    if not spans and not word_spans:
        return len(words), 0, longest_match, [], [], None, False

    text = encoded.decode()
    word_offsets = [word.span() for word in WORD_PATTERN.finditer(text)]
    spans = merge_spans(
        spans
        + [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
    )
    n_hit = sum(len(WORD_PATTERN.findall(text, start, end)) for start, end in spans)
    remainder = replace_spans(text, spans, SPAN_REPLACEMENT)
    has_residual_leak = bool(
        automaton.match(normalised_words(remainder.encode())).spans
    )
    return (
        len(words),
        n_hit,
        longest_match,
        sorted(item_ids),
        spans,
        remainder,
        has_residual_leak,
    )
