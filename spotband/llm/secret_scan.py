"""Secret detection and redaction using a trigram inverted index.

The index is partitioned by document, as in code search engines: each segment of documents has
its own posting lists. Each rule's Boolean trigram query is evaluated against them, and its regex
runs only on the candidates; a rule with no required trigrams runs on every text. A scan builds and
queries the index in a single pass without a shuffle, so frequent trigrams cannot cause task skew.
:func:`trigram_postings` returns the full index as a table, for use with rules added later.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
)

from spotband.functions.values import as_column
from spotband.llm.batches import (
    ID_COLUMN,
    TEXT_COLUMN,
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    slice_batches,
    unique_column_name,
    to_utf8_bytes,
    sanitize_utf8,
)
from spotband.llm.spans import replace_spans
from spotband.llm.trigrams import Query, SegmentIndex, trigram_query
from spotband.operators.joins import broadcast_if_small
from spotband.session import checkpoint

PLACEHOLDER = "<SECRET>"
STORED_SEGMENT_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match, provided it is at
    least ``min_length`` characters long. With ``whole_match``, the reported span is the full match.
    Patterns are compiled with ``re.ASCII``, so case folding and classes such as ``\\w`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[\w.%~-]++:([\w.%~!$&*+=-]++)@", group=1),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = TEXT_COLUMN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the kind and code point range of each detected secret.

    Secrets are sorted by start offset, then by rule order. Spans from different rules may overlap.
    The array is empty if the text is null, empty or contains no secrets.
    """
    rules = tuple(rules)

    def scan_segment(texts: pa.StringArray) -> Columns:
        return [_get_scanner(rules).scan(texts)]

    added_schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return add_computed_columns(docs, text, scan_segment, added_schema, keep)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Replace every secret with ``placeholder``. Null texts and texts without secrets are unchanged."""
    rules, redacted_col = tuple(rules), unique_column_name(docs, "_redacted")

    def redact_segment(texts: pa.StringArray) -> Columns:
        redacted_texts = [None] * len(texts)
        for doc_idx, secrets in enumerate(_get_scanner(rules).scan(texts)):
            if spans := [(start, end) for _, start, end in secrets]:
                redacted_texts[doc_idx] = replace_spans(
                    texts[doc_idx].as_py(), spans, placeholder
                )
        return [redacted_texts]

    scanned_df = add_computed_columns(
        docs, text, redact_segment, f"{redacted_col} string"
    )
    return scanned_df.withColumn(text, coalesce(redacted_col, as_column(text))).drop(
        redacted_col
    )


def trigram_postings(
    docs: DataFrame, key: str = ID_COLUMN, text: str = TEXT_COLUMN
) -> DataFrame:
    """Build the inverted index as a table of ``segment``, ``trigram`` and matching document ``keys``."""

    def index_segments(batches: Batches) -> Iterator[Columns]:
        first_segment_id = TaskContext.get().partitionId() << 32
        segments = slice_batches(batches, 1, STORED_SEGMENT_BYTES)
        for segment_id, (batch, texts) in enumerate(segments, first_segment_id):
            index = SegmentIndex(to_utf8_bytes(texts))
            keys = pa.ListArray.from_arrays(
                index.offsets, batch.column(0).take(index.holders)
            )
            yield np.full(len(keys), segment_id), index.trigrams, keys

    input_df = docs.select(as_column(key), sanitize_utf8(text))
    schema = f"segment bigint, trigram int, keys array<{input_df.dtypes[0][1]}>"
    return map_batches(input_df, index_segments, schema)


def find_candidate_documents(
    docs: DataFrame, postings: DataFrame, rules: Sequence[Rule], key: str = ID_COLUMN
) -> DataFrame:
    """Return the documents that may match the rules, according to the stored ``postings``.

    Only the posting lists for the rules' trigrams are read. If any rule has no required trigram,
    every document is a candidate.
    """
    queries = frozenset(trigram_query(rule.pattern) for rule in rules)
    if not queries or None in queries:
        return docs
    query = Query(False, queries)
    candidate_col = unique_column_name(docs, "_candidate")

    def get_posting_list(trigram: int) -> Column:
        return coalesce(col("postings")[trigram], array())

    candidates_df = (
        postings.filter(col("trigram").isin(query.trigrams()))
        .groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct("trigram", "keys"))).alias("postings")
        )
        .select(
            explode(
                query.evaluate(get_posting_list, array_intersect, array_union)
            ).alias(candidate_col)
        )
    )
    is_candidate = as_column(key).eqNullSafe(col(candidate_col))
    return docs.join(
        broadcast_if_small(checkpoint(candidates_df)), is_candidate, "left_semi"
    )


class _Scanner:
    """Scans segments for secrets using the rules' precompiled patterns and trigram queries."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.wanted = np.zeros(1 << 24, bool)
        for query in filter(None, self.queries):
            self.wanted[list(query.trigrams())] = True

    def scan(self, segment: pa.StringArray) -> list[list[tuple[str, int, int]]]:
        index = SegmentIndex(to_utf8_bytes(segment), self.wanted)
        texts = segment.to_pylist()
        secrets_by_doc = [[] for _ in texts]
        for rule, pattern, query in zip(
            self.rules, self.patterns, self.queries, strict=True
        ):
            for doc_idx in index.candidates(query) if query else range(len(texts)):
                for match in pattern.finditer(texts[doc_idx]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.whole_match else (start, end)
                        secrets_by_doc[doc_idx].append((rule.kind, *span))
        return [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_doc
        ]


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)
