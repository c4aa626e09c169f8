"""Quality rules that reject short and repetitive documents.

Repetition is measured exactly, for all lengths at once, using a suffix array over each document's
words. Documents are evaluated independently within their partitions, so there is no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spotband.functions.values import safe_divide
from spotband.llm.batches import (
    TEXT_COLUMN,
    Columns,
    add_computed_columns,
    unique_column_name,
    to_utf8_bytes,
)
from spotband.llm.suffix_array import find_maximal_repeats
from spotband.llm.words import split_words_with_end_token

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_passage_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, in words. Repeat coverage counts every occurrence, including the first."""

    min_words: int = 50
    # Repeats of at least ``phrase_words`` words may cover at most ``max_phrase_share`` of the text.
    phrase_words: int = 3
    max_phrase_share: float = 0.5
    # Repeats longer than a boilerplate sentence or footer line have a stricter limit.
    passage_words: int = 20
    max_passage_share: float = 0.2
    max_repeat_words: int = 100

    def fails_basics(self, metrics: Column) -> Column:
        """Return whether the text is too short or consists mostly of repeated phrases."""
        too_repetitive = (
            metrics.n_repeat_words > metrics.n_words * self.max_phrase_share
        )
        return (metrics.n_words < self.min_words) | too_repetitive

    def accepts(self, metrics: Column) -> Column:
        """Return whether the text passes all rules. Thresholds are inclusive."""
        return (
            ~self.fails_basics(metrics)
            & (
                safe_divide(metrics.n_passage_words, metrics.n_words)
                <= self.max_passage_share
            )
            & (metrics.longest_repeat <= self.max_repeat_words)
        )


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = TEXT_COLUMN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's quality metrics and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, and ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words in repeated phrases and ``n_passage_words`` words in
    repeated passages; ``longest_repeat`` is in words. All metrics are 0 for a null or empty text.
    """
    metrics_col = unique_column_name(docs, "_measures")
    metrics = col(metrics_col)
    flags = {"base_failed": rules.fails_basics(metrics), "kept": rules.accepts(metrics)}
    columns = {metric: metrics[metric] for metric in METRIC_COLUMNS} | flags
    return (
        _add_quality_metrics(docs, rules, text, metrics_col, keep)
        .withColumns(columns)
        .drop(metrics_col)
    )


def filter_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, text: str = TEXT_COLUMN
) -> DataFrame:
    """Return the documents that pass the rules, unchanged. Null and empty texts count as too short."""
    metrics_col = unique_column_name(docs, "_measures")
    return (
        _add_quality_metrics(docs, rules, text, metrics_col)
        .filter(rules.accepts(col(metrics_col)))
        .drop(metrics_col)
    )


def _add_quality_metrics(
    docs: DataFrame,
    rules: QualityRules,
    text: str,
    metrics_col: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    def compute_metrics(texts: pa.StringArray) -> Columns:
        return [
            pa.StructArray.from_arrays(
                _compute_quality_metrics(texts, rules), METRIC_COLUMNS
            )
        ]

    added_schema = f"{metrics_col} struct<{', '.join(f'{metric}: bigint' for metric in METRIC_COLUMNS)}>"
    return add_computed_columns(docs, text, compute_metrics, added_schema, keep)


def _compute_quality_metrics(
    texts: pa.StringArray, rules: QualityRules
) -> list[np.ndarray]:
    """Compute the metrics for a batch. Word ids are disjoint across texts, so one suffix array suffices."""
    tokens = split_words_with_end_token(texts)
    words = tokens.flatten()
    offsets = tokens.offsets.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    repeats = find_maximal_repeats(
        text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[repeats.starts], repeats.lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1], dtype=np.int64)

    encoded = to_utf8_bytes(texts)
    return [
        np.diff(offsets) - 1,
        sum_per_text(pc.utf8_length(words).to_numpy()),
        np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]),
        np.array([_count_duplicate_lines(text) for text in encoded]),
        sum_per_text(repeats.cover(len(words), rules.phrase_words)),
        sum_per_text(repeats.cover(len(words), rules.passage_words)),
        longest_repeat,
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
