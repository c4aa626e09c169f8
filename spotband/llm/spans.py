"""Utilities for half-open ranges within a text."""

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap. Adjacent spans are not merged."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Replace each span of the text with ``replacement``, merging overlapping spans first."""
    parts, position = [], 0
    for start, end in merge_spans(spans):
        parts.append(text[position:start])
        position = end
    return replacement.join([*parts, text[position:]])
