"""Text span replacement."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def replace_spans(text: str, spans: Iterable[Sequence[int]], replacement: str) -> str:
    """Replace each ``(start, end)`` span with ``replacement``, merging overlapping spans."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
