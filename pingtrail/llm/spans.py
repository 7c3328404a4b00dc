"""Helpers for redacting text spans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def redact_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Redact each ``(start, end, placeholder)`` span. Overlapping spans are merged and use the first placeholder."""
    parts, cursor = [], 0
    for start, end, placeholder in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column. If there is an integer ``n_chars`` column, recompute it for non-null texts."""
    updated = docs.withColumn("text", text)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return updated
    return updated.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast(n_chars_type)
    )
