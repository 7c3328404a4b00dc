"""Corpus preprocessing for language model training: filtering, deduplication, scrubbing, tokenization and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Invalid UTF-8 bytes are replaced with U+FFFD.
- Duplicate rows are processed once per occurrence, and a null ``doc_id`` is preserved.
- Other columns are never read, so their names and values do not matter. Reports omit them, and functions that
  filter or rewrite documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Token ids are binary values of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
- Spans use zero-based code point offsets with an exclusive end.
"""
