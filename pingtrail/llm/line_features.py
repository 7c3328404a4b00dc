"""Numeric features for each line of a text. The features are language-independent and use no word lists."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pingtrail.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

FEATURES = (
    "upper_case_share",
    "digit_share",
    "pause_share",
    "outcry_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_word_share",
    "repeated_pair_share",
    "repeats_earlier_line",
    "ends_a_sentence",
)

_LETTER, _UPPER, _DIGIT, _PAUSE, _OUTCRY, _SYMBOL, _TRAILING, _SPACE = range(8)
_SHORT_WORD_BYTES = 3


def _build_byte_classes() -> np.ndarray:
    """Build the byte-to-class lookup table. A non-ASCII character counts as one letter, via its UTF-8 lead byte."""
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[0x80:0xC0], classes[0xC0:] = _TRAILING, _LETTER
    characters_by_class = {
        _LETTER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
        _PAUSE: ".,;:'\"()-",
        _OUTCRY: "!?",
        _SPACE: string.whitespace,
    }
    for byte_class, characters in characters_by_class.items():
        classes[list(characters.encode())] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


class LineFeatures(NamedTuple):
    """Features of non-blank lines, grouped into texts by ``offsets``. ``numbers`` are 0-based and count blank lines."""

    offsets: np.ndarray
    numbers: np.ndarray
    characters: np.ndarray
    features: np.ndarray


def _factorize_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode spans of ``data``, so that equal spans get the same integer code."""
    with_gaps = to_binary_array(data, np.column_stack((starts, ends)).ravel())
    return (
        with_gaps.take(np.arange(0, len(with_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _is_repeat_in_group(groups: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Flag the ``items`` that already occurred earlier in their group. Items must be integers below 2**32."""
    codes = pa.array((groups << 32) | items).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the ``FEATURES`` and the non-whitespace character count of each non-blank line."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    classes = _BYTE_CLASSES.take(data)
    newlines = np.flatnonzero(data == ord("\n"))
    starts, ends = (
        np.flatnonzero(np.diff(classes != _SPACE, prepend=False)).reshape(-1, 2).T
    )
    if not len(starts):
        return LineFeatures(
            np.zeros(len(offsets), np.int64),
            starts,
            starts,
            np.empty((0, len(FEATURES))),
        )

    words_per_line = np.diff(np.searchsorted(starts, newlines), prepend=0)
    nonblank = np.flatnonzero(words_per_line)
    word_counts = words_per_line[nonblank]
    word_offsets = lengths_to_offsets(word_counts)
    line_of_word = offsets_to_parent_indices(word_offsets)
    first_words = word_offsets[:-1]
    last_words = word_offsets[1:] - 1
    line_offsets = np.searchsorted(starts[first_words], offsets)
    text_of_line = offsets_to_parent_indices(line_offsets)

    bins = (
        np.repeat(
            8 * np.arange(len(nonblank)),
            np.diff(starts[first_words[1:]], prepend=0, append=len(data)),
        )
        + classes
    )
    class_counts = np.bincount(bins, minlength=8 * len(nonblank)).reshape(-1, 8)
    char_counts = class_counts[:, :_TRAILING].sum(axis=1)

    def word_fraction(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, first_words, dtype=np.int64) / word_counts

    word_ids = _factorize_spans(data, starts, ends)
    text_of_word = text_of_line[line_of_word]
    prev_word_ids = np.where(
        np.diff(text_of_word, prepend=-1) == 0, np.roll(word_ids, 1), -1
    )
    bigram_ids = (
        pa.array((prev_word_ids << 32) | word_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    columns = [
        *(
            class_counts[:, byte_class] / char_counts
            for byte_class in (_UPPER, _DIGIT, _PAUSE, _OUTCRY, _SYMBOL)
        ),
        np.log(word_counts) / 4,
        np.log(char_counts / word_counts) / 2,
        word_fraction(
            (ends - starts <= _SHORT_WORD_BYTES) & (classes[starts] <= _UPPER)
        ),
        word_fraction(np.minimum.reduceat(classes, starts) > _UPPER),
        word_fraction(word_ids == prev_word_ids),
        word_fraction(~_is_repeat_in_group(line_of_word, word_ids)),
        word_fraction(_is_repeat_in_group(text_of_word, bigram_ids)),
        _is_repeat_in_group(
            text_of_line, _factorize_spans(data, starts[first_words], ends[last_words])
        ),
        np.isin(data[ends[last_words] - 1], list(b".!?\"')")),
    ]
    line_numbers = nonblank - np.searchsorted(newlines, offsets)[text_of_line]
    return LineFeatures(
        line_offsets, line_numbers, char_counts, np.column_stack(columns)
    )


def with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term, then append the same columns for the previous and next line, zero-padded at the boundaries."""
    current = np.column_stack((features, np.ones(len(features))))
    preceding = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    preceding[offsets[offsets < len(current)]] = 0
    following[offsets[offsets > 0] - 1] = 0
    return np.hstack((current, preceding, following))
