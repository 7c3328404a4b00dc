"""Tokenization using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from pingtrail.llm.batches import to_binary_array, flatten_bytes
from pingtrail.llm.word_cache import (
    TOKEN_ID,
    WordCache,
    flatten_ids,
    ids_from_lists,
    look_up_byte_pairs,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
# Covers every type of word boundary used to split texts.
_PROBE_TEXT = "One two,  three.\nFour\n\n\nfive \n six's (seven)-eight!?\r\n\tnine_ten 11 2.5 café e.g. x"


def _build_word_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table that marks whether a word starts before or within each byte pair.

    A word starts at the last whitespace before a visible character, or at punctuation that follows a letter.
    Boundaries never split an added token or alter the whitespace before it.
    """
    boundaries = np.zeros((256, 256), np.uint8)
    visible_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in _MULTIBYTE_SPACE_LEAD_BYTES
    ]
    boundaries[np.ix_(list(b" \n"), visible_bytes)] = _BEFORE_PAIR
    boundaries[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _WITHIN_PAIR
    for token in added_tokens:
        boundaries[:, token[0]] = 0
        boundaries[list(token[:-1]), list(token[1:])] = 0
    return boundaries


def _is_safe_separator(token: AddedToken) -> bool:
    """Return whether the library matches ``token`` exactly where it is inserted, leaving adjacent text unchanged."""
    affects_neighbours = (
        token.lstrip or token.rstrip or token.single_word or token.normalized
    )
    return not affects_neighbours and token.content[0] not in token.content[1:]


class DocumentEncoder:
    """Encoder that produces the same token ids as the library does for full texts, without adding special tokens.

    Requires a vocabulary whose tokens never span words, such as byte-level or end-of-word BPE. Others are rejected.
    """

    def __init__(self, vocabulary: bytes) -> None:
        # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = self._library.get_added_tokens_decoder()
        self._breaks = _build_word_boundary_table(
            [token.content.encode() for token in added_tokens.values()]
        )
        self._separator = next(
            (
                token.content
                for token in added_tokens.values()
                if _is_safe_separator(token)
            ),
            None,
        )
        self._cache = WordCache(self._encode_words)
        if (
            flatten_ids(self._by_words(pa.array([_PROBE_TEXT])))[0].tolist()
            != self._by_library([_PROBE_TEXT])[0]
        ):
            raise ValueError(
                "This vocabulary has tokens that span words, so it cannot be applied word by word"
            )

    def _by_library(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        # Joining the words with a separator token and encoding once is much faster than encoding each separately.
        if self._separator:
            ids = np.array(
                self._by_library([self._separator.join(["", *words, ""])])[0], TOKEN_ID
            )
            sep_positions = np.flatnonzero(
                ids == self._library.token_to_id(self._separator)
            )
            if len(sep_positions) == len(words) + 1:
                return to_binary_array(
                    np.delete(ids, sep_positions),
                    sep_positions - np.arange(len(sep_positions)),
                )
        return ids_from_lists(self._by_library(words))

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = look_up_byte_pairs(self._breaks, data)
        word_starts = np.zeros(len(data) + 1, bool)
        word_starts[:-2] = boundaries == _BEFORE_PAIR
        word_starts[1:-1] |= boundaries == _WITHIN_PAIR
        return self._cache.encode(data, offsets, word_starts)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with ``eos_id`` after each text, and the text offsets."""
        ids, offsets = flatten_ids(self._by_words(texts))
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


@functools.lru_cache(maxsize=1)
def document_encoder(vocabulary: bytes) -> DocumentEncoder:
    """Return this worker's cached encoder, whose word cache is reused across tasks."""
    return DocumentEncoder(vocabulary)
