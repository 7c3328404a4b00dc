"""Word-level tokenization cache that avoids re-encoding repeated words.

Symbol merging dominates tokenization time, and most words in a text are repeats. A "word" here is any span
between two boundaries that the tokenizer never merges across.
"""

from __future__ import annotations

import itertools
import os
from collections import deque
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pingtrail.llm.batches import (
    split_by_weight,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

TOKEN_ID = np.dtype("<u4")
# Maximum cache size per worker, counting both words and token ids.
CACHE_BYTES = 96 * 1024 * 1024
_MAX_BATCHES = 256
# Each lookup scans the whole cache, so amortize it over this much text.
LOOKUP_BYTES = 4 * 1024 * 1024
# Cache misses are converted to Python objects in batches of this many bytes.
_FRESH_BYTES = 8 * 1024


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file. A relative ``name`` is resolved against ``directory`` (default: $TOKENIZER_DIR)."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten binary values into a contiguous array of token ids and their offsets."""
    data, offsets = flatten_bytes(ids)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


def ids_from_lists(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value."""
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), TOKEN_ID)
    return to_binary_array(
        ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    )


def look_up_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each pair of adjacent bytes in a 256 by 256 ``table``."""
    return table.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]


class WordCache:
    """Size-bounded, Arrow-backed FIFO cache of token ids by word. Cache contents never affect the results."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text in ``data``. ``word_starts`` has a flag per byte, plus one for the end."""
        word_starts[offsets] = True
        word_offsets = np.flatnonzero(word_starts)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary.cast(pa.binary())).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._remembered["word"], words)
        cached_ids = self._remembered["ids"].filter(word_indices.is_valid())
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._work_out(words.take(miss_indices))
        self._remember(new_entries)
        ids = pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]]).cast(
            pa.large_binary()
        )
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _work_out(self, words: pa.Array) -> pa.RecordBatch:
        batch_slices = split_by_weight(pc.binary_length(words).to_numpy(), _FRESH_BYTES)
        word_batches = (
            words[batch_slice].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            for batch_slice in batch_slices
        )
        ids = pa.chunked_array(
            list(map(self._encode_words, word_batches)), pa.large_binary()
        ).combine_chunks()
        return pa.record_batch(
            [words, ids.cast(pa.binary())], schema=self._remembered.schema
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Append a batch to the cache without copying existing ones, evicting the oldest batches as needed."""
        batches = deque([*self._remembered.to_batches(), new_entries], _MAX_BATCHES)
        total_bytes = sum(batch.nbytes for batch in batches)
        while total_bytes > CACHE_BYTES:
            total_bytes -= batches.popleft().nbytes
        self._remembered = pa.Table.from_batches(batches, new_entries.schema)
