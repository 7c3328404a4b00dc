"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) vocabulary.

A word starts as a sequence of characters. A priority queue holds every adjacent pair that forms a vocabulary piece,
and the highest-scoring pair is merged until the queue is empty.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pingtrail.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    slice_batches,
    map_partitions,
    map_texts,
)
from pingtrail.llm.documents import select_texts
from pingtrail.llm.word_cache import (
    LOOKUP_BYTES,
    WordCache,
    flatten_ids,
    ids_from_lists,
    look_up_byte_pairs,
)

# SentencePiece's whitespace marker. This module stores pieces with literal spaces instead.
SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece


class LibraryMismatch(RuntimeError):
    """Raised when the codec's output differs from that of the sentencepiece library."""


def merge_symbols(word: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to ``word`` and return its pieces. On a score tie, the leftmost pair is merged first."""
    symbols, end = list(word), len(word)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))
    pairs = (word[left : left + 2] for left in range(end - 1))
    heap = [
        (-scores[pair], left, pair) for left, pair in enumerate(pairs) if pair in scores
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = next_idx[left]
        is_stale = (
            not symbols[left]
            or right == end
            or len(symbols[left]) + len(symbols[right]) != len(piece)
        )
        if is_stale:
            continue
        symbols[left], symbols[right] = piece, ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if before >= 0 and (pair := symbols[before] + piece) in scores:
            heapq.heappush(heap, (-scores[pair], before, pair))
        if after < end and (pair := piece + symbols[after]) in scores:
            heapq.heappush(heap, (-scores[pair], left, pair))
    return [symbol for symbol in symbols if symbol]


def _parse_supported_model(model: bytes) -> ModelProto:
    proto = ModelProto.FromString(model)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "merge pairs (BPE)": trainer.model_type == TrainerSpec.BPE,
        "fall back on bytes": trainer.byte_fallback,
        "put spaces before words": normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "leave texts as they are": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "have only learned pieces": not {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        & {piece.type for piece in proto.pieces},
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}")
    return proto


class PieceCodec:
    """Encoder and decoder for a lossless BPE model, as used by most open language models."""

    def __init__(self, model: bytes) -> None:
        proto = _parse_supported_model(model)
        self._library = SentencePieceProcessor(model_proto=model)
        self._prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        proto.normalizer_spec.add_dummy_prefix = False
        self._word_library = SentencePieceProcessor(
            model_proto=proto.SerializeToString()
        )

        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        # Two bytes can be merged only if they belong to the same character or are adjacent in some piece.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == _PieceType.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                self._ids[piece], self._scores[piece], surface = (
                    piece_id,
                    entry.score,
                    piece.encode(),
                )
                self._joinable[list(surface[:-1]), list(surface[1:])] = True
            elif entry.type == _PieceType.BYTE:
                surface = bytes.fromhex(
                    entry.piece.removeprefix("<0x").removesuffix(">")
                )
                self._byte_ids[surface[0]] = piece_id
            else:
                surface = (
                    proto.trainer_spec.unk_surface.encode()
                    if entry.type == _PieceType.UNKNOWN
                    else b""
                )
            surfaces.append(surface)
        self._kinds = np.array([entry.type for entry in proto.pieces], np.uint8)
        # Each piece has a second surface form, without the dummy prefix space, used at the start of a text.
        initial_surfaces = [
            (
                surface.removeprefix(self._prefix.encode())
                if piece_type == _PieceType.NORMAL
                else surface
            )
            for surface, piece_type in zip(surfaces, self._kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._cache = WordCache(self._encode_words)

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(word, self._scores):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = [self._encode_word(word) for word in words]
        if encoded != self._word_library.encode(words, num_threads=1):
            raise LibraryMismatch("The library merges a word differently")
        return ids_from_lists(encoded)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, adding BOS and EOS. Uncached words are validated against the library."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._prefix:
            starts = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, starts, ord(self._prefix))
            offsets = offsets + np.searchsorted(starts, offsets)
        word_starts = np.zeros(len(data) + 1, bool)
        word_starts[1:-1] = ~look_up_byte_pairs(self._joinable, data)
        ids, offsets = flatten_ids(self._cache.encode(data, offsets, word_starts))
        bos_eos = np.tile([self._library.bos_id(), self._library.eos_id()], len(texts))
        return to_binary_array(
            np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos),
            offsets + 2 * np.arange(len(offsets)),
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids. Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_ids(encoded)
        non_control_positions = np.append(
            np.flatnonzero(self._kinds.take(ids) != _PieceType.CONTROL), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.astype(np.int32)
        surface_indices[first_positions[first_positions < offsets[1:]]] += len(
            self._kinds
        )
        data, piece_offsets = flatten_bytes(self._surfaces.take(surface_indices))
        texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
            sanitized = [
                text.decode(errors="surrogateescape").translate(replacements)
                for text in texts.to_pylist()
            ]
            return pa.array(sanitized, pa.large_string())

    def check_encoded(self, texts: pa.Array, encoded: pa.Array) -> None:
        """Raise ``LibraryMismatch`` unless the library encodes the full texts to the same token ids."""
        expected = self._library.encode(
            texts.to_pylist(), add_bos=True, add_eos=True, num_threads=1
        )
        if not encoded.equals(ids_from_lists(expected)):
            raise LibraryMismatch("The library encodes a text differently")

    def check_decoded(self, encoded: pa.Array, texts: pa.Array) -> None:
        """Raise ``LibraryMismatch`` unless the library decodes the token ids to the same texts."""
        ids, offsets = flatten_ids(encoded)
        for start, stop, text in zip(offsets, offsets[1:], texts.to_pylist()):
            if start < stop and self._library.decode(ids[start:stop].tolist()) != text:
                raise LibraryMismatch("The library decodes a row of ids differently")


@functools.lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """Return this worker's cached codec, whose word cache is reused across tasks."""
    return PieceCodec(model)


def encode_documents(
    docs: DataFrame, model: bytes, round_trip: bool = False, check_texts: bool = False
) -> DataFrame:
    """Return ``doc_id, ids`` for each row, including BOS and EOS. ``round_trip`` adds the ``decoded`` text.

    The job fails with ``LibraryMismatch`` if the library disagrees on any word or decoded text. ``check_texts``
    also validates the encoding of every full text, which takes several times as long. No shuffle is required.

    An empty or null text encodes to just BOS and EOS and decodes to an empty string. Rows are processed
    independently, so null and duplicate document ids pass through.
    """
    _parse_supported_model(model)

    def encode(texts: pa.Array) -> Columns:
        codec = piece_codec(model)
        columns = {"ids": codec.encode(texts)}
        if check_texts:
            codec.check_encoded(texts, columns["ids"])
        if round_trip:
            columns["decoded"] = codec.decode(columns["ids"])
            codec.check_decoded(columns["ids"], columns["decoded"])
        return columns

    schema = (
        "doc_id bigint, ids binary, decoded string"
        if round_trip
        else "doc_id bigint, ids binary"
    )
    return map_texts(select_texts(docs), encode, schema, LOOKUP_BYTES)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``, validated against the library. Null ``ids`` give an empty string."""
    _parse_supported_model(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            codec = piece_codec(model)
            texts = codec.decode(batch["ids"])
            codec.check_decoded(batch["ids"], texts)
            yield {"doc_id": batch["doc_id"], "text": texts}

    normalized = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_partitions(normalized, decode, "doc_id bigint, text string")
