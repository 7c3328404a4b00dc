"""Pack documents into full training sequences with balanced compute cost.

Attention is masked at document boundaries, so a sequence holding one long document costs more than one holding many
short ones, and the most expensive sequence is the straggler of a training step. Documents are therefore assigned
longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.llm.batches import (
    Columns,
    to_binary_array,
    slice_batches,
    map_partitions,
    lengths_to_offsets,
)
from pingtrail.llm.documents import partition_documents
from pingtrail.llm.tokenizer import document_encoder
from pingtrail.llm.word_cache import LOOKUP_BYTES, TOKEN_ID

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece of n tokens: ``linear * n + quadratic * n * n``.

    A transformer layer of width d takes about 24 d² operations per token, and 2 d for each pair of tokens in causal
    attention. The default is their ratio for d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, n_tokens: int) -> float:
        return self.linear * n_tokens + self.quadratic * n_tokens * n_tokens


class Piece(NamedTuple):
    """A slice of ``length`` tokens beginning at ``start`` in a ``document``, placed at ``offset`` in a ``sequence``."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def plan_sequences(
    sizes: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Piece]:
    """Bin-pack documents of the given ``sizes`` into the fewest sequences. Pieces are sorted by sequence and offset.

    A document is split only if it fits in no sequence: it then fills the one with the most free space, and the
    remainder is requeued as a shorter document. Ties go to the lower document index and the lower sequence index.
    """
    pending = [(-size, document, 0) for document, size in enumerate(sizes) if size]
    heapq.heapify(pending)
    free_space = [capacity] * -(-sum(sizes) // capacity)
    cost_heap = [(0.0, sequence) for sequence in range(len(free_space))]
    # Sequences too full for an earlier document, most free space first. They are requeued as documents get shorter.
    deferred: list[tuple[int, float, int]] = []
    pieces = []
    while pending:
        neg_size, document, start = heapq.heappop(pending)
        size = -neg_size
        while deferred and -deferred[0][0] >= size:
            heapq.heappush(cost_heap, heapq.heappop(deferred)[1:])
        while cost_heap and free_space[cost_heap[0][1]] < size:
            sequence_cost, sequence = heapq.heappop(cost_heap)
            heapq.heappush(deferred, (-free_space[sequence], sequence_cost, sequence))
        sequence_cost, sequence = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(deferred)[1:]
        )
        length = min(size, free_space[sequence])
        pieces.append(
            Piece(sequence, capacity - free_space[sequence], document, start, length)
        )
        free_space[sequence] -= length
        if free_space[sequence]:
            heapq.heappush(cost_heap, (sequence_cost + cost(length), sequence))
        if length < size:
            heapq.heappush(pending, (length - size, document, start + length))
    return sorted(pieces)


def _build_sequences(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    cost: AttentionCost,
) -> Columns:
    sizes = np.diff(offsets)
    sequence, offset, document, start, length = np.array(
        plan_sequences(sizes.tolist(), capacity, cost)
    ).T
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(document), start, length, sizes[document], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    piece_offsets = lengths_to_offsets(np.bincount(sequence))
    src_starts = offsets[document] + start
    token_offsets = lengths_to_offsets(length)[piece_offsets]
    return {
        "n_tokens": np.diff(token_offsets),
        "cost": np.bincount(sequence, cost(length)),
        "ids": to_binary_array(
            np.concatenate(
                [ids[lo:hi] for lo, hi in zip(src_starts, src_starts + length)]
            ),
            token_offsets,
        ),
        "pieces": pa.ListArray.from_arrays(piece_offsets, pieces),
    }


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = LOOKUP_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with its unpadded ``ids``, ``cost`` and ``pieces``.

    Documents are hash-partitioned, which mixes the sources, and packed in pools of ``pool_bytes`` of text. Each pool
    wastes less than one sequence. Task retries produce the same sequences, and unless an id is heavily duplicated,
    the result is independent of the input partitioning. Sequence ids are unique but not consecutive.

    Every document ends with ``end_id``, so an empty or null text is one token, and a long one spans many sequences.
    Duplicate rows are packed once per occurrence, and null ids are preserved. Empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_sequences = 0
        for pool in slice_batches(batches, "text", pool_bytes):
            ids, offsets = document_encoder(vocabulary).encode(pool["text"], end_id)
            sequences = _build_sequences(pool["doc_id"], ids, offsets, capacity, cost)
            local_ids = n_sequences + np.arange(len(sequences["ids"]))
            yield {
                "sequence_id": (pool["part"][0].as_py() << 32) + local_ids,
                **sequences,
            }
            n_sequences += len(local_ids)

    return map_partitions(partition_documents(docs), pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the ``pieces`` fields, ``sequence_id``, and the piece's ``ids`` and ``ids_crc32``."""
    width = TOKEN_ID.itemsize
    ids = F.substring(
        "ids",
        (width * F.col("offset") + 1).cast("int"),
        (width * F.col("length")).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
