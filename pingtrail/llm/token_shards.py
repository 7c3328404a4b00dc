"""Store a corpus as a single token stream in ascending ``doc_id`` order, split into grammar-compressed shards.

A store is a directory with two Parquet tables:

- ``shards/`` has one row per batch of consecutive, complete documents, with their ids and token counts and the
  batch's Re-Pair grammar: ``terminals``, ``lefts``, ``rights``, ``lengths`` and ``sequence``. Each grammar field is
  serialized as a one-byte integer width followed by the values as unsigned little-endian integers.
- ``parts/`` holds the global token offset of each part (the shards written by one task).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.llm.batches import (
    Columns,
    to_binary_array,
    slice_batches,
    map_partitions,
    lengths_to_offsets,
)
from pingtrail.llm.documents import partition_documents
from pingtrail.llm.grammar import Grammar, compress
from pingtrail.llm.tokenizer import document_encoder
from pingtrail.llm.word_cache import LOOKUP_BYTES
from pingtrail.operators.skew import broadcast_if_small
from pingtrail.sources.filesystem import SUCCESS_MARKER, Folder

_GRAMMAR_FIELDS = [field.name for field in dataclasses.fields(Grammar)]
_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    f"doc_ids array<bigint>, doc_tokens array<bigint>, {', '.join(f'{name} binary' for name in _GRAMMAR_FIELDS)}"
)
_PART_SCHEMA = "part int, part_start bigint"
# Rows are 1-2 MB each, so row groups are kept small: a reader loads one at a time and skips the others.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _pack_integers(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _deserialize_grammar(shard: dict) -> Grammar:
    return Grammar(
        *(
            np.frombuffer(shard[name], f"<u{shard[name][0]}", offset=1)
            for name in _GRAMMAR_FIELDS
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: bytes,
    eos_id: int,
    shard_bytes: int = LOOKUP_BYTES,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new store at ``path``.

    A shard covers ``shard_bytes`` of text, or a single larger document. An empty or null text encodes to just EOS.
    Null document ids sort first, and rows with the same id are ordered by the XXH64 of their text. Empty input
    produces an empty store. Texts are shuffled once, to range-partition them by id; token ids are never shuffled.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in slice_batches(batches, "text", shard_bytes):
            ids, offsets = document_encoder(vocabulary).encode(batch["text"], eos_id)
            grammar, doc_ids = compress(ids), batch["doc_id"]
            yield {
                "part": batch["part"][:1],
                "start_in_part": [tokens_written],
                "n_tokens": [len(ids)],
                "first_doc_id": [pc.min(doc_ids)],
                "last_doc_id": [pc.max(doc_ids)],
                "doc_ids": [doc_ids.to_pylist()],
                "doc_tokens": [np.diff(offsets)],
                **{
                    name: [_pack_integers(getattr(grammar, name))]
                    for name in _GRAMMAR_FIELDS
                },
            }
            tokens_written += len(ids)

    spark = docs.sparkSession
    store = Folder(spark, path)
    shards = map_partitions(
        partition_documents(docs, by_range=True), build_shards, _SHARD_SCHEMA
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(store / "shards")

    # There is only one row per write task, so an unpartitioned window is safe for the running total.
    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(store / "shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes.select("part", part_start.alias("part_start")).write.parquet(store / "parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, adding each shard's global token offset as ``start``."""
    store = Folder(spark, path)
    if not store.has(f"parts/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"There is no finished token store at {path}")
    parts = broadcast_if_small(spark.read.schema(_PART_SCHEMA).parquet(store / "parts"))
    shards = (
        spark.read.schema(_SHARD_SCHEMA).parquet(store / "shards").join(parts, "part")
    )
    return shards.withColumn(
        "start", F.col("part_start") + F.col("start_in_part")
    ).drop("part_start", "start_in_part")


def read_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or for the inclusive id range ``between``."""

    def extract_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_rows(batches):
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            offsets = lengths_to_offsets(shard["doc_tokens"])
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                first = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
                stop = max(
                    first,
                    doc_ids.null_count
                    + np.searchsorted(non_null_ids, between[1], "right"),
                )
                doc_ids = doc_ids[first:stop]
                offsets = offsets[first : stop + 1]
            yield {
                "doc_id": doc_ids,
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    _deserialize_grammar(shard).decode(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                ),
            }

    shards = read_shards(spark, path)
    if between:
        shards = shards.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    return map_partitions(
        shards,
        extract_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)``, returning one ``start, ids`` row per overlapping shard."""

    def extract_token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_rows(batches):
            begin = max(start - shard["start"], 0)
            end = min(stop - shard["start"], shard["n_tokens"])
            yield {
                "start": [shard["start"] + begin],
                "ids": [_deserialize_grammar(shard).decode(begin, end).tobytes()],
            }

    shards = read_shards(spark, path).select("start", "n_tokens", *_GRAMMAR_FIELDS)
    in_range = shards.filter(
        F.greatest("start", F.lit(start))
        < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    )
    return map_partitions(in_range, extract_token_slices, "start bigint, ids binary")
