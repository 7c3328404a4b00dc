"""Column expressions and partitioning helpers shared by the document operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.skew import detect_hot_keys

WORD = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text per task when repartitioning a corpus.
TASK_BYTES = 128 * 1024 * 1024
# A small corpus is still split across up to this many tasks, as long as each gets about MODEST_TASK_BYTES.
MODEST_TASKS = 48
MODEST_TASK_BYTES = 3 * 1024 * 1024


def valid_utf8_text() -> Column:
    """Return the document text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return ``valid_utf8_text``, with null replaced by an empty string."""
    return F.coalesce(valid_utf8_text(), F.lit(""))


def row_key() -> Column:
    """Return a 16-byte hash that matches for duplicate rows and distinguishes texts with a shared or null id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, text_or_empty())))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _estimate_num_partitions(texts: DataFrame) -> int:
    """Estimate the partition count from the corpus size, independent of cluster size."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    return max(
        math.ceil(total_bytes / TASK_BYTES),
        min(MODEST_TASKS, math.ceil(total_bytes / MODEST_TASK_BYTES)),
    )


def partition_documents(docs: DataFrame, by_range: bool = False) -> DataFrame:
    """Return ``doc_id, text, part``, evenly partitioned by hash or, if ``by_range``, by ascending id range.

    Each partition is sorted by id (nulls first), then by the XXH64 of the text. That hash also distributes rows with
    a shared or null id. Rows with a hot id are additionally salted with their input partition id, since they may
    all be identical.
    """
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    keys = ["doc_id", "text_hash"]
    is_hot_key = detect_hot_keys(texts, ["doc_id"])
    salt = [] if is_hot_key is None else [F.when(is_hot_key, F.spark_partition_id())]
    partitioned = (texts.repartitionByRange if by_range else texts.repartition)(
        _estimate_num_partitions(texts), *keys, *salt
    )
    return partitioned.sortWithinPartitions(*keys, "text").select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
