"""Skew-resistant exact deduplication that avoids shuffling all copies of a frequent text to one task.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact aggregation verifies them and selects the id
to keep. That small result is broadcast, so their duplicates are resolved map-side. Only the remaining digests, each
covering a small fraction of the rows, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.llm.batches import Columns, map_partitions
from pingtrail.llm.documents import (
    ascii_lower,
    unique_column_name,
    select_texts,
    text_or_empty,
)
from pingtrail.sources.scratch import materialize

# Caps the size of each summary and broadcast. A digest that is not a heavy hitter has at most 1 / COUNTERS of the rows.
COUNTERS = 10_000


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased text."""
    return F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))


def misra_gries(chunks: Iterable[pa.Array], num_counters: int) -> pa.Table:
    """Summarize n digests in up to ``num_counters`` rows of ``digest, count``.

    Counts are underestimated by at most n / (num_counters + 1). Each chunk is merged in full. If that leaves too many
    counters, all are decremented until enough of them reach zero.
    """
    summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
    for chunk in chunks:
        new_rows = pa.table(
            [chunk, np.ones(len(chunk), np.int64)], schema=summary.schema
        )
        sums = (
            pa.concat_tables([summary, new_rows])
            .group_by("digest", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = sums["count_sum"].to_numpy()
        if len(counts) > num_counters:
            counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
        summary = pa.table([sums["digest"], counts], schema=summary.schema).filter(
            pc.field("count") > 0
        )
    return summary


def find_heavy_hitters(digests: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return ``digest, keep_id, group_size`` for duplicated digests in over n / (num_counters + 1) of the n rows.

    ``digests`` should already be materialized.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summary = misra_gries((batch["digest"] for batch in batches), num_counters)
        yield {name: summary[name].combine_chunks() for name in summary.column_names}

    # Merge the summaries by summing counts and keeping the largest counters, which preserves the error bound.
    summaries = map_partitions(
        digests.select("digest"), summarize, "digest binary, count bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(F.desc("count"), "digest").limit(num_counters).select("digest")
    )
    groups = digests.join(F.broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    exact_counts = groups.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(
        exact_counts.filter(
            F.col("group_size") > max(1, digests.count() // (num_counters + 1))
        )
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        select_texts(docs).select("doc_id", text_digest().alias("digest"))
    )


def find_exact_duplicate_groups(
    docs: DataFrame, num_counters: int = COUNTERS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each row, marking each group's largest id as kept.

    Text comparison ignores ASCII case and treats null as empty. A null id sorts below all other ids. Duplicate rows
    each count towards ``group_size`` and get the same ``kept`` flag.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    all_rows = digests.join(heavy_hitters, "digest").unionByName(infrequent_rows)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return all_rows.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Keep exactly one row per group from ``find_exact_duplicate_groups``, even if the kept id is duplicated or null.

    Ties on id are broken by keeping the first text in code point order; null text sorts before empty text.
    """
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    heavy_hitters = (
        find_heavy_hitters(_materialize_digests(docs), num_counters)
        .select("digest", "keep_id")
        .toDF(digest_col, keep_id_col)
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        F.broadcast(heavy_hitters), digest_col, "left"
    )
    candidates = joined.filter(
        F.col(keep_id_col).isNull() | (F.col(keep_id_col) == F.col("doc_id"))
    )
    dedup_window = Window.partitionBy(digest_col).orderBy(F.desc("doc_id"), "text")
    ranked = candidates.withColumn(rank_col, F.row_number().over(dedup_window))
    return ranked.filter(F.col(rank_col) == 1).drop(digest_col, keep_id_col, rank_col)
