"""Skew-aware joins and aggregations.

A placeholder device id or a downtown tract can account for a third of all pings. These helpers only choose the
partitioning and join strategy: each returns the same rows regardless of the strategy it picks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pingtrail.operators.chunks import cluster_rows_by_device

# Approximate row count at which a key is treated as hot. No single device reports that often in a day.
HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key of that size; this sets the sampling rate.
SAMPLE_HITS = 100
# Caps the list of hot keys. Any key cut off by the cap holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
BROADCAST_BYTES = 64 * 1024 * 1024
# Approximate number of pings that a task can sort and group in a few hundred MB.
TASK_ROWS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def sample_with_skew_threshold(df: DataFrame) -> tuple[DataFrame, float]:
    """Return a small sample of ``df`` and the sampled row count at which a key is considered hot."""
    rate = min(1.0, SAMPLE_HITS / HOT_KEY_ROWS)
    return df.sample(fraction=rate, seed=0), HOT_KEY_ROWS * rate


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _build_hash_filter(digest: str, hot_keys: Sequence[Row]) -> Column | None:
    return (
        F.expr(f"{digest} IN ({', '.join(f'{row.digest}L' for row in hot_keys)})")
        if hot_keys
        else None
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample ``df`` and return a predicate matching its hot keys, or None if there are none."""
    digest = _key_hash_expr(keys)
    sample, hot_threshold = sample_with_skew_threshold(df.select(*keys))
    counts = sample.groupBy(F.expr(digest).alias("digest")).count()
    hot_keys = (
        counts.filter(F.col("count") >= hot_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return _build_hash_filter(digest, hot_keys)


def _estimate_size_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, Column | None]:
    """Return the estimated row count of ``df`` and its ``detect_hot_keys`` predicate, using a single sample."""
    digest = _key_hash_expr(keys)
    sample, hot_threshold = sample_with_skew_threshold(
        df.select(F.expr(digest).alias("digest"))
    )
    counts = sample.rollup("digest").count().filter(F.col("count") >= hot_threshold)
    top_counts = counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1)
    size = top_counts[0]["count"] * HOT_KEY_ROWS / hot_threshold if top_counts else 0
    return size, _build_hash_filter(
        digest, [row for row in top_counts if row.digest is not None]
    )


def _repartition_by_size(
    pings: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Repartition roughly ``size`` pings by ``keys``, scaling the partition count to keep task size bounded."""
    if size <= TASK_ROWS:
        return pings.repartition(*keys)
    num_partitions = max(
        math.ceil(size / TASK_ROWS), pings.sparkSession.sparkContext.defaultParallelism
    )
    return cluster_rows_by_device(pings).repartition(num_partitions, *keys)


def apply_per_key(
    pings: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    weight: float = 1.0,
) -> DataFrame:
    """Apply ``transform`` to rows with a ``caid`` in one shuffle. All its groupings and windows must include ``keys``.

    Rows are shuffled before aggregation: when most groups have only a row or two, partial aggregation saves nothing
    and spills. Hot keys would overload a task, so they skip the repartition and go to ``hot_transform`` (by default,
    ``transform``). ``pings`` is read more than once, and all of its columns are shuffled. If the transform needs only
    a fraction of the usual memory per row, pass that fraction as ``weight`` to get fewer, larger tasks.
    """
    size, is_hot = _estimate_size_and_hot_keys(pings, keys)
    if is_hot is None:
        return transform(_repartition_by_size(pings, keys, size * weight))
    return transform(
        _repartition_by_size(pings.filter(~is_hot), keys, size * weight)
    ).unionByName((hot_transform or transform)(pings.filter(is_hot)))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _estimate_value_bytes(item, kind.elementType),
        )
    else:
        payload_bytes = (
            F.octet_length(value)
            if isinstance(kind, (StringType, BinaryType))
            else F.lit(0)
        )
    return 16 + F.coalesce(payload_bytes, F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its uncompressed size is small enough to broadcast."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(16),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with about one row per key, without shuffling a hot key into a single task.

    The lookup is broadcast if its measured size allows it. Otherwise only its hot-key entries are broadcast, subject
    to the same size check, and the remaining rows use a shuffle join. Both sides may be read more than once, so pass
    materialized tables or cheap views of them. ``how`` must be an inner join or one of the left join types.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    is_hot = detect_hot_keys(df, on)
    if is_hot is None:
        return df.join(lookup, on, how)
    hot_joined = df.filter(is_hot).join(
        broadcast_if_small(lookup.filter(is_hot)), on, how
    )
    return df.filter(~is_hot).join(lookup, on, how).unionByName(hot_joined)


def join_to_pings(pings: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join like ``join_lookup``, but for ping-scale input, which is repartitioned as in ``apply_per_key``."""
    on = list(on)
    if fits_broadcast(lookup):
        return pings.join(F.broadcast(lookup), on)
    size, is_hot = _estimate_size_and_hot_keys(pings, on)
    if is_hot is None:
        return _repartition_by_size(pings, on, size).join(lookup, on)
    hot_joined = pings.filter(is_hot).join(
        broadcast_if_small(lookup.filter(is_hot)), on
    )
    return (
        _repartition_by_size(pings.filter(~is_hot), on, size)
        .join(lookup, on)
        .unionByName(hot_joined)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce a small but compute-heavy stage."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
